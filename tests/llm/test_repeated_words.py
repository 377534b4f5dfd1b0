"""Removal of repeated word passages held against plain Python on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from dealerlake.llm import repeated_words
from dealerlake.llm.fm_index import FmIndex, joined


def plain_removal(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return Counter(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choice("abé漢Z.") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: "".join(w + rng.choice([" ", " ", "  ", "\n", "\t "]) for w in rng.choices(words, k=n))
    passage = text(45)
    texts = [text(rng.randint(1, 150)) for _ in range(60)] + [text(6000)]
    texts += [texts[3]] * 30 + [texts[7].replace(" ", " x ", 1)] + [text(rng.randint(0, 30)) + " " + passage + text(rng.randint(0, 30)) for _ in range(40)]
    texts += ["a b " * 60, "same " * 100, text(50) + passage + "\n" + passage, None, "", " \n", "x", " ".join(passage.split()[:35])]
    rows = list(enumerate(texts))
    return rows + [rows[0], rows[61], (None, texts[5]), (None, None)]


@pytest.mark.parametrize("length, options", [(35, {}), (35, {"sample": 1, "least": 5}), (6, {"shard_bytes": 500}), (35, {"sample": 1, "least": 5, "shard_bytes": 2000}), (3, {})])
def test_removal_equals_plain_python(spark, rows, length, options):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string").repartition(4)
    got = repeated_words.without_repeated_words(docs, length=length, **options)
    assert Counter(map(tuple, got.collect())) == plain_removal(rows, length)


def test_copies_of_common_passages_are_dealt_out(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_words, "_COPIES", 15)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    common = repeated_words.find_common(docs.selectExpr("xxhash64(doc_id, text) as row", "text"), 35, 1, 8)
    assert common.shards.max() >= 2
    got = repeated_words.without_repeated_words(docs, sample=1, least=8)
    assert Counter(map(tuple, got.collect())) == plain_removal(rows, 35)


def test_passages_that_repeat_only_within_one_stretch_of_text(spark):
    """Runs of one word or of a short cycle, with no counterpart elsewhere."""
    rows = [(1, "a " * 40 + "b " * 40), (2, "c " * 35), (3, "d " * 36), (4, "e f g " * 13), (5, " ".join(f"h{i % 20}" for i in range(56)))]
    got = repeated_words.without_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, got.collect())) == plain_removal(rows, 35)


def test_a_single_copy_of_what_one_text_repeats_often(spark, monkeypatch):
    monkeypatch.setattr(repeated_words, "_COPIES", 20)
    lines = [" ".join(f"w{i}-{j}" for j in range(40)) for i in range(6)]
    rows = [(i, f"{line}\n" * 300) for i, line in enumerate(lines)] + [(10 + i, f"start{i} {line} end{i}") for i, line in enumerate(lines)]
    rows += [(20, "x y " * 20)] * 300 + [(21, "begin " + "x y " * 17 + "x end")]
    got = repeated_words.without_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"), sample=1, least=8)
    assert Counter(map(tuple, got.collect())) == plain_removal(rows, 35)


def test_no_documents(spark):
    assert repeated_words.without_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_index_counts_equal_search(seed):
    """Ranges of backward searches hold as many places as a plain search finds."""
    rng = np.random.default_rng(seed)
    parts = [rng.integers(1, 1 + rng.integers(1, 9), rng.integers(1, 200)) for _ in range(6)]
    text = joined(np.concatenate(parts), np.array([len(p) for p in parts]))
    index = FmIndex(text, 12)
    for _ in range(100):
        length = int(rng.integers(1, 13))
        start = int(rng.integers(0, len(text) - length))
        pattern = text[start : start + length]
        if (pattern == 0).any():
            continue
        lo, hi = np.array([0]), np.array([index.n])
        for word in pattern[::-1]:
            lo, hi = index.narrow(np.array([word]), lo), index.narrow(np.array([word]), hi)
        assert hi[0] - lo[0] == sum((text[i : i + length] == pattern).all() for i in range(len(text) - length + 1))
