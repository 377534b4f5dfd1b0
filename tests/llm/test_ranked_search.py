"""Ranked search held against a plain Python version on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dealerlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    """Scores by whole-number arithmetic, document by document."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t, n in Counter(terms(text)).items() if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(7)
    words = ["".join(rng.choice("abAB09éß漢") for _ in range(rng.randint(1, 3))) for _ in range(80)]
    text = lambda n: rng.choice([" ", "-", "\n", ", "]).join(rng.choices(words, k=n))
    texts = [text(rng.randint(1, 50)) for _ in range(150)] + [text(30_000), None, "", " .,", "\x00a\x00"]
    texts += [texts[0]] * 40  # ties beyond the number of ranks
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[0])]


@pytest.mark.parametrize("set_terms", [1, 1 << 18])
def test_ranking_equals_plain_python(spark, docs, set_terms):
    items = {1: docs[0][1], 2: docs[5][1] + " " + docs[9][1], 3: " ", 4: "nowhere", 5: "ab " * 300, 6: None}
    rows = [(i, t, "clash") for i, t in items.items()] + [(1, items[1], "clash")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = ranked_search.search(table, spark.createDataFrame(rows, "item_id long, text string, rank string"), k=20, set_terms=set_terms)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items, 20)


def test_empty_tables_give_no_rows(spark, docs):
    none = "doc_id long, text string"
    some = spark.createDataFrame([("q", "ab")], "item_id string, text string")
    assert ranked_search.search(spark.createDataFrame([], none), some).count() == 0
    assert ranked_search.search(spark.createDataFrame(docs, none), some.limit(0)).count() == 0


def test_tiles_stay_exact_for_heavy_weights():
    """Weights beyond float64's exact range are dealt out without changing their sum."""
    heavy = np.array([3 * ranked_search._EXACT + 5, 7, ranked_search._EXACT])
    (first, tiles), = ranked_search.query_tiles([np.array([2, 4, 9])], [heavy])
    total = Counter()
    for chosen, weights in tiles:
        assert weights.sum() <= ranked_search._EXACT
        for term, weight in zip(chosen.tolist(), weights[0]):
            total[term] += int(weight)
    assert first == 0 and [total[t] for t in (2, 4, 9)] == heavy.tolist()
