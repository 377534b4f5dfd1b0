"""The corpus pipeline from end to end on made-up documents."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and made-up junk with labels, copies, a benchmark passage, and odd rows."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n=60: " ".join(rng.choices(words, k=n))
    junk = lambda: " ".join(rng.choices(["$$$", "BUY!!", "click", "#1", "WIN"], k=60))
    item = prose(30)
    good, bad = [prose() for _ in range(120)], [junk() for _ in range(40)]
    texts = good + bad + [good[0], good[0] + " end", prose(5) + " " + item + " " + prose(5), None, "", prose(3000)]
    docs = [(i, t, "en", "one" if i % 2 else "two", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < 120), 0) for i in range(160) if i % 4]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_is_for(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, near, clean, mixed = kept
    assert not quality & set(range(120, 160)) and len(quality & set(range(120))) > 110
    assert len(near & {0, 160, 161}) == 1 and quality - near <= {0, 160, 161, 163, 164}
    assert near - clean == {162}
    assert mixed <= clean and len(mixed) > len(clean) / 2


def test_result_lists_the_tokenised_documents(spark, folder):
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert found and all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
    assert not {r.doc_id for r in found} & {*range(120, 160), 162}
