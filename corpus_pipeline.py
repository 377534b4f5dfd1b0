"""From raw documents to a tokenised training corpus, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
result is written and read again before the next one starts, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealerlake.llm import decontamination, jobs, mixing, quality, simhash, token_shards
from dealerlake.llm.storage import stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.fit(docs, jobs.labelled(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source to its target weight, some more than once."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token shards and list its documents as read back."""
    return token_shards.tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
