"""Corpus operators applied to a folder of tables: each job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm import decontamination, language_model, mixing, near_vectors, personal_data, quality, ranked_search, repeated_text, repeated_words, simhash, token_shards, url_filter


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_col: str, folds: int):
    """The fold of a row: its id's checksum modulo ``folds``; fold 0 is held out from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each document that repeats passages of benchmark items, and a digest of the items' names."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix(table(spark, folder, "documents")).drop("copies")


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels outside the held-out fold."""
    return table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document from a classifier trained outside the held-out fold."""
    docs = table(spark, folder, "documents")
    scored = quality.score(docs, quality.fit(docs, labelled(spark, folder)))
    return scored.select(F.col("id").alias("doc_id"), (F.coalesce(fold("id", 5), F.lit(-1)) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_stream(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Place, length and checksum of each document in the tokenised corpus, read back from its shards."""
    encoded = token_shards.tokenise(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    return encoded.withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of each document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


# Rules of the crawl: host, path and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: numbers by kind, and all spans as kind:start:end."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"), F.sha2(joined("base"), 256).alias("base_sha256"), joined(F.concat("base", "terms")).alias("spans")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding; ``kept`` marks one vector of each group."""
    found = near_vectors.near_vectors(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by word frequencies and by a language model, both learned outside the held-out fold."""
    found = language_model.score_texts(table(spark, folder, "documents"), fold("doc_id", 10) != 0)
    return found.select(F.col("id").alias("doc_id"), (F.coalesce(fold("id", 10), F.lit(-1)) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes or more of earlier ones, and a digest of the rest."""
    found = repeated_text.without_repeats(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item, by weighted terms."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def texts_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is made of passages of 35 words that stand more than once, and a digest of the rest."""
    found = repeated_words.without_repeated_words(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
