"""What has changed in a feed since its records were last sent.

A fingerprint keeps one hash for each column of a sent record, so the next run
can tell which columns differ without keeping the records themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The time of the run that made a record; it moves without any change.
RUN_COLUMNS = ("updatedAt",)


def fingerprints(feed: DataFrame, key: str = "id", ignore: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """(key, columns): a hash of each column of each record, by name.  ``key`` is unique in the feed."""
    compared = [c for c in feed.columns if c != key and c not in ignore]
    return feed.select(key, F.struct(*[F.xxhash64(c).alias(c) for c in compared]).alias("columns"))


def changed_records(feed: DataFrame, sent: DataFrame, key: str = "id", ignore: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Records of ``feed`` that are new or differ from their fingerprint in ``sent``.

    Adds ``change`` (``new`` or ``changed``) and ``changed_columns``, the names of differing columns in feed order,
    joined by commas (empty for new records).  Columns that the fingerprint lacks count as changed.
    """
    before = sent.select(key, F.col("columns").alias("_sent"))
    known = set(before.schema["_sent"].dataType.fieldNames())
    compared = [c for c in feed.columns if c != key and c not in ignore]
    differs = [F.when(F.xxhash64(c) != F.col(f"_sent.{c}") if c in known else F.lit(True), F.lit(c)) for c in compared]
    is_new = F.col("_sent").isNull()
    found = feed.join(before, key, "left").select(
        *feed.columns, F.when(is_new, "new").otherwise("changed").alias("change"), F.when(is_new, "").otherwise(F.concat_ws(",", *differs)).alias("changed_columns"))
    return found.where((F.col("change") == "new") | (F.col("changed_columns") != ""))
