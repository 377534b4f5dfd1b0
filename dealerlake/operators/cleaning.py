"""Whole-table cleaning operators used by the ingest and export templates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dealerlake.functions.cleaning import strip_spaces


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces of every text column in one projection."""
    return df.select(*[strip_spaces(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def first_column_counts(df: DataFrame, preview_rows: int = 100) -> DataFrame:
    """Rows per value of the first column; a one-column table gives a preview instead."""
    if len(df.columns) < 2:
        return df.limit(preview_rows)
    return df.groupBy(df.columns[0]).agg(F.count(F.lit(1)).alias("count"))


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename in one projection: ``{source column: new name}``, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to text, as the landing layer stores it."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are NULL in every column; rows of blanks stay."""
    return df.na.drop(how="all")


def soft_delete_filter(df: DataFrame, flag: str, drop: bool = False, name: str = "is_deleted") -> DataFrame:
    """Flag rows marked ``X`` in ``flag`` and, when asked, drop them."""
    from dealerlake.functions.cleaning import flag_set

    flagged = df.withColumn(name, flag_set(flag))
    return flagged.where(~F.col(name)) if drop else flagged


def key_list_filter(df: DataFrame, column: str, keys, inline_limit: int = 1000) -> DataFrame:
    """Keep rows whose ``column`` is one of ``keys``.

    A short literal list becomes an ``IN`` predicate that reaches the scan;
    a DataFrame of keys (or a long list) becomes a semi join.
    """
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(column)).distinct(), on=column, how="left_semi")
    keys = list(keys)
    if len(keys) <= inline_limit:
        return df.where(F.col(column).isin(*keys))
    listed = df.sparkSession.createDataFrame([(k,) for k in keys], f"{column} string")
    return df.join(listed.distinct(), on=column, how="left_semi")


def ordered_extract(df: DataFrame, *keys: str, descending: tuple[str, ...] = ()) -> DataFrame:
    """Sort on keys, ascending unless named in ``descending`` (newest first)."""
    return df.orderBy(*[F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_first() for k in keys])


def limit_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """A preview of ``n`` rows; with sort keys the preview is repeatable.

    Ordered, it plans as a per-partition top-k and a merge of at most ``n``
    rows per partition, never a full sort.
    """
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name and keep duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
