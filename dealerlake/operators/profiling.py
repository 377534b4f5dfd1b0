"""Profiling operators for landed tables: counts, code frequencies, grain.

Each profile is one pass per table: per-column counters are computed in a
single aggregation and then unpivoted, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import DATE_SENTINELS, is_amount_text, non_blank, parse_date, strip_spaces

# Landed column names that hold dates.
DATE_COLUMNS = ("erdat", "aedat", "audat", "fkdat", "ersda", "laeda", "budat", "bldat", "zfbdt", "augdt",
                "udate", "inbdt", "date_from")
# Landed column names that hold amounts or quantities.
AMOUNT_COLUMNS = ("netwr", "mwsbp", "dmbtr", "wrbtr", "kwmeng", "fkimg", "brgew", "ntgew")


def raw_value_profile(table: str, df: DataFrame) -> DataFrame:
    """NULLs, blanks, padding, date sentinels and unparseable dates/amounts per column."""
    return raw_value_profiles({table: df})


def _column_cells(table: str, df: DataFrame) -> DataFrame:
    """Unpivot a table into (table, column, value, kind) cells, one per column per row."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit("date" if c in DATE_COLUMNS else "amount" if c in AMOUNT_COLUMNS else "text").alias("kind"))
        for c in df.columns
    ])
    return df.select(F.lit(table).alias("table_name"), F.inline(cells))


def raw_value_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile every column of several tables in one grouped aggregation.

    Rows are unpivoted into cells and counted by (table, column) with six
    small counters.  Partial aggregation leaves one row per column per task
    before the shuffle, and the counter expressions are compiled once for all
    tables instead of once per column.
    """
    parts = [_column_cells(t, df) for t, df in tables.items()]
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    v = F.col("value")
    t = strip_spaces(v)
    sentinel = t.isin(*DATE_SENTINELS)
    counted = cells.groupBy("table_name", "column_name").agg(
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(t == "").alias("blanks"),
        F.count_if(v != t).alias("padded"),
        F.count_if(sentinel).alias("sentinels"),
        F.count_if((F.col("kind") == "date") & non_blank(v) & ~sentinel & (t != "9999-12-31") & parse_date(v).isNull()).alias("bad_dates"),
        F.count_if((F.col("kind") == "amount") & non_blank(v) & ~is_amount_text(v)).alias("bad_amounts"),
    )
    return counted


def row_counts(table: str, df: DataFrame) -> DataFrame:
    """Rows as read, rows not NULL in every column, and distinct rows.

    Exact copies are grouped first (combined map-side), and all three counts
    come from that one grouped result.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    all_null = F.lit(True)
    for c in df.columns:
        all_null = all_null & F.col(c).isNull()
    return counted.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(~all_null, F.col("__n"))), F.lit(0)).cast("bigint").alias("rows_clean"),
        F.count(F.lit(1)).alias("rows_distinct"),
    )


def code_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each value (as landed, NULL included) of several code columns, in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(c).alias("code")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("n"))


def grain_check(input_name: str, df: DataFrame, keys: Sequence[str], where: Column | None = None) -> DataFrame:
    """Key values carried by more than one row, with how many distinct rows share them."""
    rows = df if where is None else df.where(where)
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n")).withColumn("__key", key_value)
    per_key = copies.groupBy("__key").agg(
        F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(input_name).alias("input_name"), F.col("__key").alias("key_value"), "n_rows", "n_distinct_rows"
    )
