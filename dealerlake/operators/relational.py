"""Table-level relational operators: keyed dedup, lookups, upserts and merges.

Design notes for large inputs:

* "One row per key" is an aggregate, not a window: ``max(struct(order..., row))``.
  Spark sorts whole rows to combine them before the shuffle, which pays only
  where keys repeat a lot.  Documents hardly do, so they are dealt by document
  number first: one shuffle then serves the pick, the joins and later merges.
* Lookups join a fact to a dimension that is unique on the join key.  Rows
  whose key can never match (blank batch, missing seller) get a spread-out
  key instead of NULL, so they do not pile into the single partition that
  NULL keys hash to.  Catalyst and adaptive execution choose broadcast or
  sort-merge from measured sizes; nothing here forces a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import col_of, strip_spaces


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (), deal_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by the whole row.

    NULL order values rank lowest.  Ties left after ``order`` are broken by
    comparing the remaining columns, so the pick is deterministic even when
    the promised "identical copies" are not identical.  ``deal_by`` names some
    of the keys: rows are shuffled by them alone and not combined before, so
    joins and merges on the same columns follow without another shuffle.
    """
    keys = list(keys)
    if deal_by:
        df = df.repartition(*deal_by)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in others],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact-copy removal as a grouped aggregate (combined before the shuffle)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")).select(*df.columns)


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key occurs in ``updates`` and insert the rest.

    ``updates`` must already hold one row per key.  The result is a new
    DataFrame; writing it to a fresh location keeps the old table readable.
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def replace_objects(target: DataFrame, fresh: DataFrame, changed: DataFrame, object_key: str) -> DataFrame:
    """Replace every target row of the ``changed`` objects (one column) by their ``fresh`` rows, keep the rest.

    Items that vanished from the source leave, new ones arrive, and an object
    without fresh rows was deleted.
    """
    kept = target.join(changed.toDF(object_key), on=object_key, how="left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def spread_unmatchable(key: Column, matchable: Column, spread: Column) -> Column:
    """Join key that is ``key`` when matchable and a unique, never-matching
    value otherwise.

    ``spread`` should be (close to) unique per row, e.g. the fact's own key,
    so that unmatchable rows hash across all partitions instead of one.
    The marker character cannot occur in a trimmed source value.
    """
    return F.when(matchable, key).otherwise(F.concat(F.lit("\u0000"), spread.cast("string")))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_keys: Sequence[str | Column],
    dim_keys: Sequence[str],
    how: str = "left",
    matchable: Column | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Join ``fact`` to a key-unique ``dim`` and return fact columns plus the
    dimension's non-key columns.

    ``matchable`` marks fact rows that may match at all; the others keep their
    row (left) with NULL dimension columns and are spread by ``spread``.
    Spark broadcasts the dimension if its size is below the session's bound.
    """
    dim_keys = list(dim_keys)
    fact_key_cols = [col_of(k) for k in fact_keys]
    tmp = [f"__k{i}" for i in range(len(dim_keys))]
    if matchable is not None:
        spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in fact.columns])
        fact_key_cols = [spread_unmatchable(k.cast("string"), matchable, spread) if i == 0 else k
                         for i, k in enumerate(fact_key_cols)]
    f = fact.select("*", *[k.alias(t) for k, t in zip(fact_key_cols, tmp)])
    d = dim.select(*[F.col(k).alias(t) for k, t in zip(dim_keys, tmp)],
                   *[F.col(c) for c in dim.columns if c not in dim_keys])
    return f.join(d, on=tmp, how=how).drop(*tmp)


def header_partner(vbpa: DataFrame, role: str = "VE", key: str = "vbeln") -> DataFrame:
    """Lowest header-level partner number of a role per document.

    Header level is item ``000000``.  A document with two header-level
    partners gets the lowest, so the document is never duplicated.
    """
    return (
        vbpa.where((strip_spaces("posnr") == "000000") & (strip_spaces("parvw") == role))
        .select(key, "parnr").repartition(key)
        .groupBy(key)
        .agg(F.min("parnr").alias("parnr"))
    )


def semi_filter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``IN (SELECT ...)``: rows of ``df`` whose key appears in ``other``."""
    return df.join(other.select(*keys), on=list(keys), how="left_semi")


def config_lookup(df: DataFrame, config: DataFrame, key: str, value: str, default: str = "") -> DataFrame:
    """Resolve a setting from a configuration table, ``default`` when absent."""
    joined = df.join(config.select(key, value).dropDuplicates([key]), on=key, how="left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                  op: str = "op") -> DataFrame:
    """Apply row-level inserts (I), updates (U) and deletes (D) to a snapshot.

    ``changes`` carries the target's columns plus ``op`` and the ordering
    columns.  Per key the last change by ``order`` wins (a grouped max, so a
    key with many changes is combined map-side): a delete removes the key,
    an insert or update replaces or adds the row.  Keys without changes keep
    their snapshot row.
    """
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    last = changes.groupBy(*keys).agg(F.max(F.struct(
        *[F.col(o) for o in order], F.col(op).alias("__op"), *[F.col(c) for c in values])).alias("__last"))
    touched = last.select(*keys)
    kept = target.join(touched, on=keys, how="left_anti")
    upserts = last.where(F.col("__last.__op") != "D").select(
        *keys, *[F.col(f"__last.{c}").alias(c) for c in values])
    return kept.unionByName(upserts.select(*target.columns))
