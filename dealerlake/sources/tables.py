"""Named tables kept as versions in a shared folder.

A version is a list of parts: the whole table in one folder, or one folder for
each month.  A write goes to folders of its own, and the version is recorded
once it has succeeded; readers take the newest recorded one, so a failed run
leaves the table as it was, and nothing is ever deleted.  A merge writes only
the months in which rows change and points to the earlier folders for all
others.  It also keeps the changed rows, so that tables made from this one can
follow it without reading it whole.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlake.functions.cleaning import parse_date
from dealerlake.operators.relational import latest_per_key

# ``changes`` is the folder of changed rows, ``whole`` tells that a version replaced all of the table,
# ``source`` is the version of another table up to which this one has followed it, ``risen`` the folder of newer row versions without other changes.
_RECORD = ("version long, cursor date, schema string, parts array<struct<month: string, path: string, rows: long>>, "
           "changes string, whole boolean, source long, risen string")
#: Month of rows without a date.
UNDATED = "undated"


def versions(spark: SparkSession, root: str, name: str) -> list[Row]:
    """All recorded versions of a table, oldest first; none before its first write."""
    try:
        return sorted(spark.read.schema(_RECORD).parquet(f"{root}/{name}/_versions").collect(), key=lambda v: v.version)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def newest_version(spark: SparkSession, root: str, name: str) -> Row | None:
    """A table's last successful write, or None."""
    return next(reversed(versions(spark, root, name)), None)


def read_version(spark: SparkSession, version: Row, months: Sequence[str] | None = None) -> DataFrame:
    """Rows of one version, or of some of its months only."""
    schema = StructType.fromJson(json.loads(version.schema))
    paths = [p.path for p in version.parts if months is None or p.month in months]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a table, or None before its first write."""
    last = newest_version(spark, root, name)
    return read_version(spark, last) if last else None


def _record(spark: SparkSession, root: str, name: str, last: Row | None, **values) -> DataFrame:
    """Record a version that is written, and read it."""
    record = Row(version=(last.version if last else 0) + 1, **values)
    spark.createDataFrame([tuple(record)], _RECORD).coalesce(1).write.mode("append").parquet(f"{root}/{name}/_versions")
    return read_version(spark, record)


def publish(df: DataFrame, root: str, name: str, cursor_of: Callable[[DataFrame], date | None] | None = None) -> DataFrame:
    """Store ``df`` as the table's newest version and return it read back.

    ``cursor_of`` takes the stored rows and returns the cursor to record with them.
    """
    spark, last = df.sparkSession, newest_version(df.sparkSession, root, name)
    path = f"{root}/{name}/data-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return _record(spark, root, name, last, cursor=cursor_of(stored) if cursor_of else None, schema=df.schema.json(),
                   parts=[Row(month=None, path=path, rows=stored.count())], changes=None, whole=True, source=None, risen=None)


def _month(day: str | Column) -> Column:
    return F.coalesce(F.date_format(parse_date(day) if isinstance(day, str) else day, "yyyy-MM"), F.lit(UNDATED))


def merge(updates: DataFrame, root: str, name: str, keys: Sequence[str], day: str | Column, *, gone: DataFrame | None = None,
          whole: bool = False, replace: bool = False, cursor: date | None = None, source: int | None = None, deal_by: Sequence[str] = ()) -> DataFrame:
    """Merge ``updates`` (one row per key) into a table stored by the month of ``day`` and return it read back.

    A row counts as changed if any column but ``_loaded_at`` and ``_version`` differs.  Only months in which rows are new, gone or changed are
    written.  Rows with a ``_version`` replace only older ones, unless ``replace`` is set.  Rows whose keys are
    in ``gone`` leave; with ``whole``, ``updates`` is all there is, and every other row leaves.  The cursor never moves back:
    it becomes the later of the stored one and ``cursor``, or of the latest date stored where ``day`` is landed text.
    ``deal_by`` names the keys by which ``updates`` are dealt among tasks already, so that whole rows stay there.
    """
    spark, last = updates.sparkSession, newest_version(updates.sparkSession, root, name)
    base = f"{root}/{name}"
    columns = [c for c in updates.columns if c != "_row"]
    same = [c for c in columns if c not in ("_loaded_at", "_version")]
    versioned = "_version" in columns
    updates = updates.select(*columns, F.xxhash64(*same).alias("_row"))
    key = F.struct(*keys).alias("_key")  # equal also where a part is NULL
    changes, risen = None, last.risen if last else None
    if last is None:
        rows, touched = updates, None
    else:
        version = F.col("_version") if versioned else F.lit(None).cast("int")
        known = read_version(spark, last).select(*keys, key, F.col("_row").alias("_known"), _month(day).alias("_was"), version.alias("_held"))
        # With ``whole``, rows that leave come out of the same step, so the updates are made only once.
        differs = F.col("_row").isNull() | F.col("_known").isNull() | (F.col("_known") != F.col("_row"))
        beside = _grouped(updates, known, keys, deal_by) if deal_by else updates.select("*", key).join(known.drop(*keys), "_key", "full" if whole else "left")
        found = (beside if whole else beside.where(F.col("_row").isNotNull())).where(differs | (version > F.col("_held")))
        if versioned and not (replace or whole):
            found = _write(found, f"{base}/contested-{uuid.uuid4().hex[:12]}")
            old = read_version(spark, last, [r[0] for r in found.where(differs).select("_was").distinct().collect()])
            old = old.select("*", key).join(found.select("_key"), "_key", "left_semi")
            if risen:
                old = old.join(spark.read.parquet(risen), "_key", "left").withColumn("_version", F.greatest("_version", "_risen"))
            best = latest_per_key(old.select(*columns, "_row").unionByName(found.where(differs).select(*columns, "_row")), keys, [F.col("_version")])
            risen = _rise(found.where(~differs), risen, f"{base}/risen-{uuid.uuid4().hex[:12]}")
            found = best.select("*", key).join(found.select("_key", "_known", "_was"), "_key")
        found = found.where(differs).select(*columns, "_row", "_key", "_was", F.col("_row").isNull().alias("_gone"))
        if gone is not None and not whole:
            left = known.join(gone.select(key), "_key", "left_semi")
            found = found.unionByName(left.select("_key", "_was", F.lit(True).alias("_gone")), allowMissingColumns=True)
        changes = f"{base}/changes-{uuid.uuid4().hex[:12]}"
        found = _write(found.withColumn("_month", F.when(~F.col("_gone"), _month(day))), changes)
        touched = {m for r in found.select("_was", "_month").distinct().collect() for m in r if m}
        if touched:
            kept = read_version(spark, last, touched).select("*", key).join(found.select("_key"), "_key", "left_anti")
            rows = kept.select(*columns, "_row").unionByName(found.where(~F.col("_gone")).select(*columns, "_row"))
    parts = [p for p in last.parts if p.month not in touched] if last else []
    if touched is None or touched:
        path = f"{base}/data-{uuid.uuid4().hex[:12]}"
        rows.withColumn("_month", _month(day)).write.partitionBy("_month").mode("errorifexists").parquet(path)
        written = spark.read.schema("_month string").parquet(path).groupBy("_month").count().collect()
        parts += [Row(month=r[0], path=f"{path}/_month={r[0]}", rows=r[1]) for r in written]
    if isinstance(day, str) and parts:
        # The latest date stands in the latest month.
        newest = max((p for p in parts if p.month != UNDATED), default=None)
        if newest:
            cursor = max(filter(None, (cursor, spark.read.parquet(newest.path).agg(F.max(parse_date(day))).first()[0])))
    cursor = max(filter(None, (cursor, last.cursor if last else None)), default=None)
    return _record(spark, root, name, last, cursor=cursor, schema=updates.schema.json(), parts=parts, changes=changes, whole=last is None,
                   source=source if source is not None else last.source if last else None, risen=risen)


def _grouped(updates: DataFrame, known: DataFrame, keys: Sequence[str], deal_by: Sequence[str]) -> DataFrame:
    """Full join of two tables with one row per key, as a grouping: only ``known``, which is narrow, is shuffled to rows dealt by ``deal_by``."""
    others, facts = ([c for c in df.columns if c not in (*keys, "_key")] for df in (updates, known))
    new = updates.repartition(*deal_by).select(*keys, F.struct(*others).alias("_new"))
    old = known.repartition(*deal_by).select(*keys, F.struct(*facts).alias("_old"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy(*keys).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    here = F.col("_new").isNotNull()  # a row that left has only its ``_key``
    return both.select(*[F.when(here, F.col(c)).alias(c) if c in keys else F.col(f"_new.{c}").alias(c) for c in updates.columns],
                       F.struct(*keys).alias("_key"), *[F.col(f"_old.{c}").alias(c) for c in facts])


def _rise(same: DataFrame, risen: str | None, path: str) -> str | None:
    """Keep newer versions of rows that are otherwise the same, so that no month is written for them and no older row wins later."""
    if same.isEmpty():
        return risen
    rows = same.select("_key", F.col("_version").alias("_risen"))
    if risen:
        rows = rows.unionByName(same.sparkSession.read.parquet(risen))
    rows.groupBy("_key").agg(F.max("_risen").alias("_risen")).write.mode("errorifexists").parquet(path)
    return path


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def changes_since(spark: SparkSession, root: str, name: str, version: int | None) -> DataFrame | None:
    """Rows changed after ``version``, the last change of each key; ``_gone`` marks those that left, with their ``_key`` only.

    None if the table must be read whole: it was replaced since, ``version`` is None, or there is no later one.
    """
    later = [v for v in versions(spark, root, name) if version is not None and v.version > version]
    if not later or any(v.whole for v in later):
        return None
    found = [spark.read.parquet(v.changes).withColumn("_at", F.lit(v.version)) for v in later]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return (latest_per_key(every, ["_key"], [F.col("_at")]) if len(found) > 1 else every).drop("_at", "_was", "_month")


def month_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Months of a table before and after its last merge: rows, changed rows, and whether the month was written.

    A row that moved to another month counts in both; undated rows have a NULL month.
    """
    *_, before, after = [None, *versions(spark, root, name)]
    rows = lambda version: {p.month: p.rows for p in version.parts} if version else {}
    old, new = rows(before), rows(after)
    if before is None:
        changed = dict(new)
    else:
        each = F.explode(F.array_distinct(F.array_compact(F.array("_was", "_month")))).alias("month")
        changed = {r[0]: r[1] for r in spark.read.parquet(after.changes).select(each).groupBy("month").count().collect()}
    found = [(date.fromisoformat(f"{m}-01") if m != UNDATED else None, old.get(m, 0), new.get(m, 0), changed.get(m, 0), m in changed)
             for m in sorted({*old, *new})]
    return spark.createDataFrame(found, "month date, rows_before long, rows_after long, rows_changed long, rewritten boolean")
