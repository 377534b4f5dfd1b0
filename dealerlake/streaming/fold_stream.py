"""Streaming Bronze loads for the cursor-loaded entities (orders, billing, receivables).

One streaming query per entity reads its landed folders as file streams with
the declared text schemas and stacks them by column name, each row tagged
with its source table and a bucket of its document number.  Every Bronze
load rule here is a fold: latest header per document (max), one row per
item (max), lowest header seller (min), latest receivable version (max).
So each micro-batch:

1. reduces its own rows to the entity's partial tables and stores them in a
   fresh folder under ``state/<part>/batch_id=N/attempt=...``;
2. for every document it touched, folds the stored partials of that
   document across all batches with the same max/min, which equals the
   batch rule over all rows ever delivered, so headers or partners that
   arrive after their items still take effect;
3. stores the resulting Bronze rows under ``bronze/era=E/batch_id=N/attempt=...``.

The current Bronze table is the newest stored version of each key in the
newest complete era.  An era is a run of batches; its first one also stores
what the eras before it came to, so a read never opens older folders.  Nothing
is overwritten or deleted: a replayed batch only adds copies that the folds
absorb.  Partials hold one row per key and batch, far fewer than the raw
pulls, and are bucketed by document number; step 2 joins on the bucket so
dynamic partition pruning skips untouched buckets.  Now and then all partials
are folded into one version, and later batches read only that and what is
newer.  No event-time watermark is used: an old document may change at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerlake.functions.cleaning import non_blank, parse_date
from dealerlake.operators.relational import latest_per_key
from dealerlake.plans import bronze as B
from dealerlake.sources.landing import landed_schema

# Folders that a small batch can skip; they do not limit the number of tasks.
STATE_BUCKETS = 64
# Every so many batches the state and the Bronze rows are folded into one version and a new era begins.
# A stored stream must keep the number it began with.
COMPACT_EVERY = 16


@dataclass(frozen=True)
class FoldSpec:
    """How one entity's Bronze load is kept as folded partial state."""

    source: str  # value of ``_source`` and name of the load
    tables: tuple[str, ...]  # landed tables read as streams
    document: str  # document-number column used to bucket and to find touched rows
    keys: tuple[str, ...]  # Bronze key
    columns: tuple[str, ...]  # Bronze columns before the audit columns
    parts: dict  # part name -> stored columns
    partial: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]  # landed rows -> partials
    fold: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]  # stored partials -> folded partials
    assemble: Callable[[dict[str, DataFrame]], DataFrame]  # folded partials -> Bronze rows


def _sellers_fold(sellers: DataFrame) -> DataFrame:
    return sellers.groupBy("vbeln").agg(F.min("parnr").alias("parnr"))


BILLING = FoldSpec(
    source="billing", tables=("vbrk", "vbrp", "vbpa"), document="vbeln", keys=B.BILLING_KEYS,
    columns=B.BILLING_COLUMNS,
    parts={"headers": B.BILLING_HEADER_COLUMNS, "items": B.BILLING_ITEM_COLUMNS, "sellers": ("vbeln", "parnr")},
    partial=lambda t: {"headers": B.billing_headers(t["vbrk"]), "items": B.billing_items(t["vbrp"]),
                       "sellers": B.header_sellers(t["vbpa"])},
    fold=lambda p: {"headers": B.billing_headers(p["headers"]), "items": B.billing_items(p["items"]),
                    "sellers": _sellers_fold(p["sellers"])},
    assemble=lambda f: B.assemble_billing(f["items"], f["headers"], f["sellers"]),
)

SALES_ORDER = FoldSpec(
    source="sales_order", tables=("vbak", "vbap", "vbpa"), document="vbeln", keys=B.SALES_ORDER_KEYS,
    columns=B.SALES_ORDER_COLUMNS,
    parts={"headers": B.ORDER_HEADER_COLUMNS, "items": B.ORDER_ITEM_COLUMNS, "sellers": ("vbeln", "parnr")},
    partial=lambda t: {"headers": B.order_headers(t["vbak"]), "items": B.order_items(t["vbap"]),
                       "sellers": B.header_sellers(t["vbpa"])},
    fold=lambda p: {"headers": B.order_headers(p["headers"]), "items": B.order_items(p["items"]),
                    "sellers": _sellers_fold(p["sellers"])},
    assemble=lambda f: B.assemble_sales_order(f["items"], f["headers"], f["sellers"]),
)


def _receivable_versions(rows: DataFrame) -> DataFrame:
    cols = [*B.RECEIVABLE_KEYS, "budat", "bldat", "zfbdt", "dmbtr", "waers", "augbl", "augdt"]
    return latest_per_key(rows.select(*cols), B.RECEIVABLE_KEYS, [non_blank("augbl"), parse_date("augdt")], deal_by=["belnr"])


RECEIVABLES = FoldSpec(
    source="receivables", tables=("ar_items",), document="belnr", keys=B.RECEIVABLE_KEYS,
    columns=B.RECEIVABLE_COLUMNS,
    parts={"versions": (*B.RECEIVABLE_KEYS, "budat", "bldat", "zfbdt", "dmbtr", "waers", "augbl", "augdt")},
    partial=lambda t: {"versions": _receivable_versions(t["ar_items"])},
    fold=lambda p: {"versions": _receivable_versions(p["versions"])},
    assemble=lambda f: f["versions"].select(*f["versions"].columns, F.lit("").alias("zterm"),
                                            F.lit("").alias("xblnr")),
)

SPECS = {s.source: s for s in (SALES_ORDER, BILLING, RECEIVABLES)}


def _bucket(document: str) -> Column:
    return F.pmod(F.xxhash64(document), F.lit(STATE_BUCKETS)).cast("int")


def _tagged(stream: DataFrame, table: str, document: str) -> DataFrame:
    return stream.select(F.lit(table).alias("_table"), _bucket(document).alias("_bucket"), *stream.columns)


def _rows_of(tagged: DataFrame, table: str) -> DataFrame:
    return tagged.where(F.col("_table") == table).select(*landed_schema(table).fieldNames())


def current_bronze(spark: SparkSession, location: str, spec: FoldSpec, era: int | None = None) -> DataFrame:
    """The Bronze table kept by a fold stream: newest stored version of each key, by default as of the newest complete era."""
    if era is None:
        era = spark.read.schema("era long").parquet(f"{location}/eras").agg(F.max("era")).first()[0]
    versions = spark.read.parquet(f"{location}/bronze/era={era}").drop("attempt")
    latest = latest_per_key(versions, list(spec.keys), [F.col("batch_id")], deal_by=[spec.document])
    return latest.select(*spec.columns, "_loaded_at", "_source")


def stored_state(spark: SparkSession, location: str, part: str, schema: StructType, batch_id: int) -> DataFrame:
    """Partials of all batches up to ``batch_id``; the folder of every ``COMPACT_EVERY``-th holds those of all before it as well."""
    root = f"{location}/state/{part}"
    folders = [f"{root}/batch_id={i}" for i in range(batch_id - batch_id % COMPACT_EVERY, batch_id + 1)]
    # A declared schema: a part that no batch has filled yet reads as empty.
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def start_fold_stream(spark: SparkSession, spec: FoldSpec, landed: dict[str, str], location: str, checkpoint: str,
                      loaded_at: datetime | None = None, available_now: bool = True,
                      max_bytes_per_trigger: int = 64 << 30):
    """Start the stream of one entity; ``landed`` maps each table to its landing path.

    ``loaded_at`` fixes the load time (tests); by default each micro-batch
    stamps its own time.  ``max_bytes_per_trigger`` limits what a batch takes
    from each table, so a long backlog becomes several batches.  ``location``
    and ``checkpoint`` belong together: state is found by batch number.
    """
    streams = []
    for table in spec.tables:
        reader = spark.readStream.schema(landed_schema(table)).option("maxBytesPerTrigger", max_bytes_per_trigger)
        streams.append(_tagged(reader.parquet(landed[table]), table, spec.document))
    tagged = streams[0]
    for s in streams[1:]:
        tagged = tagged.unionByName(s, allowMissingColumns=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        attempt = uuid.uuid4().hex[:12]
        batch.persist()
        partials = {part: rows.select(*spec.parts[part], _bucket(spec.document).alias("_bucket"))
                    for part, rows in spec.partial({t: _rows_of(batch, t) for t in spec.tables}).items()}

        def state(upto: int) -> dict[str, DataFrame]:
            return {part: stored_state(session, location, part, rows.schema, upto) for part, rows in partials.items()}

        def store(part: str, rows: DataFrame, attempt: str) -> None:
            # Few files for a small batch; a large bucket is split among tasks.
            rows.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(
                f"{location}/state/{part}/batch_id={batch_id}/attempt={attempt}")

        if batch_id and batch_id % COMPACT_EVERY == 0:
            for part, rows in spec.fold(state(batch_id - 1)).items():
                store(part, rows.select(*spec.parts[part], _bucket(spec.document).alias("_bucket")), f"{attempt}-before")
        for part, rows in partials.items():
            store(part, rows, attempt)
        stored = state(batch_id)
        if batch_id:  # the first batch touches all there is
            touched = batch.select("_bucket", spec.document).distinct()
            stored = {part: rows.join(touched, on=["_bucket", spec.document], how="left_semi") for part, rows in stored.items()}
        stored = {part: rows.select(*spec.parts[part]) for part, rows in stored.items()}
        out = B.audit(spec.assemble(spec.fold(stored)), spec.source, loaded_at or datetime.now())
        era, place = divmod(batch_id, COMPACT_EVERY)
        folder = f"{location}/bronze/era={era}"
        if era and not place:
            before = current_bronze(session, location, spec, era - 1)
            before.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id - 1}/attempt={attempt}")
        out.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
        if not place:
            # Readers move on to the new era only now that it is complete.
            session.range(era, era + 1, 1, 1).toDF("era").write.mode("append").parquet(f"{location}/eras")
        batch.unpersist()

    writer = tagged.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="4 hours")
    return writer.start()
