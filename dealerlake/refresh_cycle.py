"""The scheduled refresh: landed extracts to stored Bronze, Silver and Gold tables.

Every layer is built from the stored tables of the one before, so a landing
folder that holds only the newest drop loses nothing.  Bronze facts are merged
from their cursors on.  Silver invoices follow the changes of stored Bronze
invoices, deletions included; order status depends on later invoices and
receivable status on the day, so these two are worked out anew, but only months
with changed rows are written.  Feeds are rebuilt from stored Silver.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake import jobs
from dealerlake.functions.cleaning import non_blank, strip_zeros
from dealerlake.operators.validation import bag_changes
from dealerlake.plans import gold as G
from dealerlake.plans import silver as S
from dealerlake.session import side_by_side
from dealerlake.settings import DEFAULT_SETTINGS, RunSettings
from dealerlake.sources.landing import Landing
from dealerlake.sources.tables import changes_since, merge, newest_version, publish, read_table, read_version, versions

SNAPSHOTS = ("customer", "seller", "material", "equipment")
SILVER = (*SNAPSHOTS, "sales_order", "billing", "receivable")
FEEDS = ("customer", "property", "item", "seller", "order", "order_item", "invoice", "invoice_item", "receivable", "sales_census")


def load_bronze(spark: SparkSession, landing: Landing, s: RunSettings, root: str, whole: bool) -> None:
    """Bring all Bronze tables up to date, and the record of which order items some invoice bills."""
    links = landing.vbrp.where(non_blank("aubel")).groupBy("aubel", "aupos").agg(F.lit(s.loaded_at).cast("timestamp").alias("_loaded_at"))
    facts = [partial(jobs.reload_facts, spark, landing, s, root, whole=True)] if whole else [
        partial(jobs.load_incremental, spark, landing, source, s, root) for source in jobs.FACTS]
    masters = (jobs.bronze_customer_load, jobs.bronze_seller_load, jobs.bronze_material_load, jobs.bronze_equipment_load)
    side_by_side(spark, *facts, partial(merge, links, root, "billed_order_items", ["aubel", "aupos"], F.col("_loaded_at"), whole=whole),
                 *[partial(load, spark, landing, s, root) for load in masters])


def follow_billing(spark: SparkSession, root: str) -> None:
    """Carry rows that changed in Bronze billing since the last run into Silver billing; rows that left it leave too."""
    source, done, keys = newest_version(spark, root, "bronze_billing"), newest_version(spark, root, "silver_billing"), ("billing_id", "billing_item")
    day, options = F.col("created_date"), {"source": source.version}
    if done and done.source == source.version:
        return
    changes = changes_since(spark, root, "bronze_billing", done.source if done else None)
    if changes is None:
        merge(S.silver_billing(read_version(spark, source)), root, "silver_billing", keys, day, whole=True, **options)
        return
    gone = changes.where("_gone").select(strip_zeros(F.col("_key.vbeln")).alias("billing_id"), strip_zeros(F.col("_key.posnr")).alias("billing_item"))
    merge(S.silver_billing(changes.where("not _gone")), root, "silver_billing", keys, day, gone=gone, **options)


def build_silver(spark: SparkSession, s: RunSettings, root: str) -> None:
    """Bring all Silver tables up to date from stored Bronze."""
    bronze = lambda name: read_table(spark, root, f"bronze_{name}")

    def machines() -> None:
        material = publish(S.silver_material(bronze("material"), s.brand_rules), root, "silver_material")
        publish(S.silver_equipment(bronze("equipment"), material, s.vehicle_states), root, "silver_equipment")

    def orders() -> None:
        rows = S.silver_sales_order(bronze("sales_order").withColumnRenamed("_sales_unit", "vrkme"), read_table(spark, root, "billed_order_items"))
        merge(rows, root, "silver_sales_order", ("order_id", "order_item"), F.col("created_date"), whole=True)

    def receivables() -> None:
        keys = ("company_code", "customer_id", "doc_number", "fiscal_year", "line_item")
        merge(S.silver_receivable(bronze("receivables"), s.as_of), root, "silver_receivable", keys, F.col("posting_date"), whole=True)

    side_by_side(spark, partial(follow_billing, spark, root), orders, receivables, machines,
                 lambda: publish(S.silver_customer(bronze("customer")), root, "silver_customer"),
                 lambda: publish(S.silver_seller(bronze("seller")), root, "silver_seller"))


def build_gold(spark: SparkSession, s: RunSettings, root: str) -> None:
    """Rebuild the ten feeds from stored Silver."""
    t = {name: read_table(spark, root, f"silver_{name}") for name in SILVER}
    feeds = {
        "customer": G.gold_customer(t["customer"], s=s), "property": G.gold_property(t["customer"], s=s),
        "item": G.gold_item(t["material"], s=s), "seller": G.gold_seller(t["seller"]),
        "order": G.gold_order(t["sales_order"], t["customer"], s=s), "order_item": G.gold_order_item(t["sales_order"], t["customer"], s=s),
        "invoice": G.gold_invoice(t["billing"], t["customer"], s=s), "invoice_item": G.gold_invoice_item(t["billing"], t["customer"], t["material"], s=s),
        "receivable": G.gold_receivable(t["receivable"], t["customer"], s=s),
        "sales_census": G.gold_sales_census(t["billing"], t["equipment"], t["customer"], t["material"], s=s),
    }
    side_by_side(spark, *[partial(publish, feeds[name], root, f"gold_{name}") for name in reversed(FEEDS)])


def refresh(spark: SparkSession, folder: str, s: RunSettings, tables: str, whole: bool = False) -> DataFrame:
    """Run the whole refresh on the tables kept in ``tables``; returns (table_name, rows_stored, watermark), one row per table.

    With ``whole``, the landing holds everything the source has, so changed and deleted documents are found by comparison.
    Otherwise facts are read from their stored cursors on.
    """
    load_bronze(spark, Landing(spark, folder), s, tables, whole)
    build_silver(spark, s, tables)
    build_gold(spark, s, tables)
    stored = [f"bronze_{n}" for n in (*SNAPSHOTS, "sales_order", "billing", "receivables")] + [f"silver_{n}" for n in SILVER] + [f"gold_{n}" for n in FEEDS]
    found = [(name, newest_version(spark, tables, name)) for name in stored]
    rows = [(name, sum(p.rows for p in v.parts), v.cursor) for name, v in found]
    return spark.createDataFrame(rows, "table_name string, rows_stored long, watermark date")


def feed_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What each stored feed gained and lost with its last version; the time of the run does not count as a change."""
    found = None
    for name in FEEDS:
        before, after = (read_version(spark, v) for v in versions(spark, tables, f"gold_{name}")[-2:])
        one = bag_changes(before, after, ("updatedAt",)).select(F.lit(f"gold_{name}").alias("feed"), "*")
        found = one if found is None else found.unionByName(one)
    return found
