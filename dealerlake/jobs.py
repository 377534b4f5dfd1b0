"""Runnable jobs: each takes a session and the folder of landed ERP tables.

These are the entry points a scheduler calls.  Each reads the landed tables
it needs, builds its layer with the library's DataFrame functions and
returns the result; jobs whose purpose is to store a layer write it to a fresh
folder under the shared checkpoint location and return the read-back.
Run parameters come from :class:`dealerlake.settings.RunSettings`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import non_blank, parse_date
from dealerlake.operators import batching as BT
from dealerlake.operators import delivery as DL
from dealerlake.operators import profiling as P
from dealerlake.operators import validation as V
from dealerlake.operators.relational import replace_objects
from dealerlake.operators.cleaning import first_column_counts, trim_strings
from dealerlake.operators.resend import changed_records, fingerprints
from dealerlake.plans import bronze as B
from dealerlake.plans import discovery as D
from dealerlake.plans import gold as G
from dealerlake.plans import refresh as R
from dealerlake.plans import silver as S
from dealerlake.plans import views as VW
from dealerlake.session import new_location, side_by_side
from dealerlake.settings import DEFAULT_SETTINGS, RunSettings
from dealerlake.sources.files import BRAND_RULE_COLUMNS, brand_rules, config_csv_load, export_csv, write_csv, write_json_lines, write_parquet
from dealerlake.sources.tables import merge, month_log, newest_version, publish, read_table
from dealerlake.sources.intake import take_new_files
from dealerlake.sources.landing import ERP_TABLES, Landing, landed_schema, landed_stream_path
from dealerlake.streaming import fold_stream as FS
from dealerlake.streaming.change_stream import change_signal, start_change_stream


# --------------------------------------------------------------------------- layers as DataFrames


def customers(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    L = Landing(spark, folder)
    return S.silver_customer(B.bronze_customer(L.kna1, L.adrc, s.loaded_at))


def customer_lookup(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Silver customers for ID, name and tax ID lookups (no address join)."""
    return S.silver_customer(B.audit(B.customer_master(Landing(spark, folder).kna1), "customer", s.loaded_at))


def sellers(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return S.silver_seller(B.bronze_seller(Landing(spark, folder).vbpa, s.loaded_at))


def materials(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    L = Landing(spark, folder)
    return S.silver_material(B.bronze_material(L.mara, L.makt, s.loaded_at), s.brand_rules)


def equipment(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    L = Landing(spark, folder)
    return S.silver_equipment(B.bronze_equipment(L.equi, s.loaded_at), materials(spark, folder, s), s.vehicle_states)


def sales_orders(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    L = Landing(spark, folder)
    bronze = B.bronze_sales_order(L.vbak, L.vbap, L.vbpa, s.loaded_at, None, extra_item_columns=("vrkme",))
    return S.silver_sales_order(bronze, L.vbrp)


def billing(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    L = Landing(spark, folder)
    return S.silver_billing(B.bronze_billing(L.vbrk, L.vbrp, L.vbpa, s.loaded_at, None))


def receivables(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    L = Landing(spark, folder)
    return S.silver_receivable(B.bronze_receivables(L.ar_items, s.loaded_at, None), s.as_of)


def _publish(df: DataFrame, name: str, tables: str | None, keys=None, day=None) -> DataFrame:
    """Store a layer as the newest version of its table; with ``keys``, merged into the one before by months of ``day``.

    ``tables`` is the folder that keeps a deployment's tables from run to run; without it the run gets one of its own.
    """
    root = tables or new_location(df.sparkSession, "tables")
    return merge(df, root, name, keys, F.col(day)).drop("_row") if keys else publish(df, root, name)


# --------------------------------------------------------------------------- Silver entities


def silver_customer(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed customers: merged name, digit-only tax ID and phone, deletion flag."""
    return _publish(customers(spark, folder, s), "silver_customer", tables)


def silver_seller(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed sellers with zero-stripped IDs that join the documents' sellers."""
    return _publish(sellers(spark, folder, s), "silver_seller", tables)


def silver_material(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed materials with rule-driven brand and category."""
    return _publish(materials(spark, folder, s), "silver_material", tables)


def silver_equipment(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed equipment with VIN, model name and new/used state."""
    return _publish(equipment(spark, folder, s), "silver_equipment", tables)


def silver_sales_order(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed order items with rejected/billed/open status."""
    return _publish(sales_orders(spark, folder, s), "silver_sales_order", tables, ("order_id", "order_item"), "created_date")


def silver_billing(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed invoice items with invoice type, status and cancellation flag."""
    return _publish(billing(spark, folder, s), "silver_billing", tables, ("billing_id", "billing_item"), "created_date")


def silver_receivable(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Typed receivable items with cleared/overdue flags and status."""
    return _publish(receivables(spark, folder, s), "silver_receivable", tables, ("company_code", "customer_id", "doc_number", "fiscal_year", "line_item"), "posting_date")


# --------------------------------------------------------------------------- Gold feeds


def gold_customer(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Customer feed."""
    return _publish(G.gold_customer(customers(spark, folder, s), s=s), "gold_customer", tables)


def gold_property(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Property feed: one property per customer."""
    return _publish(G.gold_property(customers(spark, folder, s), s=s), "gold_property", tables)


def gold_item(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Item feed: materials of the reported brand."""
    return _publish(G.gold_item(materials(spark, folder, s), s=s), "gold_item", tables)


def gold_seller(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Seller feed."""
    return _publish(G.gold_seller(sellers(spark, folder, s)), "gold_seller", tables)


def gold_order(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Order feed: one record per order with header status."""
    return _publish(G.gold_order(sales_orders(spark, folder, s), customer_lookup(spark, folder, s), s=s), "gold_order", tables)


def gold_order_item(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Order item feed with unit value and the item's own status."""
    return _publish(G.gold_order_item(sales_orders(spark, folder, s), customer_lookup(spark, folder, s), s=s), "gold_order_item", tables)


def gold_invoice(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Invoice feed: one record per billing document."""
    return _publish(G.gold_invoice(billing(spark, folder, s), customer_lookup(spark, folder, s), s=s), "gold_invoice", tables)


def gold_invoice_item(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Invoice item feed with material category and parent invoice."""
    return _publish(G.gold_invoice_item(billing(spark, folder, s), customer_lookup(spark, folder, s), materials(spark, folder, s), s=s), "gold_invoice_item", tables)


def gold_receivable(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Receivable feed with due dates, status and payment date."""
    return _publish(G.gold_receivable(receivables(spark, folder, s), customer_lookup(spark, folder, s), s=s), "gold_receivable", tables)


def gold_sales_census(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Census of uncancelled invoice lines of the brand, with machine VIN, model and state."""
    return _publish(G.gold_sales_census(billing(spark, folder, s), equipment(spark, folder, s), customer_lookup(spark, folder, s),
                               materials(spark, folder, s), s=s), "gold_sales_census", tables)


# --------------------------------------------------------------------------- Bronze loads (stored)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_parquet(df, new_location(spark, name))


def load_incremental(spark: SparkSession, folder: str, source: str, s: RunSettings, tables: str | None) -> DataFrame:
    """Extract a fact's rows from its table's cursor on and merge them into the newest version, which stores the new cursor.

    The new cursor is the latest date among the stored rows, so a file that lands meanwhile is read next time.  The
    table is stored by month, and only months with changed rows are written.
    """
    name, extract, keys, day = FACTS[source]
    root = tables or new_location(spark, "tables")
    last = newest_version(spark, root, name)
    return bare(merge(extract(Landing(spark, folder), s, last.cursor if last else None), root, name, keys, day, deal_by=B.DEALT_BY[source]))


def bare(stored: DataFrame) -> DataFrame:
    """A stored Bronze table without the columns that only merges and Silver need."""
    return stored.drop("_version", "_row", "_sales_unit")


def bronze_customer_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Daily full load of customers with their default addresses."""
    L = Landing(spark, folder)
    return _publish(B.bronze_customer(L.kna1, L.adrc, s.loaded_at), "bronze_customer", tables)


def bronze_seller_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Daily full load of the distinct seller list."""
    return _publish(B.bronze_seller(Landing(spark, folder).vbpa, s.loaded_at), "bronze_seller", tables)


def bronze_material_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Daily full load of materials with Spanish descriptions."""
    L = Landing(spark, folder)
    return _publish(B.bronze_material(L.mara, L.makt, s.loaded_at), "bronze_material", tables)


def bronze_equipment_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Daily full load of equipment units."""
    return _publish(B.bronze_equipment(Landing(spark, folder).equi, s.loaded_at), "bronze_equipment", tables)


def bronze_sales_order_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Cursor load of order items merged by order and item; advances the cursor."""
    return load_incremental(spark, folder, "sales_order", s, tables)


def bronze_billing_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Cursor load of invoice items merged by invoice and item; advances the cursor."""
    return load_incremental(spark, folder, "billing", s, tables)


def bronze_receivable_load(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Cursor load of customer items on posting date, merged on the five keys."""
    return load_incremental(spark, folder, "receivables", s, tables)


# Fact tables: name of the source, Bronze rows from a landing, keys and the date whose month stores them.
FACTS = {
    "sales_order": ("bronze_sales_order", lambda L, s, cursor: B.bronze_sales_order(L.vbak, L.vbap, L.vbpa, s.loaded_at, cursor, with_version=True), B.SALES_ORDER_KEYS, "erdat"),
    "billing": ("bronze_billing", lambda L, s, cursor: B.bronze_billing(L.vbrk, L.vbrp, L.vbpa, s.loaded_at, cursor, with_version=True), B.BILLING_KEYS, "erdat"),
    "receivables": ("bronze_receivables", lambda L, s, cursor: B.bronze_receivables(L.ar_items, s.loaded_at, cursor, with_version=True), B.RECEIVABLE_KEYS, "budat"),
}


def reload_facts(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None, whole: bool = False) -> DataFrame:
    """Merge all landed orders, invoices and receivables into their Bronze tables, whatever the cursors; returns the months with their changes.

    This picks up edits of old documents, which cursors miss, and writes only the months that have any.
    With ``whole``, the landing is all there is, and rows it no longer has leave the tables.
    """
    landing, root = Landing(spark, folder), tables or new_location(spark, "tables")

    def reload(source: str) -> DataFrame:
        name, extract, keys, day = FACTS[source]
        merge(extract(landing, s, None), root, name, keys, day, whole=whole, deal_by=B.DEALT_BY[source])
        return month_log(spark, root, name).select(F.lit(source).alias("source"), "*")

    return _union(side_by_side(spark, *[partial(reload, source) for source in FACTS]))


def take_receivable_files(spark: SparkSession, files: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Merge receivable files in the folder ``files`` that were not taken before into Bronze receivables, late ones included.

    Returns one row of counts: files found, loaded and repeated, rows loaded, and rows of the table afterwards.
    """
    root = tables or new_location(spark, "tables")
    name, _, keys, day = FACTS["receivables"]
    load = lambda rows: merge(B.bronze_receivables(rows, s.loaded_at, with_version=True), root, name, keys, day)
    counts = take_new_files(spark, files, landed_schema("ar_items"), f"{root}/{name}/_files", load)
    last = newest_version(spark, root, name)
    counts["table_rows"] = sum(p.rows for p in last.parts) if last else 0
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} long" for c in counts))


def watermark_state(spark: SparkSession, folder: str) -> DataFrame:
    """Cursor per incremental source after a first load."""
    L = Landing(spark, folder)
    return R.watermark_state({
        "sales_order": L.vbak.select("erdat"),
        "billing": L.vbrk.select("erdat"),
        "receivables": L.ar_items.select("budat"),
    })


# --------------------------------------------------------------------------- refreshes


def changed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects changed since the change cursor, routed to their entity."""
    return R.changed_objects(Landing(spark, folder).change_log, DEFAULT_SETTINGS.change_cursor)


def refresh_changed(spark: SparkSession, folder: str, entity: str, s: RunSettings, tables: str | None) -> DataFrame:
    """Bring an entity's Bronze table up to date with the change log.

    Objects changed since the last refresh are re-read in full and replace
    their stored rows; deleted ones leave.  The change cursor is stored after
    the table.  Without a stored table, rows from the change cursor on make it.
    """
    landing, root, name = Landing(spark, folder), tables or new_location(spark, "tables"), f"bronze_{entity}"
    done = newest_version(spark, root, f"{name}_changes")
    cursor = done.cursor if done and done.cursor else s.change_cursor
    log = _store(spark, R.changed_objects(landing.change_log, cursor).where(F.col("entity") == entity), f"changed-{entity}")
    stored = replace_stored(spark, landing, entity, log.select("object_id"), cursor, s, root)
    publish(log, root, f"{name}_changes", cursor_of=lambda rows: rows.agg(F.greatest(F.max("last_change"), F.lit(cursor))).first()[0])
    return stored


def replace_stored(spark: SparkSession, landing: Landing, entity: str, changed: DataFrame, cursor, s: RunSettings, root: str) -> DataFrame:
    """Replace the stored Bronze rows of the ``changed`` objects (one column) by what is landed now.

    Without a stored table, rows created from ``cursor`` on make it first.
    """
    name, key = f"bronze_{entity}", R.OBJECT_COLUMNS[entity]
    before = read_table(spark, root, name)
    fresh = R.bronze_rows(entity, landing, s.loaded_at, only=changed)
    if entity not in ("sales_order", "billing"):
        target = before if before is not None else R.bronze_rows(entity, landing, s.loaded_at, cursor)
        return publish(replace_objects(target, fresh, changed, key), root, name)
    if before is None:
        return bare(merge(replace_objects(R.bronze_rows(entity, landing, s.loaded_at, cursor), fresh, changed, key), root, name, B.BILLING_KEYS, "erdat"))
    fresh = _store(spark, fresh, f"fresh-{entity}")
    gone = before.join(changed.toDF(key), key, "left_semi").join(fresh, list(B.BILLING_KEYS), "left_anti").select(*B.BILLING_KEYS)
    return bare(merge(fresh, root, name, B.BILLING_KEYS, "erdat", gone=gone, replace=True))


def billing_change_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze billing with every changed invoice re-read in full."""
    return refresh_changed(spark, folder, "billing", s, tables)


def sales_order_change_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze sales orders with every changed order re-read in full."""
    return refresh_changed(spark, folder, "sales_order", s, tables)


def customer_change_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze customers with every changed customer re-read."""
    return refresh_changed(spark, folder, "customer", s, tables)


def material_change_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze materials with every changed material re-read."""
    return refresh_changed(spark, folder, "material", s, tables)


def equipment_change_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze equipment with every changed unit re-read."""
    return refresh_changed(spark, folder, "equipment", s, tables)


def apply_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer master with field-level change documents applied."""
    L = Landing(spark, folder)
    return R.apply_customer_changes(L.kna1, L.change_log)


def cancellation_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze billing with the rows of every cancelled invoice as landed now.

    A cancellation changes an old invoice without changing its creation date, so a cursor load keeps the earlier version.
    """
    L = Landing(spark, folder)
    return replace_stored(spark, L, "billing", R.cancelled_invoices(L.vbrk), s.change_cursor, s, tables or new_location(spark, "tables"))


def late_clearing_refresh(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Bronze receivables with every item cleared since the change cursor as landed now, whatever its posting date."""
    L, root, name = Landing(spark, folder), tables or new_location(spark, "tables"), "bronze_receivables"
    if newest_version(spark, root, name) is None:
        merge(B.bronze_receivables(L.ar_items, s.loaded_at, s.change_cursor, with_version=True), root, name, B.RECEIVABLE_KEYS, "budat")
    late = B.bronze_receivables(R.late_clearings(L.ar_items, s.change_cursor), s.loaded_at, with_version=True)
    return bare(merge(late, root, name, B.RECEIVABLE_KEYS, "budat", replace=True))


def incremental_replay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where a two-window load with a replay differs from one full load."""
    L = Landing(spark, folder)
    s = DEFAULT_SETTINGS
    return R.incremental_replay_check(L.vbrk, L.vbrp, L.vbpa, s.replay_split, s.loaded_at)


# --------------------------------------------------------------------------- profiling and validation


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, rows that are not NULL throughout and distinct rows, as landed, of each table."""
    L = Landing(spark, folder)
    parts = [P.row_counts(t, L.table(t)) for t in ERP_TABLES]
    return _union(parts)


def raw_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks, padding, sentinels and bad dates/amounts of every landed column."""
    L = Landing(spark, folder)
    return P.raw_value_profiles({t: L.table(t) for t in ERP_TABLES})


def billing_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of category, status and cancellation codes on billing headers."""
    return P.code_frequency(Landing(spark, folder).vbrk, ["vbtyp", "rfbsk", "fksto"])


def grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur more than once in each extract whose grain is declared."""
    L = Landing(spark, folder)
    s = DEFAULT_SETTINGS
    checks = [
        P.grain_check("kna1", L.kna1, ["kunnr"]),
        P.grain_check("customer_extract", B.bronze_customer(L.kna1, L.adrc, s.loaded_at), ["customer_number"]),
        P.grain_check("vbak", L.vbak, ["vbeln"]),
        P.grain_check("vbap", L.vbap, ["vbeln", "posnr"]),
        P.grain_check("vbrk", L.vbrk, ["vbeln"]),
        P.grain_check("vbrp", L.vbrp, ["vbeln", "posnr"]),
        P.grain_check("equi", L.equi, ["equnr"]),
        P.grain_check("equi_batch", L.equi, ["charge", "swerk"], where=non_blank("charge")),
        P.grain_check("ar_items", L.ar_items, list(B.RECEIVABLE_KEYS)),
    ]
    return _union(checks)


def gold_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs and malformed dates or amounts per column of the invoice item feed."""
    return V.gold_contract_check(gold_invoice_item(spark, folder), ["issuedAt", "createdAt", "updatedAt"],
                                 ["itemQuantity", "itemUnitValue", "itemTotalValue"])


def golden_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the census feed and an independent rebuild of it.

    The expected side is rebuilt from the stored Bronze and Silver layers
    (written and read back), so the diff checks the whole store-and-reload
    path against the in-memory chain; a correct pipeline gives no rows.
    """
    expected = gold_sales_census(spark, folder)
    L = Landing(spark, folder)
    s = DEFAULT_SETTINGS
    bill = _store(spark, S.silver_billing(B.bronze_billing(L.vbrk, L.vbrp, L.vbpa, s.loaded_at)), "silver-billing")
    mat = _store(spark, materials(spark, folder), "silver-material")
    equ = _store(spark, equipment(spark, folder), "silver-equipment")
    cus = _store(spark, customers(spark, folder), "silver-customer")
    actual = G.gold_sales_census(bill, equ, cus, mat)
    return V.golden_diff(actual, expected)


# --------------------------------------------------------------------------- discovery and audits


def machinery_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """Manufacturer codes among machinery materials."""
    return D.machinery_manufacturers(Landing(spark, folder).mara)


def division_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Machinery division codes labelled Machinery or Check pattern."""
    return D.division_profile(Landing(spark, folder).mara)


def credit_sign_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Negative versus positive credit-memo item amounts."""
    L = Landing(spark, folder)
    return D.credit_sign_audit(L.vbrk, L.vbrp)


def plants_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Plants on invoice lines with their line counts."""
    return D.plants_in_use(Landing(spark, folder).vbrp)


def equipment_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of machinery invoice lines that find their unit."""
    return D.equipment_match_rate(billing(spark, folder), materials(spark, folder), equipment(spark, folder))


def unmatched_machine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Machinery invoice lines without a unit, with the reason."""
    return D.unmatched_machine_lines(billing(spark, folder), materials(spark, folder), equipment(spark, folder))


def shared_batch_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Batches holding several units in a plant, and the unit kept."""
    return D.shared_batch_equipment(equipment(spark, folder))


def seller_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a missing, item-only or ambiguous seller."""
    L = Landing(spark, folder)
    return D.seller_conflicts(L.vbak, L.vbrk, L.vbpa)


def seller_scalar_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Header seller per invoice by single-value lookup, left open where there are several matches."""
    L = Landing(spark, folder)
    return D.seller_scalar_lookup(L.vbrk, L.vbpa)


def dated_address_join(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with every default address version valid on the as-of date."""
    L = Landing(spark, folder)
    return D.dated_address_join(L.kna1, L.adrc, DEFAULT_SETTINGS.as_of)


def invoices_for_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines billing items of machine orders (one hop)."""
    L = Landing(spark, folder)
    return D.invoices_for_orders(L.vbak, L.vbrp)


def scoped_billing_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice headers of one sales organisation from a date on."""
    return D.scoped_billing_extract(Landing(spark, folder).vbrk)


def newest_invoices_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most recent invoices by billing date."""
    return D.newest_invoices_top(Landing(spark, folder).vbrk)


def receivable_status_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Receivable items tagged OPEN or CLEARED."""
    return D.receivable_status_tags(Landing(spark, folder).ar_items)


def seller_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers who hold a customer account, with contact data."""
    L = Landing(spark, folder)
    return D.seller_directory(L.vbpa, L.kna1, L.adrc)


def census_reconciliation(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoice lines and their value by company, currency and outcome: reported by the census, or why not."""
    return D.census_reconciliation(billing(spark, folder, s), customer_lookup(spark, folder, s), materials(spark, folder, s), s.brand)


def store_brand_rules(spark: SparkSession, rules: str, tables: str) -> DataFrame:
    """Replace the stored rule table by the rows of a CSV; earlier versions stay readable."""
    return publish(config_csv_load(spark, rules, BRAND_RULE_COLUMNS), tables, "brand_rules")


def brand_rule_preview(spark: SparkSession, folder: str, rules: str, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Materials that the rules in the CSV ``rules`` would classify otherwise than the current ones, with their invoice lines."""
    L = Landing(spark, folder)
    return D.reclassified_materials(B.bronze_material(L.mara, L.makt, s.loaded_at), billing(spark, folder, s), s.brand_rules, brand_rules(spark, rules))


# --------------------------------------------------------------------------- export and delivery


def mark_invoice_items_sent(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Remember the current invoice item feed as delivered, by one hash for each column of a record."""
    feed = G.gold_invoice_item(billing(spark, folder, s), customer_lookup(spark, folder, s), materials(spark, folder, s), s=s)
    return publish(fingerprints(feed), tables or new_location(spark, "tables"), "sent_invoice_item")


def invoice_items_to_send(spark: SparkSession, folder: str, s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Invoice item records that are new or changed since those remembered as delivered; all of them before the first delivery."""
    feed = G.gold_invoice_item(billing(spark, folder, s), customer_lookup(spark, folder, s), materials(spark, folder, s), s=s)
    sent = read_table(spark, tables, "sent_invoice_item") if tables else None
    return changed_records(feed, sent if sent is not None else fingerprints(feed.limit(0)))


def template_ingest_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Trim a landed table, drop all-NULL rows, store it and check the counts.

    Rows read and rows kept are counted by observations during the write, so
    the table is scanned once; rows written come from the stored copy.
    """
    from pyspark.sql import Observation

    read_obs, clean_obs = Observation("rows_read"), Observation("rows_clean")
    vbrp = Landing(spark, folder).vbrp.observe(read_obs, F.count(F.lit(1)).alias("n"))
    cleaned = trim_strings(vbrp).na.drop(how="all").observe(clean_obs, F.count(F.lit(1)).alias("n"))
    target = new_location(spark, "ingest-vbrp")
    cleaned.write.mode("errorifexists").parquet(target)
    stored = spark.read.parquet(target)
    rows_read, rows_clean, rows_written = read_obs.get["n"], clean_obs.get["n"], stored.count()
    if rows_clean != rows_written or rows_clean > rows_read:
        raise RuntimeError(f"ingest counts disagree: read {rows_read}, clean {rows_clean}, written {rows_written}")
    return stored


def template_gold_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of a stored table's first column, written as CSV."""
    counts = first_column_counts(Landing(spark, folder).vbrp)
    write_csv(counts, new_location(spark, "vbrp-counts-csv"))
    return counts


def gold_feed_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The census feed exported as CSV, read back and compared with the feed by row count and checksum."""
    feed = gold_sales_census(spark, folder)
    back = export_csv(feed, new_location(spark, "census-csv"))
    V.require_equal(feed, back, "the census feed and its CSV export")
    return back


def payload_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice item feed packed into stored JSON payloads of at most 500 records."""
    batches = BT.payload_batches(gold_invoice_item(spark, folder), "invoiceItem", DEFAULT_SETTINGS.batch_size,
                                 staging=new_location(spark, "records-invoice-item"))
    return write_json_lines(batches, new_location(spark, "payloads-invoice-item"))


FEEDS = {
    "customer": gold_customer, "property": gold_property, "item": gold_item, "seller": gold_seller,
    "order": gold_order, "orderItem": gold_order_item, "invoice": gold_invoice,
    "invoiceItem": gold_invoice_item, "receivable": gold_receivable, "salesCensus": gold_sales_census,
}


def deliver_feeds(spark: SparkSession, folder: str, transport, log_path: str, policy: DL.DeliveryPolicy = DL.DeliveryPolicy(),
                  s: RunSettings = DEFAULT_SETTINGS, tables: str | None = None) -> DataFrame:
    """Send the ten feeds' batches that the log at ``log_path`` does not list as delivered; returns the outcome of each batch."""
    parts = [BT.payload_batches(fn(spark, folder, s, tables), name, s.batch_size, staging=new_location(spark, f"records-{name}"))
             for name, fn in FEEDS.items()]
    batches = write_json_lines(_union(parts), new_location(spark, "payloads-all"))
    return DL.final_outcomes(DL.deliver_batches(batches, transport, log_path, policy))


# --------------------------------------------------------------------------- streams


def billing_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed billing files into Bronze billing and return the table."""
    return _fold_stream(spark, folder, FS.BILLING)


def change_log_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change log into the per-object change signal and return it."""
    location = new_location(spark, "stream-changes")
    query = start_change_stream(spark, landed_stream_path(folder, "change_log"), location, f"{location}/_checkpoint")
    query.awaitTermination()
    return change_signal(spark, location)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def receivable_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open receivable amounts by days-past-due bucket as of the run's date."""
    s, extra = DEFAULT_SETTINGS, ("shkzg", "wrbtr")
    bronze = B.audit(B.receivable_extract(Landing(spark, folder).ar_items, extra=extra), "receivables", s.loaded_at)
    return D.receivable_aging(S.silver_receivable(bronze, s.as_of, extra), s.as_of)


def payload_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice item feed versus the records unpacked from its stored payloads."""
    feed = gold_invoice_item(spark, folder)
    batches = write_json_lines(BT.payload_batches(feed, "invoiceItem", DEFAULT_SETTINGS.batch_size,
                                                  staging=new_location(spark, "records-check")),
                               new_location(spark, "payloads-check"))
    return BT.payload_round_trip(feed, batches)


# --------------------------------------------------------------------------- extraction views


def extract_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer view with default address versions."""
    L = Landing(spark, folder)
    return VW.extract_customer(L.kna1, L.adrc)


def extract_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller view: distinct seller partner numbers."""
    return VW.extract_seller(Landing(spark, folder).vbpa)


def extract_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sales order item view with header and seller."""
    L = Landing(spark, folder)
    return VW.extract_sales_order(L.vbak, L.vbap, L.vbpa)


def extract_material(spark: SparkSession, folder: str) -> DataFrame:
    """Material view with Spanish description, one row per material and plant."""
    L = Landing(spark, folder)
    return VW.extract_material(L.mara, L.makt, L.marc)


def extract_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billing item view with header, seller, order reference and batch."""
    L = Landing(spark, folder)
    return VW.extract_billing(L.vbrk, L.vbrp, L.vbpa)


def extract_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment view with Spanish description."""
    L = Landing(spark, folder)
    return VW.extract_equipment(L.equi, L.eqkt)


def extract_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Receivable item view, open and cleared."""
    return VW.extract_receivables(Landing(spark, folder).ar_items)


def extract_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Change document view of the six routed object classes."""
    return VW.extract_change_log(Landing(spark, folder).change_log)


def sales_order_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed order files into Bronze sales orders and return the table."""
    return _fold_stream(spark, folder, FS.SALES_ORDER)


def receivable_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed customer items into Bronze receivables and return the table."""
    return _fold_stream(spark, folder, FS.RECEIVABLES)


def _fold_stream(spark: SparkSession, folder: str, spec) -> DataFrame:
    location = new_location(spark, f"stream-{spec.source}")
    landed = {t: landed_stream_path(folder, t) for t in spec.tables}
    FS.start_fold_stream(spark, spec, landed, location, f"{location}/_checkpoint",
                         loaded_at=DEFAULT_SETTINGS.loaded_at).awaitTermination()
    return FS.current_bronze(spark, location, spec)
