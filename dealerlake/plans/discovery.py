"""Discovery, audit and fixture-style queries over landed and Silver tables.

These answer the questions a data team asks before trusting the rules:
which codes occur, which sellers are missing or ambiguous, how many machine
lines find their unit.  All are grouped aggregates or semi joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import flag_set, is_blank, non_blank, parse_amount, parse_date, strip_spaces
from dealerlake.functions.rules import brand_and_category
from dealerlake.operators.relational import (
    distinct_rows,
    latest_per_key,
    lookup,
    semi_filter,
)
from dealerlake.plans.gold import census_equipment, item_number
from dealerlake.plans.silver import silver_material

T = strip_spaces


# --------------------------------------------------------------------------- code discovery


def machinery_manufacturers(mara: DataFrame) -> DataFrame:
    """Manufacturer codes among machinery divisions (``M...``), with counts."""
    machines = mara.where(T("spart").startswith("M"))
    return machines.groupBy(T("mfrnr").alias("manufacturer")).agg(F.count(F.lit(1)).alias("n_materials"))


def division_profile(mara: DataFrame) -> DataFrame:
    """Each ``M...`` division labelled Machinery or, for MN/MU, a pattern to check."""
    rows = mara.where(F.col("spart").startswith("M"))
    counted = rows.groupBy(F.col("spart").alias("division")).agg(F.count(F.lit(1)).alias("n_materials"))
    label = F.when(F.col("division").startswith("MN") | F.col("division").startswith("MU"),
                   F.lit("Check pattern")).otherwise(F.lit("Machinery"))
    return counted.select("division", label.alias("label"), "n_materials")


def credit_sign_audit(vbrk: DataFrame, vbrp: DataFrame) -> DataFrame:
    """How many credit-memo item amounts are negative and how many positive."""
    credit_docs = vbrk.where(T("vbtyp") == "O").select("vbeln")
    items = semi_filter(vbrp, credit_docs, ["vbeln"])
    amount = parse_amount("netwr", 38, 2, blank_as_zero=False)
    signed = items.select(amount.alias("amount")).where(F.col("amount").isNotNull())
    sign = F.when(F.col("amount") < 0, F.lit("NEGATIVE")).otherwise(F.lit("POSITIVE"))
    return signed.groupBy(sign.alias("sign")).agg(F.count(F.lit(1)).alias("n_items"))


def plants_in_use(vbrp: DataFrame) -> DataFrame:
    """Plants on invoice lines with the number of lines each carries."""
    return vbrp.groupBy(T("werks").alias("plant")).agg(F.count(F.lit(1)).alias("n_lines"))


# --------------------------------------------------------------------------- census audits


def machine_lines(billing: DataFrame, material: DataFrame) -> DataFrame:
    machines = material.where(F.col("is_jd_machine")).select("material_id")
    return semi_filter(billing, machines, ["material_id"])


def _with_unit(lines: DataFrame, equipment: DataFrame) -> DataFrame:
    return lookup(lines, census_equipment(equipment).select("batch", "plant", "_equipment_id"),
                  ["batch", "plant"], ["batch", "plant"], how="left",
                  matchable=non_blank("batch"), spread=F.concat_ws("_", "billing_id", "billing_item"))


def equipment_match_rate(billing: DataFrame, material: DataFrame, equipment: DataFrame) -> DataFrame:
    """Share of machinery invoice lines whose unit is found on batch and plant."""
    lines = _with_unit(machine_lines(billing, material), equipment)
    totals = lines.agg(
        F.count(F.lit(1)).alias("machine_lines"),
        F.count_if(F.col("_equipment_id").isNotNull()).alias("matched"),
    )
    return totals.select(
        "machine_lines", "matched", (F.col("machine_lines") - F.col("matched")).alias("unmatched"),
        F.when(F.col("machine_lines") > 0, F.col("matched") / F.col("machine_lines")).cast("double")
        .alias("match_share"),
    )


def unmatched_machine_lines(billing: DataFrame, material: DataFrame, equipment: DataFrame) -> DataFrame:
    """Machinery lines without a unit, with the reason, for the census owners."""
    lines = _with_unit(machine_lines(billing, material), equipment).where(F.col("_equipment_id").isNull())
    known_batches = equipment.where(non_blank("batch")).groupBy("batch").agg(F.lit(True).alias("_known"))
    lines = lookup(lines.drop("_equipment_id"), known_batches, ["batch"], ["batch"], how="left",
                   matchable=non_blank("batch"), spread=F.concat_ws("_", "billing_id", "billing_item"))
    reason = (F.when(is_blank("batch"), F.lit("blank batch"))
              .when(F.col("_known"), F.lit("plant differs"))
              .otherwise(F.lit("unknown batch")))
    return lines.select("billing_id", "billing_item", "batch", "plant", "material_id", reason.alias("reason"))


def census_reconciliation(billing: DataFrame, customer: DataFrame, material: DataFrame, brand: str) -> DataFrame:
    """Every invoice line under one outcome: reported by the census, or the first reason why it is not.

    The two lookups are reduced to one row per key, so a customer with several addresses counts a line once.  Lines
    and values are added up per company and currency; values keep their sign, and a missing one counts as 0.
    """
    customers = customer.groupBy("customer_id").agg(F.lit(True).alias("_customer"))
    materials = material.groupBy("material_id").agg(F.bool_or(F.col("brand") == brand).alias("_brand"))
    lines = lookup(billing.select("is_cancelled", "customer_id", "material_id", "company_code", "currency", "net_value_item"), customers, ["customer_id"], ["customer_id"])
    lines = lookup(lines, materials, ["material_id"], ["material_id"])
    outcome = (F.when(F.col("is_cancelled"), "cancelled")
               .when(F.col("_customer").isNull(), "unknown customer")
               .when(F.col("_brand").isNull(), "unknown material")
               .when(~F.col("_brand"), "other brand")
               .otherwise("reported"))
    return lines.groupBy("company_code", "currency", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("net_value_item", F.lit(0).cast("decimal(15,2)"))).cast("decimal(25,2)").alias("net_value"))


def reclassified_materials(bronze_material: DataFrame, billing: DataFrame, current, proposed) -> DataFrame:
    """Materials whose brand or category differs between two rule sets, with their invoice lines; both sets are applied in one pass."""
    typed = silver_material(bronze_material, current)
    brand, category = brand_and_category(proposed)
    moved = typed.select(
        "material_id", F.col("brand").alias("old_brand"), F.col("item_category").alias("old_category"), brand.alias("new_brand"), category.alias("new_category"),
    ).where((F.col("old_brand") != F.col("new_brand")) | (F.col("old_category") != F.col("new_category")))
    lines = billing.groupBy("material_id").agg(F.count(F.lit(1)).alias("_lines"))
    return lookup(moved, lines, ["material_id"], ["material_id"]).select(*moved.columns, F.coalesce("_lines", F.lit(0)).cast("bigint").alias("invoice_lines"))


def shared_batch_equipment(equipment: DataFrame) -> DataFrame:
    """Batches holding two or more units in a plant, and the unit the census keeps."""
    units = equipment.where(non_blank("batch"))
    grouped = units.groupBy("batch", "plant").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.min(F.struct(item_number("equipment_id").alias("_n"), F.col("equipment_id"))).alias("_kept"),
        F.count_distinct("serial_number").alias("serials"),
    )
    return grouped.where(F.col("n_units") >= 2).select(
        "batch", "plant", "n_units", F.col("_kept.equipment_id").alias("kept_equipment_id"), "serials"
    )


def seller_conflicts(vbak: DataFrame, vbrk: DataFrame, vbpa: DataFrame) -> DataFrame:
    """Orders and invoices whose seller is missing, item-level only or ambiguous."""
    docs = (distinct_rows(vbak.select("vbeln")).withColumn("doc_kind", F.lit("order"))
            .unionByName(distinct_rows(vbrk.select("vbeln")).withColumn("doc_kind", F.lit("invoice"))))
    seller_rows = vbpa.where((T("parvw") == "VE") & non_blank("parnr"))
    header = T("posnr") == "000000"
    stats = seller_rows.groupBy("vbeln").agg(
        F.count_distinct(F.when(header, F.col("parnr"))).alias("_n_header"),
        F.count_if(~header).alias("_n_item"),
    )
    rows = lookup(docs, stats, ["vbeln"], ["vbeln"], how="left")
    n_header = F.coalesce(F.col("_n_header"), F.lit(0)).cast("bigint")
    issue = (F.when(n_header >= 2, F.lit("multiple"))
             .when((n_header == 0) & (F.coalesce(F.col("_n_item"), F.lit(0)) > 0), F.lit("item only"))
             .when(F.col("_n_header").isNull(), F.lit("none")))
    return rows.select("vbeln", "doc_kind", issue.alias("issue"), n_header.alias("n_header_sellers")).where(
        F.col("issue").isNotNull()
    )


# --------------------------------------------------------------------------- fixture-style extracts


def seller_scalar_lookup(vbrk: DataFrame, vbpa: DataFrame) -> DataFrame:
    """Each invoice's header seller by a single-value lookup, and the number of matches.

    The lookup never picks one of several matches: such an invoice keeps its
    row without a seller and shows their number.  Exact repeats of a partner
    row are one partner pulled twice and count once.
    """
    matches = distinct_rows(vbpa.where((F.col("posnr") == "000000") & (F.col("parvw") == "VE"))).groupBy("vbeln").agg(
        F.count(F.lit(1)).alias("_n"), F.min("kunnr").alias("_kunnr")
    )
    rows = lookup(vbrk.select("vbeln", "kunag"), matches, ["vbeln"], ["vbeln"], how="left")
    return rows.select("vbeln", "kunag", F.when(F.col("_n") == 1, F.col("_kunnr")).alias("seller"),
                       F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_matches"))


def dated_address_join(kna1: DataFrame, adrc: DataFrame, as_of: date) -> DataFrame:
    """Customers with every default address version valid on ``as_of``."""
    valid = adrc.where((T("nation") == "") & (F.try_to_date(T("date_from"), "yyyyMMdd") <= F.lit(as_of)))
    addr = valid.select("addrnumber", "date_from", "street", "city1", "tel_number")
    rows = lookup(kna1.select("kunnr", "adrnr"), addr, ["adrnr"], ["addrnumber"], how="left",
                  matchable=non_blank("adrnr"), spread=F.col("kunnr"))
    return rows.select("kunnr", "date_from", "street", "city1", "tel_number")


def invoices_for_orders(vbak: DataFrame, vbrp: DataFrame, order_type: str = "ZMAQ") -> DataFrame:
    """One hop of document flow: invoice lines billing items of machine orders."""
    orders = distinct_rows(vbak.where(T("auart") == order_type).select(T("vbeln").alias("_ord")))
    lines = vbrp.select(T("aubel").alias("order_id"), T("aupos").alias("order_item"),
                        T("vbeln").alias("billing_id"), T("posnr").alias("billing_item"))
    hits = lines.join(orders, lines["order_id"] == orders["_ord"], "left_semi")
    return distinct_rows(hits)


def scoped_billing_extract(vbrk: DataFrame, org: str = "CL10", since_date: date = date(2025, 1, 1),
                           prefix: str = "Z") -> DataFrame:
    """Invoice headers of one sales organisation from a date on, with a customer and a type prefix."""
    cond = ((T("vkorg") == org) & (parse_date("fkdat") >= F.lit(since_date)) & non_blank("kunag")
            & F.col("fkart").startswith(prefix))
    return vbrk.where(cond).select("vbeln", "fkart", "fkdat", "vkorg", "kunag", "netwr")


def newest_invoices_top(vbrk: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent invoices by billing date, in a repeatable order.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k followed by a
    merge of at most ``n`` rows per partition, so only the preview is ranked.
    """
    headers = latest_per_key(vbrk, ["vbeln"], [parse_date("aedat"), flag_set("fksto")])
    top = headers.select("vbeln", parse_date("fkdat").alias("billing_date"), "kunag").orderBy(
        F.col("billing_date").desc_nulls_last(), F.col("vbeln").asc()
    ).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("billing_date").desc_nulls_last(), F.col("vbeln").asc())))
    return ranked.select(F.col("rank").cast("int"), "vbeln", "billing_date", "kunag")


def receivable_status_tags(ar_items: DataFrame) -> DataFrame:
    """Tag items OPEN or CLEARED; open items get NULL clearing fields."""
    cleared = non_blank("augbl")
    return ar_items.select(
        "bukrs", "kunnr", "belnr", "gjahr", "buzei", "budat", "zfbdt", "dmbtr",
        F.when(cleared, F.lit("CLEARED")).otherwise(F.lit("OPEN")).alias("tag"),
        F.when(cleared, F.col("augbl")).alias("augbl"),
        F.when(cleared, F.col("augdt")).alias("augdt"),
    )


def seller_directory(vbpa: DataFrame, kna1: DataFrame, adrc: DataFrame) -> DataFrame:
    """Sellers who hold a customer account, with tax ID, name, phone and creation date."""
    seller_accounts = distinct_rows(
        vbpa.where((T("parvw") == "VE") & non_blank("kunnr")).select(T("kunnr").alias("kunnr"))
    )
    customers = kna1.join(seller_accounts, on="kunnr", how="inner").select(
        "kunnr", "stcd1", "name1", "erdat", "adrnr")
    phones = adrc.where(T("nation") == "").select("addrnumber", "tel_number")
    rows = lookup(customers, phones, ["adrnr"], ["addrnumber"], how="left",
                  matchable=non_blank("adrnr"), spread=F.col("kunnr"))
    return distinct_rows(rows.select(
        F.col("kunnr").alias("seller_account"), F.col("stcd1").alias("tax_id"), F.col("name1").alias("name"),
        F.col("tel_number").alias("phone"), F.lit("").alias("email"), F.col("erdat").alias("created"),
    ))


# --------------------------------------------------------------------------- receivable aging

# Days-past-due buckets of open receivables: (label, first day, last day).
AGING_BUCKETS = (("not due", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over 90", 91, None))


def receivable_aging(receivable: DataFrame, as_of: date) -> DataFrame:
    """Open receivable amounts per company, customer and days-past-due bucket.

    Amounts are in the document's currency (``wrbtr``); credit items
    (``shkzg`` H) reduce what is owed.  Items without a due date are reported as ``no due date``.  One grouped
    aggregate; the status of open items depends on ``as_of`` and is
    recomputed on every run.
    """
    open_items = receivable.where(~F.col("is_cleared"))
    amount = parse_amount("wrbtr", 15, 2)
    owed = F.when(strip_spaces("shkzg") == "H", -amount).otherwise(amount)
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = F.when(F.col("due_date").isNull(), F.lit("no due date"))
    for label, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        bucket = bucket.when(cond, F.lit(label))
    return open_items.groupBy("company_code", "customer_id", "currency", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(owed).cast("decimal(25,2)").alias("open_amount"))
