"""Bronze layer: extraction views landed as text plus audit columns.

Masters (customer, seller, material, equipment) are full snapshots; facts
(orders, billing, receivables) are cursor loads merged by key and version.
Every function returns a DataFrame; :func:`dealerlake.jobs.load_incremental`
stores a merged load and only then advances the cursor.

Repeated pulls are reduced with grouped ``max(struct(...))`` before any join,
so each header, item and partner list is one row per key when the joins run.
All three are dealt by document number, which the joins and merges then share.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import flag_set, non_blank, parse_date, strip_spaces
from dealerlake.operators.relational import distinct_rows, header_partner, keyed_upsert, latest_per_key, lookup


SALES_ORDER_COLUMNS = ("vbeln", "posnr", "auart", "vkorg", "vtweg", "spart", "kunnr", "matnr", "arktx", "kwmeng",
                       "netwr", "waerk", "audat", "abgru", "werks", "parnr", "erdat")
BILLING_COLUMNS = ("vbeln", "posnr", "fkart", "fkdat", "vkorg", "vtweg", "spart", "kunag", "kunrg", "netwr_h",
                   "waerk", "bukrs", "vbtyp", "rfbsk", "fksto", "sfakn", "matnr", "arktx", "fkimg", "vrkme",
                   "netwr_i", "mwsbp", "werks", "matkl", "pstyv", "aubel", "charg", "parnr", "erdat")
RECEIVABLE_COLUMNS = ("bukrs", "kunnr", "belnr", "gjahr", "buzei", "budat", "bldat", "zfbdt", "dmbtr", "waers",
                      "augbl", "augdt", "zterm", "xblnr")
RECEIVABLE_KEYS = ("bukrs", "kunnr", "belnr", "gjahr", "buzei")
BILLING_KEYS = ("vbeln", "posnr")
SALES_ORDER_KEYS = ("vbeln", "posnr")
# Document number by which the extracts of a fact are dealt among tasks.
DEALT_BY = {"sales_order": ["vbeln"], "billing": ["vbeln"], "receivables": ["belnr"]}


def audit(df: DataFrame, source: str, loaded_at: datetime) -> DataFrame:
    """Append ``_loaded_at`` and ``_source``."""
    return df.withColumns({"_loaded_at": F.lit(loaded_at).cast("timestamp"), "_source": F.lit(source)})


def since(date_text: str | Column, watermark: date | None) -> Column:
    """Cursor predicate: parsed date on or after the watermark, or unparseable.

    The bound is inclusive, so the last loaded day is read again, and rows
    whose date cannot be parsed are always loaded rather than lost.
    """
    if watermark is None:
        return F.lit(True)
    d = parse_date(date_text)
    return d.isNull() | (d >= F.lit(watermark))


# --------------------------------------------------------------------------- masters


def customer_extract(kna1: DataFrame, adrc: DataFrame) -> DataFrame:
    """Customers with every default-language address version.

    A customer without a matching address keeps one row with NULL address
    columns; a blank or NULL address number never matches.
    """
    default_addr = adrc.where(strip_spaces("nation") == "").select(
        "addrnumber", "street", "city1", "post_code1", "tel_number"
    )
    joined = lookup(
        kna1, default_addr, ["adrnr"], ["addrnumber"], how="left",
        matchable=non_blank("adrnr"), spread=F.col("kunnr"),
    )
    return joined.select(
        F.col("kunnr").alias("customer_number"), "name1", "name2", "street",
        F.col("city1").alias("city"), F.col("regio").alias("region"),
        F.col("post_code1").alias("postal_code"), F.col("land1").alias("country"),
        "tel_number", F.lit("").alias("email"), "stcd1", "stcd2", "loevm", "erdat",
    )


def customer_master(kna1: DataFrame) -> DataFrame:
    """Customer extract rows without addresses, one per customer.

    Lookups that need only a customer's ID, name or tax ID use this instead
    of :func:`customer_extract`: address versions repeat a customer but never
    change those fields, so the address table need not be read at all.
    """
    none = F.lit(None).cast("string")
    return kna1.select(
        F.col("kunnr").alias("customer_number"), "name1", "name2", none.alias("street"), none.alias("city"),
        F.col("regio").alias("region"), none.alias("postal_code"), F.col("land1").alias("country"),
        none.alias("tel_number"), F.lit("").alias("email"), "stcd1", "stcd2", "loevm", "erdat",
    )


def seller_extract(vbpa: DataFrame) -> DataFrame:
    """Distinct seller partner numbers (role VE) at header or item level."""
    sellers = vbpa.where((strip_spaces("parvw") == "VE") & non_blank("parnr")).select("parnr")
    return distinct_rows(sellers).select(
        F.col("parnr").alias("seller_id"), F.lit("").alias("seller_name"), F.lit("").alias("document"),
        F.lit("").alias("phone"), F.lit("").alias("email"),
    )


def spanish_texts(makt: DataFrame, language: str = "S") -> DataFrame:
    """One description per material in one language (copies collapse)."""
    return makt.where(strip_spaces("spras") == language).groupBy("matnr").agg(F.max("maktx").alias("maktx"))


def material_extract(mara: DataFrame, makt: DataFrame, language: str = "S") -> DataFrame:
    """Materials with their description; materials without one are left out."""
    texts = spanish_texts(makt, language)
    return mara.join(texts, on="matnr", how="inner").select(
        "matnr", "mtart", "matkl", "spart", "meins", "mfrnr", "maktx",
        F.lit(language).alias("spras"), F.lit("").alias("werks"), "ersda",
    )


def equipment_extract(equi: DataFrame) -> DataFrame:
    """Equipment units with serial number, batch and plant; deleted units stay."""
    return equi.select(
        "equnr", F.lit("").alias("eqktx"), "sernr", "matnr", F.col("charge").alias("hession"), "swerk", "erdat"
    )


# --------------------------------------------------------------------------- facts


ORDER_HEADER_COLUMNS = ("vbeln", "auart", "vkorg", "vtweg", "spart", "kunnr", "waerk", "audat", "erdat", "aedat")
ORDER_ITEM_COLUMNS = ("vbeln", "posnr", "matnr", "arktx", "kwmeng", "netwr", "abgru", "werks", "vrkme")


def order_headers(vbak: DataFrame, watermark: date | None = None) -> DataFrame:
    """Best header version per order: the latest change date (a combinable max)."""
    return latest_per_key(vbak.where(since("erdat", watermark)).select(*ORDER_HEADER_COLUMNS), ["vbeln"],
                          [parse_date("aedat")], deal_by=["vbeln"])


def order_items(vbap: DataFrame) -> DataFrame:
    """One row per order item (repeated pulls collapse)."""
    return latest_per_key(vbap.select(*ORDER_ITEM_COLUMNS), ["vbeln", "posnr"], deal_by=["vbeln"])


def assemble_sales_order(items: DataFrame, headers: DataFrame, sellers: DataFrame,
                         extra_item_columns: Sequence[str] = (), with_version: bool = False) -> DataFrame:
    """Join reduced items, headers and sellers into Bronze order rows."""
    rows = items.join(headers, on="vbeln", how="inner")
    rows = lookup(rows, sellers, ["vbeln"], ["vbeln"], how="left")
    out = [F.coalesce("parnr", F.lit("")).alias("parnr") if c == "parnr" else F.col(c)
           for c in (*SALES_ORDER_COLUMNS, *extra_item_columns)]
    if with_version:
        out.append(F.struct(parse_date("aedat").alias("changed")).alias("_version"))
    return rows.select(*out)


def sales_order_extract(vbak: DataFrame, vbap: DataFrame, vbpa: DataFrame, watermark: date | None = None,
                        extra_item_columns: Sequence[str] = (), with_version: bool = False) -> DataFrame:
    """Order items with header and header seller; one row per order item.

    The header version with the latest change date wins; headers created
    before the watermark are skipped.
    """
    return assemble_sales_order(order_items(vbap), order_headers(vbak, watermark), header_sellers(vbpa),
                                extra_item_columns, with_version)


BILLING_HEADER_COLUMNS = ("vbeln", "fkart", "fkdat", "vkorg", "vtweg", "spart", "kunag", "kunrg", "netwr", "waerk",
                          "bukrs", "vbtyp", "rfbsk", "fksto", "sfakn", "erdat", "aedat")
BILLING_ITEM_COLUMNS = ("vbeln", "posnr", "matnr", "arktx", "fkimg", "vrkme", "netwr", "mwsbp", "werks", "matkl",
                        "pstyv", "aubel", "charg")


def billing_headers(vbrk: DataFrame, watermark: date | None = None) -> DataFrame:
    """Best header version per invoice: latest change date, then cancelled first.

    The pick is a max over (change date, cancelled, row), so it can be taken
    over any split of the rows and combined again with the same function.
    """
    return latest_per_key(vbrk.where(since("erdat", watermark)).select(*BILLING_HEADER_COLUMNS), ["vbeln"],
                          [parse_date("aedat"), flag_set("fksto")], deal_by=["vbeln"])


def billing_items(vbrp: DataFrame) -> DataFrame:
    """One row per invoice item (repeated pulls collapse)."""
    return latest_per_key(vbrp.select(*BILLING_ITEM_COLUMNS), ["vbeln", "posnr"], deal_by=["vbeln"])


def header_sellers(vbpa: DataFrame) -> DataFrame:
    """Lowest header-level seller per document (combinable with ``min``)."""
    return header_partner(vbpa)


def billing_version() -> Column:
    """Version key of a billing row: header change date, then cancelled first."""
    return F.struct(parse_date("aedat").alias("changed"), flag_set("fksto").alias("cancelled"))


def assemble_billing(items: DataFrame, headers: DataFrame, sellers: DataFrame, with_version: bool = False) -> DataFrame:
    """Join reduced items, headers and sellers into Bronze billing rows.

    With ``with_version`` the rows carry ``_version`` so that later loads can
    be merged by the same rule (see :func:`merge_versions`).
    """
    rows = items.withColumnRenamed("netwr", "netwr_i").join(
        headers.withColumnRenamed("netwr", "netwr_h"), on="vbeln", how="inner")
    rows = lookup(rows, sellers, ["vbeln"], ["vbeln"], how="left")
    out = [F.coalesce("parnr", F.lit("")).alias("parnr") if c == "parnr" else F.col(c) for c in BILLING_COLUMNS]
    if with_version:
        out.append(billing_version().alias("_version"))
    return rows.select(*out)


def billing_extract(vbrk: DataFrame, vbrp: DataFrame, vbpa: DataFrame, watermark: date | None = None,
                    with_version: bool = False) -> DataFrame:
    """Invoice items with header and header seller; one row per invoice item.

    Per key the candidate with the latest header change date wins, then a
    cancelled header (``fksto = 'X'``), so a late cancellation replaces an
    earlier uncancelled pull.  Because the choice depends only on the header,
    the best header per invoice is picked first and then joined to the items.
    """
    return assemble_billing(billing_items(vbrp), billing_headers(vbrk, watermark), header_sellers(vbpa),
                            with_version)


def receivable_extract(ar_items: DataFrame, watermark: date | None = None, with_version: bool = False,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Open and cleared customer items, one row per five-part key.

    A cleared version beats an open one, then the latest clearing date.
    ``extra`` names further landed columns to keep.
    """
    rows = ar_items.where(since("budat", watermark)).select(
        *RECEIVABLE_KEYS, "budat", "bldat", "zfbdt", "dmbtr", "waers", "augbl", "augdt", *extra
    )
    best = latest_per_key(rows, RECEIVABLE_KEYS, [non_blank("augbl"), parse_date("augdt")], deal_by=["belnr"])
    out = [*RECEIVABLE_KEYS, "budat", "bldat", "zfbdt", "dmbtr", "waers", "augbl", "augdt",
           F.lit("").alias("zterm"), F.lit("").alias("xblnr"), *extra]
    if with_version:
        out.append(F.struct(non_blank("augbl").alias("cleared"), parse_date("augdt").alias("cleared_on"))
                   .alias("_version"))
    return best.select(*out)


# --------------------------------------------------------------------------- loads


def bronze_customer(kna1, adrc, loaded_at: datetime) -> DataFrame:
    return audit(customer_extract(kna1, adrc), "customer", loaded_at)


def bronze_seller(vbpa, loaded_at: datetime) -> DataFrame:
    return audit(seller_extract(vbpa), "seller", loaded_at)


def bronze_material(mara, makt, loaded_at: datetime) -> DataFrame:
    return audit(material_extract(mara, makt), "material", loaded_at)


def bronze_equipment(equi, loaded_at: datetime) -> DataFrame:
    return audit(equipment_extract(equi), "equipment", loaded_at)


def bronze_sales_order(vbak, vbap, vbpa, loaded_at: datetime, watermark: date | None = None,
                       extra_item_columns: Sequence[str] = (), with_version: bool = False) -> DataFrame:
    """Order items as text; with their version they also carry the sales unit, which Silver needs from a stored table."""
    if with_version:
        extra_item_columns = (*extra_item_columns, "vrkme")
    rows = audit(sales_order_extract(vbak, vbap, vbpa, watermark, extra_item_columns, with_version), "sales_order",
                 loaded_at)
    return _version_last(rows.withColumnRenamed("vrkme", "_sales_unit")) if with_version else rows


def _version_last(rows: DataFrame) -> DataFrame:
    return rows.select(*[c for c in rows.columns if c != "_version"], "_version")


def bronze_billing(vbrk, vbrp, vbpa, loaded_at: datetime, watermark: date | None = None,
                   with_version: bool = False) -> DataFrame:
    rows = audit(billing_extract(vbrk, vbrp, vbpa, watermark, with_version), "billing", loaded_at)
    return _version_last(rows) if with_version else rows


def bronze_receivables(ar_items, loaded_at: datetime, watermark: date | None = None,
                       with_version: bool = False) -> DataFrame:
    rows = audit(receivable_extract(ar_items, watermark, with_version), "receivables", loaded_at)
    return _version_last(rows) if with_version else rows


def merge_into(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed merge; an absent target means the first load.

    Rows that carry ``_version`` are merged by version, so a stale version
    reloaded by a later cursor window (an undated header is read by every
    window) never replaces a newer one; other rows are upserted.
    """
    if target is None:
        return updates
    if "_version" in target.columns and "_version" in updates.columns:
        return merge_versions(target, updates, keys)
    return keyed_upsert(target, updates, keys)


def merge_versions(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``_version`` across target and updates.

    This is the load's own tie rule applied across loads, so merging cursor
    windows in any order, or replaying one, gives the same table as a single
    full load.
    """
    both = target.unionByName(updates.select(*target.columns))
    return latest_per_key(both, keys, [F.col("_version")])
