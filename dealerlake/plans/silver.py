"""Silver layer: cleaned, typed entities independent of any consumer.

Each entity trims its text, strips leading zeros from identifiers, types
dates and amounts, and applies the business rules.  Inputs are Bronze
DataFrames; everything is one projection per entity plus, where a rule needs
another table, one key-unique lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import (
    clean_email,
    default_if_blank,
    digits_only,
    flag_set,
    merge_name_parts,
    non_blank,
    parse_amount,
    parse_date,
    strip_spaces,
    strip_zeros,
)
from dealerlake.functions.rules import (
    DEFAULT_BRAND_RULES,
    DEFAULT_VEHICLE_STATES,
    brand_and_category,
    invoice_status,
    invoice_type,
    order_item_status,
    receivable_flags,
    vehicle_state,
)
from dealerlake.operators.relational import lookup

T = strip_spaces


def silver_customer(bronze: DataFrame, default_country: str = "CL") -> DataFrame:
    """One row per Bronze customer row (address versions may repeat a customer)."""
    return bronze.select(
        strip_zeros("customer_number").alias("customer_id"),
        merge_name_parts("name1", "name2").alias("name"),
        digits_only("stcd1").alias("tax_id"),
        T("street").alias("street"),
        T("city").alias("city"),
        T("region").alias("region"),
        T("postal_code").alias("postal_code"),
        default_if_blank("country", default_country).alias("country"),
        digits_only("tel_number").alias("phone"),
        clean_email("email").alias("email"),
        flag_set("loevm").alias("is_deleted"),
        parse_date("erdat").alias("created_date"),
        F.col("_loaded_at"),
    )


def silver_seller(bronze: DataFrame) -> DataFrame:
    """One row per cleaned seller ID, so it joins the sellers on documents."""
    cleaned = bronze.select(
        strip_zeros("seller_id").alias("seller_id"),
        F.coalesce(T("seller_name"), F.lit("")).alias("name"),
        F.coalesce(T("document"), F.lit("")).alias("document"),
        F.coalesce(digits_only("phone"), F.lit("")).alias("phone"),
        F.coalesce(clean_email("email"), F.lit("")).alias("email"),
        F.col("_loaded_at"),
    )
    return cleaned.groupBy("seller_id").agg(
        F.max("name").alias("name"), F.max("document").alias("document"), F.max("phone").alias("phone"),
        F.max("email").alias("email"), F.max("_loaded_at").alias("_loaded_at"),
    )


def silver_material(bronze: DataFrame, rules=DEFAULT_BRAND_RULES) -> DataFrame:
    """Typed materials with rule-driven brand, category and brand flags."""
    base = bronze.select(
        strip_zeros("matnr").alias("material_id"),
        T("maktx").alias("description"),
        T("mtart").alias("material_type"),
        T("matkl").alias("material_group"),
        T("spart").alias("division"),
        T("meins").alias("base_uom"),
        T("mfrnr").alias("manufacturer"),
        F.coalesce(T("werks"), F.lit("")).alias("plant"),
        parse_date("ersda").alias("created_date"),
        F.col("_loaded_at"),
    )
    brand, category = brand_and_category(rules)
    typed = base.withColumns({"brand": brand, "item_category": category})
    return typed.select(
        "material_id", "description", "material_type", "material_group", "division", "base_uom",
        "manufacturer", "plant", "brand", "item_category",
        (F.col("item_category") == "PARTS").alias("is_jd_part"),
        (F.col("item_category") == "MACHINERY").alias("is_jd_machine"),
        "created_date", "_loaded_at",
    )


def silver_equipment(bronze: DataFrame, material: DataFrame, states=DEFAULT_VEHICLE_STATES) -> DataFrame:
    """Equipment with VIN, model from the material text and new/used state."""
    units = bronze.select(
        strip_zeros("equnr").alias("equipment_id"),
        F.coalesce(T("eqktx"), F.lit("")).alias("description"),
        T("sernr").alias("serial_number"),
        strip_zeros("matnr").alias("material_id"),
        T("hession").alias("batch"),
        T("swerk").alias("plant"),
        F.col("_loaded_at"),
    )
    mat = material.select("material_id", F.col("description").alias("model_name"), F.col("division").alias("_div"))
    joined = lookup(units, mat, ["material_id"], ["material_id"], how="left")
    return joined.select(
        "equipment_id", "description", "serial_number", "material_id", "batch", "plant", "model_name",
        vehicle_state(F.col("_div"), states).alias("vehicle_state"), "_loaded_at",
    )


def billed_order_items(vbrp: DataFrame) -> DataFrame:
    """Distinct (order, item) pairs that some invoice line bills."""
    links = vbrp.where(non_blank("aubel")).select(T("aubel").alias("_ord"), T("aupos").alias("_pos"))
    return links.groupBy("_ord", "_pos").agg(F.lit(True).alias("_billed"))


def silver_sales_order(bronze: DataFrame, vbrp: DataFrame) -> DataFrame:
    """Typed order items with status rejected ('2'), billed ('1') or open ('0').

    ``bronze`` must carry the item sales unit ``vrkme`` next to the Bronze
    columns.
    """
    billed = billed_order_items(vbrp)
    flagged = lookup(bronze, billed, [T("vbeln"), T("posnr")], ["_ord", "_pos"], how="left")
    return flagged.select(
        strip_zeros("vbeln").alias("order_id"),
        strip_zeros("posnr").alias("order_item"),
        T("auart").alias("order_type"),
        T("vkorg").alias("sales_org"),
        T("vtweg").alias("dist_channel"),
        T("spart").alias("division"),
        strip_zeros("kunnr").alias("customer_id"),
        strip_zeros("matnr").alias("material_id"),
        T("arktx").alias("description"),
        parse_amount("kwmeng", 13, 3).alias("quantity"),
        T("vrkme").alias("sales_unit"),
        parse_amount("netwr", 15, 2).alias("net_value"),
        T("waerk").alias("currency"),
        parse_date("audat").alias("order_date"),
        T("abgru").alias("rejection_reason"),
        T("werks").alias("plant"),
        strip_zeros("parnr").alias("seller_id"),
        order_item_status("abgru", F.coalesce(F.col("_billed"), F.lit(False))).alias("status"),
        parse_date("erdat").alias("created_date"),
        F.col("_loaded_at"),
    )


def silver_billing(bronze: DataFrame) -> DataFrame:
    """Typed invoice items with invoice type, status and cancellation flag."""
    return bronze.select(
        strip_zeros("vbeln").alias("billing_id"),
        strip_zeros("posnr").alias("billing_item"),
        T("fkart").alias("billing_type"),
        parse_date("fkdat").alias("billing_date"),
        T("vkorg").alias("sales_org"),
        T("vtweg").alias("dist_channel"),
        T("spart").alias("division"),
        strip_zeros("kunag").alias("customer_id"),
        strip_zeros("kunrg").alias("payer_id"),
        parse_amount("netwr_h", 15, 2).alias("net_value_header"),
        T("waerk").alias("currency"),
        T("bukrs").alias("company_code"),
        T("vbtyp").alias("sd_doc_category"),
        T("rfbsk").alias("billing_status"),
        flag_set("fksto").alias("is_cancelled"),
        T("sfakn").alias("cancelled_billing"),
        strip_zeros("matnr").alias("material_id"),
        T("arktx").alias("item_description"),
        parse_amount("fkimg", 13, 3).alias("billed_qty"),
        T("vrkme").alias("sales_unit"),
        parse_amount("netwr_i", 15, 2).alias("net_value_item"),
        parse_amount("mwsbp", 15, 2).alias("tax_amount"),
        T("werks").alias("plant"),
        T("matkl").alias("material_group"),
        T("pstyv").alias("item_category"),
        strip_zeros("aubel").alias("sales_order_ref"),
        T("charg").alias("batch"),
        strip_zeros("parnr").alias("seller_id"),
        invoice_type("vbtyp").alias("invoice_type"),
        invoice_status("fksto", "sfakn", "rfbsk").alias("invoice_status"),
        parse_date("erdat").alias("created_date"),
        F.col("_loaded_at"),
    )


def silver_receivable(bronze: DataFrame, as_of: date, extra: Sequence[str] = ()) -> DataFrame:
    """Typed receivable items with cleared and overdue flags and status; ``extra`` columns stay as landed.

    Status depends on ``as_of``; recompute it for open items on every run.
    """
    typed = bronze.select(
        T("bukrs").alias("company_code"),
        strip_zeros("kunnr").alias("customer_id"),
        T("belnr").alias("doc_number"),
        T("gjahr").alias("fiscal_year"),
        T("buzei").alias("line_item"),
        parse_date("budat").alias("posting_date"),
        parse_date("bldat").alias("document_date"),
        parse_date("zfbdt").alias("due_date"),
        parse_amount("dmbtr", 15, 2).alias("amount"),
        T("waers").alias("currency"),
        T("augbl").alias("clearing_doc"),
        parse_date("augdt").alias("clearing_date"),
        F.col("_loaded_at"), *extra,
    )
    cleared, overdue, status = receivable_flags("clearing_doc", "due_date", as_of)
    return typed.select(
        "company_code", "customer_id", "doc_number", "fiscal_year", "line_item", "posting_date",
        "document_date", "due_date", "amount", "currency", "clearing_doc", "clearing_date",
        cleared.alias("is_cleared"), overdue.alias("is_overdue"), status.alias("status"), "_loaded_at", *extra,
    )
