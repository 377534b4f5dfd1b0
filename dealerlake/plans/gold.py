"""Gold layer: the partner feeds, all text and NULL-free.

Every feed ends in :func:`to_gold_text`.  Dimensions are reduced to one row
per key before a fact is enriched, so a lookup never multiplies fact rows;
left joins keep every fact row (only the census filters by brand and drops
cancelled lines).  Header feeds take their fields from the lowest-numbered
item with a grouped ``min(struct(...))``, which aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import non_blank, strip_zeros
from dealerlake.functions.formatting import composite_id, to_gold_text, unit_value
from dealerlake.operators.relational import lookup
from dealerlake.settings import DEFAULT_SETTINGS, RunSettings

# Sorts unparseable item numbers after every real one.
_NO_NUMBER = "1" + "0" * 30


def identification(s: RunSettings) -> Column:
    """``{company tax ID}_{plant}``, the partner's tenant key."""
    return F.lit(f"{s.company_tax_id}_{s.default_plant}")


def item_number(c: str) -> Column:
    return F.coalesce(F.col(c).try_cast("decimal(38,0)"), F.lit(_NO_NUMBER).cast("decimal(38,0)"))


def reportable_filter(df: DataFrame, brand: str, drop_cancelled: bool = False) -> DataFrame:
    """Rows of one brand and, for invoice lines, only those not cancelled."""
    rows = df.where(F.col("brand") == brand)
    return rows.where(~F.col("is_cancelled")) if drop_cancelled else rows


def customer_dim(customer: DataFrame) -> DataFrame:
    """One row per customer ID; address repeats share the name and tax ID."""
    return customer.groupBy("customer_id").agg(F.max("tax_id").alias("tax_id"), F.max("name").alias("name"))


def first_item(df: DataFrame, key: str, item: str, fields: list[str], *more: Column) -> DataFrame:
    """Fields of the lowest-numbered item per ``key``, and ``more`` aggregates over all its items."""
    packed = F.struct(item_number(item).alias("_n"), F.col(item).alias("_i"), *[F.col(f) for f in fields])
    best = df.groupBy(key).agg(F.min(packed).alias("_first"), *more)
    return best.select(key, *[F.col(f"_first.{f}").alias(f) for f in fields], *best.columns[2:])


def gold_customer(customer: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return to_gold_text(customer.select(
        identification(s).alias("identification"), F.col("customer_id").alias("id"),
        F.col("created_date").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
        F.col("name").alias("companyName"), F.col("tax_id").alias("clientIdentification"),
        F.col("phone").alias("phones"), "email",
    ))


def gold_property(customer: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return to_gold_text(customer.select(
        identification(s).alias("identification"), F.col("customer_id").alias("id"),
        F.col("created_date").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
        F.col("customer_id").alias("clientId"), F.col("name").alias("companyName"),
        F.lit(s.company_tax_id).alias("identificationProperty"),
    ))


def gold_item(material: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return to_gold_text(reportable_filter(material, s.brand).select(
        identification(s).alias("identification"), F.col("material_id").alias("id"),
        F.col("created_date").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
        F.col("material_id").alias("sku"), "description",
    ))


def gold_seller(seller: DataFrame) -> DataFrame:
    return to_gold_text(seller.select(
        F.col("seller_id").alias("identification"), F.col("seller_id").alias("id"), "document",
        F.col("name").alias("companyName"), F.col("phone").alias("phones"), "email",
        F.lit("").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
    ))


def gold_order(orders: DataFrame, customer: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One record per order; status '2' only if every item is rejected."""
    fields = ["created_date", "_loaded_at", "order_date", "customer_id", "seller_id"]
    status = (
        F.when(F.bool_and(F.col("status") == "2"), F.lit("2"))
        .when(F.bool_or(F.col("status") == "1"), F.lit("1"))
        .otherwise(F.lit("0")).alias("status")
    )
    rows = first_item(orders, "order_id", "order_item", fields, status).where("order_id is not null")
    rows = lookup(rows, customer_dim(customer).select("customer_id", "tax_id"), ["customer_id"], ["customer_id"])
    return to_gold_text(rows.select(
        identification(s).alias("identification"), F.col("order_id").alias("id"),
        F.col("created_date").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
        F.col("order_date").alias("issuedAt"), "status", F.col("customer_id").alias("clientId"),
        F.col("tax_id").alias("clientIdentification"), F.lit(s.company_tax_id).alias("companyIdentification"),
        F.col("seller_id").alias("sellers"),
    ))


def gold_order_item(orders: DataFrame, customer: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    rows = lookup(orders, customer_dim(customer).select("customer_id", "tax_id"), ["customer_id"], ["customer_id"])
    return to_gold_text(rows.select(
        identification(s).alias("identification"), composite_id("order_id", "order_item").alias("id"),
        F.col("order_id").alias("orderId"), F.col("order_date").alias("issuedAt"), "status",
        F.col("tax_id").alias("clientIdentification"), F.col("material_id").alias("idItem"),
        F.col("material_id").alias("itemSku"), F.col("description").alias("itemDescription"),
        F.col("sales_unit").alias("itemMeasureUnit"), "quantity",
        unit_value("net_value", "quantity").alias("netUnitValue"), F.col("net_value").alias("totalValue"),
        F.col("created_date").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
    ))


def gold_invoice(billing: DataFrame, customer: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One record per invoice; cancelled invoices stay."""
    fields = ["customer_id", "billing_date", "invoice_type", "invoice_status", "sales_order_ref",
              "created_date", "_loaded_at"]
    header = first_item(billing, "billing_id", "billing_item", fields)
    rows = lookup(header, customer_dim(customer).select("customer_id", "tax_id"), ["customer_id"], ["customer_id"])
    return to_gold_text(rows.select(
        identification(s).alias("identification"), F.col("billing_id").alias("id"),
        F.col("customer_id").alias("clientId"), F.col("tax_id").alias("clientDocument"),
        F.col("billing_id").alias("number"), F.lit("1").alias("serie"), F.col("billing_date").alias("issuedAt"),
        F.col("invoice_type").alias("type"), F.col("invoice_status").alias("status"),
        F.col("invoice_status").alias("statusId"), F.col("sales_order_ref").alias("orderId"),
        F.col("created_date").alias("createdAt"), F.col("_loaded_at").alias("updatedAt"),
    ))


def gold_invoice_item(billing: DataFrame, customer: DataFrame, material: DataFrame,
                      s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One record per invoice line; category comes from the material master."""
    rows = lookup(billing, customer_dim(customer).select("customer_id", "tax_id"), ["customer_id"], ["customer_id"])
    cats = material.select("material_id", F.col("item_category").alias("_material_category"))
    rows = lookup(rows, cats, ["material_id"], ["material_id"])
    credit = F.col("invoice_type") == "0"
    return to_gold_text(rows.select(
        identification(s).alias("identification"), composite_id("billing_id", "billing_item").alias("id"),
        F.col("billing_id").alias("number"), F.lit("1").alias("serie"), F.col("billing_date").alias("issuedAt"),
        F.col("sales_order_ref").alias("orderId"), F.col("invoice_type").alias("type"),
        F.col("customer_id").alias("clientId"), F.col("tax_id").alias("clientDocument"),
        F.when(credit, strip_zeros("cancelled_billing")).otherwise(F.lit("")).alias("parentInvoiceId"),
        F.col("cancelled_billing").alias("parentInvoice"), F.col("material_id").alias("itemId"),
        F.col("item_description").alias("itemDescription"), F.col("material_id").alias("itemSku"),
        F.col("sales_unit").alias("itemMeasureUnit"), F.col("billed_qty").alias("itemQuantity"),
        unit_value("net_value_item", "billed_qty").alias("itemUnitValue"),
        F.col("net_value_item").alias("itemTotalValue"), F.col("seller_id").alias("sellerIdentification"),
        F.col("_material_category").alias("category"), F.col("invoice_status").alias("status"),
        F.col("invoice_status").alias("statusId"), F.col("created_date").alias("createdAt"),
        F.col("_loaded_at").alias("updatedAt"),
    ))


def gold_receivable(receivable: DataFrame, customer: DataFrame, s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    names = customer_dim(customer).select("customer_id", F.col("name").alias("_customer_name"))
    rows = lookup(receivable, names, ["customer_id"], ["customer_id"])
    return to_gold_text(rows.select(
        identification(s).alias("identification"),
        composite_id("doc_number", "fiscal_year", "line_item").alias("id"),
        F.col("doc_number").alias("titlenumber"), F.col("customer_id").alias("clientId"),
        F.col("_customer_name").alias("supplierName"), F.col("document_date").alias("issuedAt"),
        F.col("doc_number").alias("number"), F.col("fiscal_year").alias("serie"),
        F.col("due_date").alias("originalDueAt"), F.col("due_date").alias("extendedDueAt"),
        F.col("amount").alias("netValue"), "status",
        F.when(F.col("is_cleared"), F.col("clearing_date")).alias("paidAt"),
        F.lit("").alias("sellers"), F.col("posting_date").alias("createdAt"),
        F.col("_loaded_at").alias("updatedAt"),
    ))


def census_equipment(equipment: DataFrame) -> DataFrame:
    """One unit per (batch, plant): the lowest numeric equipment ID wins."""
    units = equipment.where(non_blank("batch"))
    packed = F.struct(item_number("equipment_id").alias("_n"), F.col("equipment_id"), F.col("serial_number"),
                      F.col("model_name"), F.col("vehicle_state"))
    best = units.groupBy("batch", "plant").agg(F.min(packed).alias("_u"))
    return best.select("batch", "plant", F.col("_u.equipment_id").alias("_equipment_id"),
                       F.col("_u.serial_number").alias("_serial"), F.col("_u.model_name").alias("_model"),
                       F.col("_u.vehicle_state").alias("_state"))


def gold_sales_census(billing: DataFrame, equipment: DataFrame, customer: DataFrame, material: DataFrame,
                      s: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Uncancelled invoice lines of one brand with customer, seller and unit.

    Lines cancelled only through a cancellation document, and credit memos,
    stay.  Machines matched on batch and plant carry VIN, model and state;
    parts and unmatched machines carry ''.  Parts and lines with a blank batch
    cannot match, so they are spread by invoice instead of hashing to one partition.
    """
    lines = billing.where(~F.col("is_cancelled"))
    brand_materials = reportable_filter(material, s.brand).select(
        "material_id", F.col("is_jd_machine").alias("_is_machine"))
    rows = lookup(lines, brand_materials, ["material_id"], ["material_id"], how="inner")
    # Units come before names, so that names travel in one shuffle only.
    rows = lookup(rows, census_equipment(equipment), ["batch", "plant"], ["batch", "plant"], how="left",
                  matchable=F.col("_is_machine") & non_blank("batch"), spread=F.col("billing_id")).drop("batch")
    names = customer_dim(customer).select("customer_id", F.col("name").alias("_customer_name"))
    rows = lookup(rows, names, ["customer_id"], ["customer_id"], how="inner")
    machine_hit = F.col("_is_machine") & F.col("_equipment_id").isNotNull()
    return to_gold_text(rows.select(
        F.lit(s.dealer_code).alias("dealerCode"), F.col("billing_id").alias("billingDocument"),
        F.col("billing_item").alias("billingItem"), F.col("billing_date").alias("billingDate"),
        F.col("customer_id").alias("customerNumber"), F.col("_customer_name").alias("customerName"),
        F.col("material_id").alias("materialNumber"), F.col("item_description").alias("materialDescription"),
        F.col("billed_qty").alias("quantity"), F.col("net_value_item").alias("netValue"), "currency", "plant",
        F.when(machine_hit, F.col("_serial")).otherwise(F.lit("")).alias("chassi"),
        F.when(machine_hit, F.col("_model")).otherwise(F.lit("")).alias("model"),
        F.when(machine_hit, F.col("_state")).otherwise(F.lit("")).alias("vehicleState"),
        F.col("seller_id").alias("sellerCode"), F.col("invoice_type").alias("invoiceType"),
        F.col("_is_machine").alias("isMachinery"),
    ))
