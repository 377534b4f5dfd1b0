"""Extraction views: keyed, denormalised projections of the ERP tables.

These are the wide views the source system exposes for extraction, with
their business column names.  Repeated pulls in the landed tables are
reduced with the same one-row-per-key rules as the Bronze loads, so each view
honours its declared key.  Tables that are not part of the landed extracts
(plant data of materials, equipment texts) can be passed in when available;
without them their columns are NULL (or '' for texts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import non_blank, parse_date, strip_spaces
from dealerlake.operators.cleaning import project_rename
from dealerlake.operators.relational import distinct_rows, header_partner, latest_per_key, lookup
from dealerlake.plans import bronze as B
from dealerlake.plans.refresh import change_log_extract

# Source column to view column, per table, in view order.
CUSTOMER_VIEW = {
    "kunnr": "CustomerNumber", "name1": "Name1", "name2": "Name2", "stcd1": "TaxNumber1", "stcd2": "TaxNumber2",
    "ktokd": "AccountGroup", "land1": "Country", "regio": "Region", "spras": "Language", "brsch": "IndustrySector",
    "kukla": "CustomerClass", "erdat": "CreatedDate", "ernam": "CreatedBy", "loevm": "DeletionFlag",
    "street": "Street", "house_num1": "HouseNumber", "city1": "City", "city2": "District", "post_code1": "PostalCode",
    "addr_region": "AddrRegion", "addr_country": "AddrCountry", "tel_number": "Phone", "fax_number": "Fax",
}
SALES_ORDER_VIEW = {
    "vbeln": "SalesOrder", "posnr": "SalesOrderItem", "matnr": "Material", "arktx": "ItemDescription",
    "kwmeng": "OrderQty", "vrkme": "SalesUnit", "netwr_i": "NetValueItem", "werks": "Plant",
    "lgort": "StorageLocation", "matkl": "MaterialGroup", "pstyv": "ItemCategory", "abgru": "RejectionReason",
    "auart": "OrderType", "vkorg": "SalesOrg", "vtweg": "DistChannel", "spart": "Division", "vkbur": "SalesOffice",
    "vkgrp": "SalesGroup", "kunnr": "SoldToParty", "erdat": "CreatedDate", "erzet": "CreatedTime",
    "ernam": "CreatedBy", "netwr_h": "NetValueHeader", "waerk": "Currency", "erdat_h": "CreatedDateHeader",
    "parnr": "SellerPartner",
}
MATERIAL_VIEW = {
    "matnr": "Material", "mtart": "MaterialType", "matkl": "MaterialGroup", "spart": "Division",
    "prdha": "ProductHierarchy", "mfrnr": "Manufacturer", "mfrpn": "MfgPartNumber", "meins": "BaseUOM",
    "brgew": "GrossWeight", "ntgew": "NetWeight", "gewei": "WeightUnit", "lvorm": "DeletionFlag",
    "ersda": "CreatedDate", "laeda": "LastChangeDate", "werks": "Plant", "dispo": "MRPController",
    "dismm": "MRPType", "plifz": "PlannedDelivTime", "eisbe": "SafetyStock", "lgrad": "ServiceLevel",
    "maktx": "MaterialDescription",
}
BILLING_VIEW = {
    "vbeln": "BillingDocument", "posnr": "BillingItem", "matnr": "Material", "arktx": "ItemDescription",
    "fkimg": "BilledQty", "vrkme": "SalesUnit", "netwr_i": "NetValueItem", "mwsbp": "TaxAmount", "werks": "Plant",
    "lgort": "StorageLocation", "matkl": "MaterialGroup", "pstyv": "ItemCategory", "aubel": "SalesOrder",
    "aupos": "SalesOrderItem", "vgbel": "ReferenceDoc", "vgpos": "ReferenceItem", "charg": "Batch",
    "fkart": "BillingType", "fkdat": "BillingDate", "vkorg": "SalesOrg", "vtweg": "DistChannel", "spart": "Division",
    "kunag": "SoldToParty", "kunrg": "Payer", "netwr_h": "NetValueHeader", "waerk": "Currency",
    "bukrs": "CompanyCode", "vbtyp": "SDDocCategory", "rfbsk": "BillingStatus", "fksto": "CancelledFlag",
    "sfakn": "CancelledBilling", "erdat": "CreatedDate", "erzet": "CreatedTime", "erdat_h": "DocCreatedDate",
    "parnr": "SellerPartner",
}
EQUIPMENT_VIEW = {
    "equnr": "EquipmentNumber", "sernr": "SerialNumber", "serge": "MfgSerialNumber", "matnr": "Material",
    "charge": "Batch", "eqart": "EquipmentCategory", "typbz": "TypeDescription", "herst": "Manufacturer",
    "aedat": "LastChangeDate", "lvorm": "DeletionFlag", "eqktx": "EquipmentDescription",
}
RECEIVABLE_VIEW = {
    "bukrs": "CompanyCode", "kunnr": "Customer", "belnr": "AccountingDoc", "gjahr": "FiscalYear", "buzei": "LineItem",
    "blart": "DocType", "budat": "PostingDate", "bldat": "DocumentDate", "waers": "Currency",
    "dmbtr": "AmountLocalCurrency", "wrbtr": "AmountDocCurrency", "shkzg": "DebitCredit", "zfbdt": "BaselinePayDate",
    "zbd1t": "PayTermDays1", "zbd2t": "PayTermDays2", "zbd3t": "PayTermDays3", "rebzg": "InvoiceReference",
    "vbeln": "BillingDocument", "zuonr": "AssignmentNumber", "sgtxt": "ItemText", "augdt": "ClearingDate",
    "augbl": "ClearingDoc",
}
CHANGE_LOG_VIEW = {
    "objectclas": "ObjectClass", "objectid": "ObjectId", "changenr": "ChangeNumber", "username": "ChangedBy",
    "udate": "ChangeDate", "utime": "ChangeTime", "tcode": "TransactionCode", "tabname": "TableName",
    "tabkey": "TableKey", "fname": "FieldName", "chngind": "ChangeIndicator", "value_new": "NewValue",
    "value_old": "OldValue",
}
PLANT_COLUMNS = ("werks", "dispo", "dismm", "plifz", "eisbe", "lgrad")


def extract_customer(kna1: DataFrame, adrc: DataFrame) -> DataFrame:
    """Customer with every default-language address version (23 columns)."""
    addr = adrc.where(strip_spaces("nation") == "").select(
        "addrnumber", "street", "house_num1", "city1", "city2", "post_code1",
        F.col("region").alias("addr_region"), F.col("country").alias("addr_country"), "tel_number", "fax_number")
    rows = lookup(kna1, addr, ["adrnr"], ["addrnumber"], how="left", matchable=non_blank("adrnr"),
                  spread=F.col("kunnr"))
    return project_rename(rows, CUSTOMER_VIEW)


def extract_seller(vbpa: DataFrame) -> DataFrame:
    """Distinct seller partner numbers at any item level (1 column)."""
    return B.seller_extract(vbpa).select(F.col("seller_id").alias("SellerPartner"))


def _orders(vbak: DataFrame, vbap: DataFrame, vbpa: DataFrame) -> DataFrame:
    headers = latest_per_key(vbak, ["vbeln"], [parse_date("aedat")]).withColumnRenamed("netwr", "netwr_h")
    items = latest_per_key(vbap, ["vbeln", "posnr"]).withColumnRenamed("netwr", "netwr_i")
    rows = items.join(headers.withColumn("erdat_h", F.col("erdat")), on="vbeln", how="inner")
    return lookup(rows, header_partner(vbpa), ["vbeln"], ["vbeln"], how="left").withColumn(
        "parnr", F.coalesce("parnr", F.lit("")))


def extract_sales_order(vbak: DataFrame, vbap: DataFrame, vbpa: DataFrame) -> DataFrame:
    """Order items with header and header seller (26 columns)."""
    return project_rename(_orders(vbak, vbap, vbpa), SALES_ORDER_VIEW)


def plant_expansion_join(materials: DataFrame, marc: DataFrame | None, plant: str | None = None) -> DataFrame:
    """One row per material and plant (or one plant only); materials without a plant stay."""
    if marc is None:
        return materials.withColumns({c: F.lit(None).cast("string") for c in PLANT_COLUMNS})
    plants = marc.select("matnr", *PLANT_COLUMNS)
    if plant is not None:
        plants = plants.where(strip_spaces("werks") == plant)
    return materials.join(plants, on="matnr", how="left")


def extract_material(mara: DataFrame, makt: DataFrame, marc: DataFrame | None = None,
                     plant: str | None = None) -> DataFrame:
    """Material per plant with its Spanish text; materials without one are left out (21 columns)."""
    texts = B.spanish_texts(makt)
    rows = plant_expansion_join(mara.join(texts, on="matnr", how="inner"), marc, plant)
    return project_rename(rows, MATERIAL_VIEW)


def extract_billing(vbrk: DataFrame, vbrp: DataFrame, vbpa: DataFrame) -> DataFrame:
    """Invoice items with header, seller, order reference and batch (35 columns)."""
    headers = latest_per_key(vbrk, ["vbeln"], [parse_date("aedat"), F.coalesce(strip_spaces("fksto") == "X",
                                                                                 F.lit(False))])
    items = latest_per_key(vbrp, ["vbeln", "posnr"]).withColumnRenamed("netwr", "netwr_i")
    rows = items.join(headers.withColumnRenamed("netwr", "netwr_h").withColumn("erdat_h", F.col("erdat")),
                      on="vbeln", how="inner")
    rows = lookup(rows, header_partner(vbpa), ["vbeln"], ["vbeln"], how="left").withColumn(
        "parnr", F.coalesce("parnr", F.lit("")))
    return project_rename(rows, BILLING_VIEW)


def extract_equipment(equi: DataFrame, eqkt: DataFrame | None = None, language: str = "S") -> DataFrame:
    """Equipment with serial number, batch and optional text (11 columns)."""
    if eqkt is None:
        rows = equi.withColumn("eqktx", F.lit(""))
    else:
        texts = eqkt.where(strip_spaces("spras") == language).groupBy("equnr").agg(F.max("eqktx").alias("eqktx"))
        rows = equi.join(texts, on="equnr", how="left")
    return project_rename(rows, EQUIPMENT_VIEW)


def extract_receivables(ar_items: DataFrame) -> DataFrame:
    """Open and cleared customer items, one row per five-part key (22 columns)."""
    best = latest_per_key(ar_items, list(B.RECEIVABLE_KEYS), [non_blank("augbl"), parse_date("augdt")])
    return project_rename(best, RECEIVABLE_VIEW)


def extract_change_log(change_log: DataFrame) -> DataFrame:
    """Field-level changes of the six object classes the refreshes use (13 columns), each once however often it was pulled."""
    return project_rename(distinct_rows(change_log_extract(change_log)), CHANGE_LOG_VIEW)
