"""Landed ERP tables: declared all-text schemas and readers.

The extraction lands every source column as a nullable string.  Declaring the
schema up front keeps leading zeros (``0005`` must never become 5), lets file
streams start without inference, and lets Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Column lists of the landed ERP tables, in landing order.
LANDED_COLUMNS: dict[str, tuple[str, ...]] = {
    "kna1": ("kunnr", "name1", "name2", "stcd1", "stcd2", "ktokd", "land1", "regio", "spras", "brsch",
             "kukla", "erdat", "ernam", "loevm", "adrnr"),
    "adrc": ("addrnumber", "date_from", "nation", "street", "house_num1", "city1", "city2", "post_code1",
             "region", "country", "tel_number", "fax_number"),
    "mara": ("matnr", "mtart", "matkl", "spart", "prdha", "mfrnr", "mfrpn", "meins", "brgew", "ntgew",
             "gewei", "lvorm", "ersda", "laeda"),
    "makt": ("matnr", "spras", "maktx"),
    "vbak": ("vbeln", "erdat", "erzet", "ernam", "audat", "auart", "vkorg", "vtweg", "spart", "vkbur",
             "vkgrp", "kunnr", "netwr", "waerk", "aedat"),
    "vbap": ("vbeln", "posnr", "matnr", "arktx", "kwmeng", "vrkme", "netwr", "werks", "lgort", "matkl",
             "pstyv", "abgru"),
    "vbpa": ("vbeln", "posnr", "parvw", "kunnr", "parnr"),
    "vbrk": ("vbeln", "fkart", "fkdat", "vkorg", "vtweg", "spart", "kunag", "kunrg", "netwr", "waerk",
             "bukrs", "vbtyp", "rfbsk", "fksto", "sfakn", "erdat", "erzet", "ernam", "aedat"),
    "vbrp": ("vbeln", "posnr", "matnr", "arktx", "fkimg", "vrkme", "netwr", "mwsbp", "werks", "lgort",
             "matkl", "pstyv", "aubel", "aupos", "vgbel", "vgpos", "charg"),
    "equi": ("equnr", "sernr", "serge", "matnr", "charge", "eqart", "typbz", "herst", "swerk", "inbdt",
             "baujj", "erdat", "aedat", "lvorm"),
    "ar_items": ("bukrs", "kunnr", "belnr", "gjahr", "buzei", "blart", "budat", "bldat", "waers", "dmbtr",
                 "wrbtr", "shkzg", "zfbdt", "zbd1t", "zbd2t", "zbd3t", "rebzg", "vbeln", "zuonr", "sgtxt",
                 "augdt", "augbl"),
    "change_log": ("objectclas", "objectid", "changenr", "username", "udate", "utime", "tcode", "tabname",
                   "tabkey", "fname", "chngind", "value_new", "value_old"),
    "marc": ("matnr", "werks", "dispo", "dismm", "plifz", "eisbe", "lgrad", "prctr", "maabc"),
    "eqkt": ("equnr", "spras", "eqktx"),
}

# Plant data and equipment texts only add columns to views; loads and their profiles cover the rest.
ERP_TABLES = tuple(t for t in LANDED_COLUMNS if t not in ("marc", "eqkt"))


def text_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def landed_schema(table: str) -> StructType:
    return text_schema(LANDED_COLUMNS[table])


def landed_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def landed_stream_path(folder: str, table: str) -> str:
    """Path pattern a file stream watches for one landed table.

    A landing folder per table (``folder/vbrk/``) is watched as a folder; a
    single landed file (``folder/vbrk.parquet``) is matched by a one-name glob,
    since a file stream source needs a folder or a pattern.
    """
    return f"{folder.rstrip('/')}/{{{table}.parquet}}"


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared text schema."""
    return spark.read.schema(landed_schema(table)).parquet(landed_path(folder, table))


class Landing:
    """Lazy accessor for the landed tables of one folder: ``Landing(spark, d).vbrk``.

    ``given`` holds tables that are at hand already, by name.  Jobs take a landing in place of a folder too.
    """

    def __init__(self, spark: SparkSession, folder: str | Landing, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder, known = (folder.folder, folder.given) if isinstance(folder, Landing) else (folder, {})
        self.given = {**known, **(given or {})}

    def __getattr__(self, table: str) -> DataFrame:
        if table in LANDED_COLUMNS:
            return self.table(table)
        raise AttributeError(table)

    def table(self, name: str) -> DataFrame:
        return self.given[name] if name in self.given else read_landed(self.spark, self.folder, name)
