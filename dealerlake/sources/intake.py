"""Landed files taken into a table once each, whatever their dates and however late they arrive.

A record beside the table lists every file taken so far with a checksum of its
rows, so a file that is delivered again under another name is known by its
content.  Files are recorded after their rows are merged; a run that fails in
between merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "file string, n_rows long, checksum decimal(38,0), repeated boolean"


def files_taken(spark: SparkSession, record: str) -> DataFrame:
    """All files recorded at ``record``; none before the first run."""
    try:
        return spark.read.schema(_RECORD).parquet(record)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _RECORD)


def take_new_files(spark: SparkSession, folder: str, schema: StructType, record: str, load: Callable[[DataFrame], None]) -> dict[str, int]:
    """Pass the rows of files not taken before to ``load`` and then record these files.

    Returns how many files the folder holds, how many of them were loaded now, how many new ones repeat the rows of
    another file, and how many rows were loaded.  Only new files are opened; one without rows has nothing to load.
    """
    landed = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
    known, file = files_taken(spark, record).collect(), F.col("_metadata.file_path")
    counts = {"files_found": len(landed.inputFiles()), "files_loaded": 0, "files_repeated": 0, "rows_loaded": 0}
    # Spark leaves out files by name before it opens any.
    new = landed.where(~file.isin([k.file for k in known])) if known else landed
    total = F.sum(F.xxhash64(*schema.fieldNames()).cast("decimal(38,0)")).alias("checksum")
    content = new.groupBy(file.alias("file")).agg(F.count(F.lit(1)).alias("n"), total).orderBy("file").collect()
    seen, taken = {(k.n_rows, k.checksum) for k in known}, []
    for r in content:
        taken.append((r.file, r.n, r.checksum, (r.n, r.checksum) in seen))
        seen.add((r.n, r.checksum))
    fresh = [t for t in taken if not t[3]]
    if fresh:
        load(landed.where(file.isin([t[0] for t in fresh])))
    if taken:
        spark.createDataFrame(taken, _RECORD).coalesce(1).write.mode("append").parquet(record)
    return counts | {"files_loaded": len(fresh), "files_repeated": len(taken) - len(fresh), "rows_loaded": sum(t[1] for t in fresh)}
