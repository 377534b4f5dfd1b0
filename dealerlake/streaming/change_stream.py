"""Streaming change signal over the change log.

Change documents are read as a file stream.  Each micro-batch reduces its
rows to one partial record per (entity, object, change number) and stores it
in a fresh folder under ``partials/batch_id=N``.  A replayed batch stores the
same partials again; since the signal counts distinct change numbers and
takes maxima, repeats cannot double count, and nothing is ever deleted.  The signal is the grouped combination of all partials:
distinct change numbers, the latest change date and whether any change was
a delete.  No event-time watermark drops late changes to old objects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import parse_date, strip_spaces
from dealerlake.plans.refresh import entity_of
from dealerlake.sources.landing import landed_schema


def change_partials(rows: DataFrame) -> DataFrame:
    """One row per (entity, object, change number) with its latest date and delete flag."""
    mapped = rows.select(
        entity_of("objectclas").alias("entity"), strip_spaces("objectid").alias("object_id"), "changenr",
        parse_date("udate").alias("last_change"), (strip_spaces("chngind") == "D").alias("deleted"),
    ).where(F.col("entity").isNotNull())
    return mapped.groupBy("entity", "object_id", "changenr").agg(
        F.max("last_change").alias("last_change"), F.bool_or("deleted").alias("deleted"))


def change_signal(spark: SparkSession, location: str) -> DataFrame:
    """Combine all stored partials into one row per entity and object."""
    partials = spark.read.parquet(f"{location}/partials").drop("batch_id", "attempt")
    per_change = partials.groupBy("entity", "object_id", "changenr").agg(
        F.max("last_change").alias("last_change"), F.bool_or("deleted").alias("deleted"))
    return per_change.groupBy("entity", "object_id").agg(
        F.count(F.lit(1)).alias("n_changes"), F.max("last_change").alias("last_change"),
        F.bool_or("deleted").alias("deleted"))


def start_change_stream(spark: SparkSession, landed_path: str, location: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(landed_schema("change_log"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landed_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        change_partials(batch).write.mode("errorifexists").parquet(
            f"{location}/partials/batch_id={batch_id}/attempt={attempt}")

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
