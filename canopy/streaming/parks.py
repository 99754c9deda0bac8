"""Park streams over the treatment records: running counts and first sightings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.keys import names_park
from canopy.streaming.common import (
    latest_rows, read_table_or_empty, run_available, state_folder, table_stream, write_changes,
)

COUNTS_SCHEMA = "park string, count bigint"
FIRST_SEEN_SCHEMA = "park string, first_received_at timestamp, first_year int"


def running_park_counts(records: DataFrame) -> DataFrame:
    """Streaming aggregation: rows per park name, kept in the state store."""
    return (
        records.where(names_park())
        .groupBy(F.col("park_name").alias("park"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def run_park_counts(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Keep ``<folder>/counts`` up to date with the running counts; return the table.

    Update mode emits only the parks whose count changed in a micro-batch; the table gains
    these rows, and the latest row of a park counts. The counts live in the checkpointed state, so a restart
    continues from them and never counts a processed file twice.
    """
    table = os.path.join(folder, "counts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table, batch_id)

    writer = running_park_counts(records).writeStream.outputMode("update").foreachBatch(merge)
    run_available(writer, os.path.join(folder, "checkpoint"))
    return latest_rows(spark, table, ["park"], COUNTS_SCHEMA)


def stream_park_counts(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Running record counts per park name over the streamed treatment records."""
    folder = state_folder(spark, "park_counts", source, state)
    return run_park_counts(spark, table_stream(spark, source, "injections"), folder).orderBy("park")


def first_sightings(records: DataFrame) -> DataFrame:
    """Streaming aggregation: per park, the earliest received row (ties to the least year)."""
    return (
        records.where(names_park())
        .groupBy(F.col("park_name").alias("park"))
        .agg(F.min(F.struct("received_at", "campaign_year")).alias("_m"))
        .select("park", F.col("_m.received_at").alias("first_received_at"), F.col("_m.campaign_year").alias("first_year"))
    )


def run_first_seen_parks(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Keep ``<folder>/first_seen``, one row per park name, and announce new names.

    The earliest sighting of each name lives in the checkpointed aggregation state. A name goes
    to ``<folder>/announced`` once, with the first batch that brings it. If a record received even
    earlier arrives later, only the name's row in ``first_seen`` is corrected. Restarts resume from
    the state and the processed-file log, and a replayed batch announces what it did before.
    """
    table, announced = os.path.join(folder, "first_seen"), os.path.join(folder, "announced")

    def announce(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            earlier = read_table_or_empty(batch.sparkSession, announced, f"{FIRST_SEEN_SCHEMA}, batch long")
            write_changes(batch.join(earlier.where(F.col("batch") < batch_id), "park", "left_anti"), announced, batch_id)
            write_changes(batch, table, batch_id)
        finally:
            batch.unpersist()

    writer = first_sightings(records).writeStream.outputMode("update").foreachBatch(announce)
    run_available(writer, os.path.join(folder, "checkpoint"))
    return latest_rows(spark, table, ["park"], FIRST_SEEN_SCHEMA)


def stream_first_seen_parks(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Each park name with the time and campaign year of the first record naming it."""
    folder = state_folder(spark, "first_seen_parks", source, state)
    return run_first_seen_parks(spark, table_stream(spark, source, "injections"), folder).orderBy("park")
