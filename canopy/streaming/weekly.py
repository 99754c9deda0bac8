"""Weekly treated-tree counts per borough, by injection week, with a 30-day close."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.streaming.common import (
    latest_rows, read_table_or_empty, run_available, state_folder, table_stream, write_changes,
)

WEEKLY_SCHEMA = "borough_code string, week_start timestamp, records bigint, late bigint, last_received timestamp"
CLOSED_SCHEMA = "borough_code string, week_start timestamp, records bigint, late bigint, closed_at timestamp"
KEYS = ["borough_code", "week_start"]
# Weeks run Monday 00:00 to Monday 00:00 UTC. Windows align to the epoch (a Thursday),
# so a 4-day start offset makes them start on Mondays.
WEEK = "7 days"
MONDAY_OFFSET = "4 days"


def weekly_counts(records: DataFrame, close_days: int = 30) -> DataFrame:
    """Per (borough, week of injection): rows received before the week's end plus
    ``close_days`` (``records``) and rows received later (``late``)."""
    week = F.window("injected_on", WEEK, WEEK, MONDAY_OFFSET)
    rows = records.where(F.col("injected_on").isNotNull()).select(
        "borough_code", week.alias("w"), "received_at"
    )
    closes = F.col("w.end") + F.expr(f"INTERVAL {close_days} DAYS")
    on_time = F.col("received_at") < closes
    return rows.groupBy("borough_code", F.col("w.start").alias("week_start")).agg(
        F.count_if(on_time).alias("records"),
        F.count_if(~on_time).alias("late"),
        F.max("received_at").alias("last_received"),
    )


def run_weekly_counts(spark: SparkSession, records: DataFrame, folder: str, close_days: int = 30) -> DataFrame:
    """Keep ``<folder>/weekly`` up to date and announce closed weeks in ``<folder>/closed``.

    The aggregation state holds one row per borough and week; update mode merges the
    changed weeks into ``weekly``. A row's lateness depends only on its own timestamps, so
    that table does not depend on arrival order or restarts. Once the latest arrival seen
    passes a week's end plus ``close_days``, the week is appended to ``closed`` exactly
    once, with its counts at that moment. Returns the weeks with at least one counted row.
    """
    table = os.path.join(folder, "weekly")
    closed = os.path.join(folder, "closed")

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_changes(batch, table, batch_id)
        weeks = latest_rows(s, table, KEYS, WEEKLY_SCHEMA)
        # The latest arrival seen so far, as a scalar subquery.
        seen = weeks.agg(F.max("last_received")).scalar()
        closes = F.col("week_start") + F.expr(f"INTERVAL {7 + close_days} DAYS")
        done = weeks.where(closes <= seen).select(
            "borough_code", "week_start", "records", "late", closes.alias("closed_at")
        )
        # A replayed batch writes its own announcements again, so they do not count as made.
        announced = read_table_or_empty(s, closed, f"{CLOSED_SCHEMA}, batch long").where(F.col("batch") != batch_id)
        write_changes(done.join(announced, KEYS, "left_anti").checkpoint(), closed, batch_id)

    writer = weekly_counts(records, close_days).writeStream.outputMode("update").foreachBatch(merge)
    run_available(writer, os.path.join(folder, "checkpoint"))
    weeks = latest_rows(spark, table, KEYS, WEEKLY_SCHEMA)
    return weeks.where(F.col("records") > 0).select("borough_code", "week_start", "records", "late")


def stream_weekly_borough_counts(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Weekly counts per borough over the streamed treatment records."""
    folder = state_folder(spark, "weekly_borough_counts", source, state)
    return run_weekly_counts(spark, table_stream(spark, source, "injections"), folder).orderBy(
        "borough_code", "week_start"
    )
