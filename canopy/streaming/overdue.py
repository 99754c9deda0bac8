"""Alarms for senders whose next file is overdue during the treatment season."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.keys import utc_date
from canopy.streaming.common import (
    latest_rows, read_table_or_empty, run_available, state_folder, table_stream, write_changes,
)

DAYS_SCHEMA = "sender string, campaign_year int, day date, first timestamp, last timestamp"
ALARM_SCHEMA = "sender string, campaign_year int, overdue_at timestamp, last_received_at timestamp"
RESUMED_SCHEMA = "sender string, campaign_year int, overdue_at timestamp, resumed_at timestamp"
ALARM = ["sender", "campaign_year", "overdue_at"]
_DAY = 86_400_000_000  # microseconds


def arrival_days(files: DataFrame) -> DataFrame:
    """Streaming aggregation: a sender's first and last arrival for a campaign on each day (UTC).

    A pause of a day or more always lies between two such days, so this is all that alarms need,
    and the state grows with the days, not with the files.
    """
    return files.groupBy("sender", "campaign_year", utc_date("received_at").alias("day")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )


def overdue_alarms(days: DataFrame, wait_days: int = 14) -> DataFrame:
    """``(sender, campaign_year, overdue_at, last_received_at, resumed_at)``: every pause of more than
    ``wait_days`` times 24 hours whose deadline has passed by the latest arrival of any sender.

    Deadlines from 1 October of the campaign year (UTC) on raise no alarm: the season is over.
    """
    if wait_days < 1:
        raise ValueError("wait_days must be 1 or more")
    following = F.lead("first").over(Window.partitionBy("sender", "campaign_year").orderBy("day"))
    due = F.unix_micros("last") + F.lit(wait_days * _DAY)
    season_end = F.unix_date(F.make_date("campaign_year", F.lit(10), F.lit(1))).cast("long") * _DAY
    now = days.agg(F.unix_micros(F.max("last"))).scalar()
    pauses = days.withColumns({"resumed_at": following, "due": due})
    late = F.col("resumed_at").isNull() | (F.unix_micros("resumed_at") > F.col("due"))
    return pauses.where(late & (F.col("due") < season_end) & (F.col("due") < now)).select(
        "sender", "campaign_year", F.timestamp_micros("due").alias("overdue_at"), F.col("last").alias("last_received_at"), "resumed_at"
    )


def run_overdue_senders(spark: SparkSession, files: DataFrame, folder: str, wait_days: int = 14) -> DataFrame:
    """Raise alarms in ``<folder>/raised`` and note in ``<folder>/resumed`` when files come again.

    The clock is the latest arrival seen. An alarm is raised once, by the first batch after its
    deadline, and its end noted once; a replayed batch writes again what it wrote before. The
    result comes from the arrivals themselves, so neither restarts nor the size or order of
    batches change it: a file that turns up out of order also takes back an alarm it disproves.
    """
    days, raised, resumed = (os.path.join(folder, name) for name in ("days", "raised", "resumed"))

    def new(rows: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
        earlier = read_table_or_empty(rows.sparkSession, path, f"{schema}, batch long").where(F.col("batch") < batch_id)
        return rows.join(earlier, ALARM, "left_anti").checkpoint()

    def watch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_changes(batch, days, batch_id)
        alarms = overdue_alarms(latest_rows(s, days, ["sender", "campaign_year", "day"], DAYS_SCHEMA), wait_days).checkpoint()
        write_changes(new(alarms.drop("resumed_at"), raised, ALARM_SCHEMA, batch_id), raised, batch_id)
        ended = alarms.where(F.col("resumed_at").isNotNull()).drop("last_received_at")
        write_changes(new(ended, resumed, RESUMED_SCHEMA, batch_id), resumed, batch_id)

    writer = arrival_days(files).writeStream.outputMode("update").foreachBatch(watch)
    run_available(writer, os.path.join(folder, "checkpoint"))
    return overdue_alarms(latest_rows(spark, days, ["sender", "campaign_year", "day"], DAYS_SCHEMA), wait_days)


def stream_overdue_senders(spark: SparkSession, source: str, state: str | None = None, wait_days: int = 14) -> DataFrame:
    """Overdue senders over the streamed manifest of delivered files, with the time files resumed."""
    folder = state_folder(spark, f"overdue_senders-{wait_days}", source, state)
    return run_overdue_senders(spark, table_stream(spark, source, "deliveries"), folder, wait_days).orderBy(*ALARM)


STREAM_OVERDUE_SENDERS_SQL = """
WITH moments AS (SELECT DISTINCT sender, campaign_year, received_at FROM deliveries), pauses AS (
  SELECT *, received_at + INTERVAL 336 HOURS AS overdue_at,
    lead(received_at) OVER (PARTITION BY sender, campaign_year ORDER BY received_at) AS resumed_at
  FROM moments
)
SELECT sender, campaign_year, overdue_at, received_at AS last_received_at, resumed_at FROM pauses
WHERE (resumed_at IS NULL OR resumed_at > overdue_at)
  AND overdue_at < make_timestamptz(campaign_year, 10, 1, 0, 0, 0, 'UTC')
  AND overdue_at < (SELECT max(received_at) FROM deliveries)
ORDER BY sender, campaign_year, overdue_at"""
