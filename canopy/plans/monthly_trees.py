"""Distinct treated trees over any run of months, from one small stored summary per borough and month.

A summary is a HyperLogLog sketch. Sketches of several months merge into that of all their trees,
so a tree treated in two of them counts once, and questions never go back to the records. A sketch
takes at most 16 KB however many trees it stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.keys import utc_date
from canopy.session import checkpoint_dir, new_folder
from canopy.sources.tables import injections
from canopy.streaming.common import read_table_or_empty

SUMMARIES = "borough_code string, trees binary, month date"
# 2^14 registers: a standard error of 0.8%, so an estimate 5% off is a matter of six sigma.
REGISTERS = 14


def monthly_summaries(records: DataFrame) -> DataFrame:
    """``(borough_code, trees, month)``: the trees that the records treat, by borough and calendar
    month (UTC) of injection. Records without a date belong to no month."""
    dated = records.where(F.col("injected_on").isNotNull())
    return dated.groupBy("borough_code", F.trunc(utc_date("injected_on"), "month").alias("month")).agg(
        F.hll_sketch_agg("tree_id", F.lit(REGISTERS)).alias("trees")
    ).select("borough_code", "trees", "month")


def add_to_summaries(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Bring new records into the summaries stored at ``table`` and return them all.

    Only months that the records fall in are written again, from their stored summaries. Adding the
    same records twice changes no estimate, so a batch that failed can simply be added again.
    """
    checkpoint_dir(spark)
    new = monthly_summaries(records).checkpoint()
    touched = read_table_or_empty(spark, table, SUMMARIES).join(F.broadcast(new.select("month").distinct()), "month", "left_semi")
    merged = touched.unionByName(new).groupBy("borough_code", "month").agg(F.hll_union_agg("trees").alias("trees"))
    # The merged months replace the files they were read from, so they are kept elsewhere first.
    merged.checkpoint().repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month"
    ).parquet(table)
    return read_table_or_empty(spark, table, SUMMARIES)


def trees_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """``(borough_code, trees_est)``: distinct trees treated from month ``first`` to month ``last``,
    both given by any of their days. Boroughs without an injection then are left out."""
    months = F.col("month").between(F.trunc(F.lit(first).cast("date"), "month"), F.lit(last).cast("date"))
    merged = summaries.where(months).groupBy("borough_code").agg(F.hll_union_agg("trees").alias("trees"))
    return merged.select("borough_code", F.hll_sketch_estimate("trees").cast("double").alias("trees_est"))


def protected_trees(summaries: DataFrame, months: int = 24) -> DataFrame:
    """``(borough_code, month, trees_est)``: distinct trees treated in each month or the ``months``
    - 1 before it, for every month from a borough's first injection to its last."""
    span = summaries.groupBy("borough_code").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select("borough_code", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    number = F.year("month") * 12 + F.month("month")
    # One row per month, so a borough's window stays small however many trees it has.
    window = Window.partitionBy("borough_code").orderBy(number).rangeBetween(1 - months, 0)
    stored = summaries.select(F.col("borough_code").alias("_borough"), F.col("month").alias("_month"), "trees")
    same = F.col("borough_code").eqNullSafe(F.col("_borough")) & (F.col("month") == F.col("_month"))
    return every.join(stored, same, "left").select(
        "borough_code", "month", F.hll_sketch_estimate(F.hll_union_agg("trees").over(window)).cast("double").alias("trees_est")
    )


def protected_trees_by_month(spark: SparkSession, source: str, months: int = 24, table: str | None = None) -> DataFrame:
    """Estimated trees under protection per borough and month, where a treatment protects a tree for
    ``months`` months. The records go into the summaries at ``table`` (default: a new shared folder)."""
    summaries = add_to_summaries(spark, table or new_folder(spark, "monthly-trees"), injections(spark, source))
    return protected_trees(summaries, months).orderBy("borough_code", "month")
