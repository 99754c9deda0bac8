"""Approximate aggregates: distinct counts, percentiles and heavy hitters within stated errors.

Each uses a mergeable, bounded-size summary per group (HyperLogLog++, a quantile
summary, or frequent items), so the work is spread over partitions and the state per
group does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.keys import names_park, valid_dbh
from canopy.sources.tables import injections

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5% bound is 5 sigma.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_parks_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct park names per year (HyperLogLog++); 0 for a year without parks."""
    df = injections(spark, source).select("campaign_year", "park_name")
    park = F.when(names_park(), F.col("park_name"))
    return (
        df.groupBy("campaign_year")
        .agg(F.approx_count_distinct(park, DISTINCT_RSD).cast("double").alias("parks_est"))
        .orderBy("campaign_year")
    )


def approx_distinct_trees_per_borough(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct trees per borough over all years (HyperLogLog++)."""
    df = injections(spark, source).select("borough_code", "tree_id")
    return (
        df.groupBy("borough_code")
        .agg(F.approx_count_distinct("tree_id", DISTINCT_RSD).cast("double").alias("trees_est"))
        .orderBy("borough_code")
    )


def approx_dbh_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid diameters per borough and year."""
    df = injections(spark, source).where(valid_dbh()).select("borough_code", "campaign_year", "dbh_cm")
    q = F.percentile_approx("dbh_cm", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        df.groupBy("borough_code", "campaign_year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "borough_code",
            "campaign_year",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
        .orderBy("borough_code", "campaign_year")
    )


def approx_top_parks(
    spark: SparkSession, source: str, support: float = 0.01, slack: float = 0.25, tracked: int = 10_000
) -> DataFrame:
    """Heavy-hitter parks over all years: every park with at least ``support`` of the
    park-naming rows, and none below ``support * (1 - slack)``, with their estimated counts.

    One frequent-items sketch of at most ``tracked`` names per task finds them, so memory does
    not grow with the rows or the names. A count is off by at most 3.5 / ``tracked`` of all rows.
    """
    found = int(1 / (support * (1 - slack))) + 1  # no more parks can be that frequent
    summary = injections(spark, source).where(names_park()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(park_name, {found}, {tracked})").alias("top")
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(support * (1 - slack / 2)))
        .select(F.col("t.item").alias("park"), F.col("t.count").alias("count_est"))
        .orderBy(F.desc("count_est"), "park")
    )
