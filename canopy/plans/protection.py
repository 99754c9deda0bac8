"""How well the trees are protected: hot spots, exposed trees, repeat treatment and supplies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.operators.places import as_written, dense_clusters, nearest_points
from canopy.plans.records import dose_per_cm_by_product, latest_records, planned_campaign, treated_trees
from canopy.sources.tables import injections

_PLACED = "x is not null and y is not null"


def treatment_hot_spots(spark: SparkSession, source: str, distance: float = 300.0, size: int = 5) -> DataFrame:
    """Per campaign year, the places where treated trees stand close together.

    A tree is dense if ``size`` trees of its year, itself included, lie within ``distance`` metres.
    Dense trees that near each other share a hot spot, named by the least of their ids.
    """
    trees = latest_records(injections(spark, source)).select(
        "campaign_year", F.col("tree_id").alias("id"), as_written("x_coord").alias("x"), as_written("y_coord").alias("y")
    ).where(_PLACED)
    return dense_clusters(trees, distance, size, "campaign_year").select(
        "campaign_year", F.col("cluster").alias("hot_spot"), F.col("dense").alias("dense_trees"), F.col("points").alias("trees"),
        F.col("x").alias("x_center"), F.col("y").alias("y_center"),
    )


def nearest_protected_trees(
    spark: SparkSession, source: str, year: int | None = None, interval: int = 2, k: int = 5
) -> DataFrame:
    """For each tree due in the campaign ``year``, the ``k`` nearest trees still protected then.

    A tree stands where its newest record says; trees without coordinates take no part.
    """
    trees = treated_trees(injections(spark, source), year, interval, ("x_coord", "y_coord")).select(
        "tree_id", "last_year", "years_overdue", as_written("x_coord").alias("x"), as_written("y_coord").alias("y")
    ).where(_PLACED).checkpoint()
    due = trees.where("years_overdue >= 0").select("tree_id", "x", "y")
    safe = trees.where("years_overdue < 0")
    near = nearest_points(due, safe.select(F.col("tree_id").alias("id"), "x", "y"), k)
    years = safe.select(F.col("tree_id").alias("id"), F.col("last_year").alias("neighbour_last_year"))
    return due.join(near.join(years, "id"), ["x", "y"]).select(
        "tree_id", "rank", F.col("id").alias("neighbour_id"), F.col("distance").alias("distance_m"), "neighbour_last_year"
    )


def next_campaign_product_order(
    spark: SparkSession, source: str, year: int | None = None, interval: int = 2
) -> DataFrame:
    """How much of each product every borough needs for the trees due in the campaign ``year``.

    A tree gets its last product again, at that product's latest mean dose per centimetre. Trees
    without a diameter, or whose product has no known dose, are counted as ``unsized``.
    """
    records = injections(spark, source)
    due = treated_trees(records, year, interval, ("borough_code", "product")).where("years_overdue >= 0")
    rates = (
        dose_per_cm_by_product(spark, source).where(F.col("campaign_year") < planned_campaign(records, year))
        .groupBy(F.col("product").alias("p")).agg(F.max_by("ml_per_cm", "campaign_year").alias("rate"))
    )
    volume = F.col("rate") * F.col("dbh_cm")
    return due.join(rates, F.col("product").eqNullSafe(F.col("p")), "left").groupBy("borough_code", "product").agg(
        F.count("*").alias("trees"), F.count_if(volume.isNull()).alias("unsized"), F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume_ml")
    )


def retreatment_survival(spark: SparkSession, source: str) -> DataFrame:
    """Chance per borough that a treated tree is treated again within n campaigns.

    A treatment that has no successor yet is at risk for as long as it has been watched and then
    drops out, so trees whose time isn't up don't count as never treated again.
    """
    records = injections(spark, source)
    treated = latest_records(records).select("tree_id", "campaign_year", "borough_code")
    following = F.lead("campaign_year").over(Window.partitionBy("tree_id").orderBy("campaign_year"))
    last = records.agg(F.max("campaign_year")).scalar()
    lengths = (
        treated.withColumn("next", following)
        .groupBy("borough_code", (F.coalesce("next", last) - F.col("campaign_year")).cast("int").alias("length"))
        .agg(F.count("*").alias("treatments"), F.count("next").alias("again"))
    )
    # From here on there is one row per borough and number of years.
    each = lengths.where("length > 0").withColumn("n", F.explode(F.sequence(F.lit(1), F.col("length"))))
    risks = each.groupBy("borough_code", "n").agg(
        F.sum("treatments").alias("at_risk"), F.sum(F.when(F.col("n") == F.col("length"), F.col("again")).otherwise(0)).alias("retreated")
    )
    so_far = Window.partitionBy("borough_code").orderBy("n")
    return risks.withColumn("probability", 1 - F.product(1 - F.col("retreated") / F.col("at_risk")).over(so_far))


NEAREST_PROTECTED_TREES_SQL = """
WITH newest AS (
  SELECT tree_id, campaign_year AS last_year, x_coord AS x, y_coord AS y FROM injections
  QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY campaign_year DESC, received_at DESC, file_name DESC, line_no DESC) = 1
), placed AS (
  SELECT tree_id, last_year, x::DECIMAL(19, 6) AS x, y::DECIMAL(19, 6) AS y FROM newest WHERE isfinite(x) AND isfinite(y)
), y AS (SELECT max(campaign_year) + 1 AS planned FROM injections), pairs AS (
  SELECT d.tree_id, p.tree_id AS neighbour_id, p.last_year AS neighbour_last_year,
    (d.x - p.x) * (d.x - p.x) + (d.y - p.y) * (d.y - p.y) AS squared
  FROM placed d, placed p, y WHERE d.last_year <= planned - 2 AND p.last_year > planned - 2
)
SELECT tree_id, row_number() OVER (PARTITION BY tree_id ORDER BY squared, neighbour_id) AS rank, neighbour_id,
  sqrt(squared::DOUBLE) AS distance_m, neighbour_last_year
FROM pairs QUALIFY rank <= 5"""

NEXT_CAMPAIGN_PRODUCT_ORDER_SQL = """
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY campaign_year DESC, received_at DESC, file_name DESC, line_no DESC) AS nth
  FROM injections
), sized AS (
  SELECT tree_id, dbh_cm FROM injections WHERE dbh_cm > 0 AND dbh_cm <= 300
  QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY campaign_year DESC, received_at DESC, file_name DESC, line_no DESC) = 1
), due AS (
  SELECT tree_id, borough_code, product FROM newest
  WHERE nth = 1 AND campaign_year <= (SELECT max(campaign_year) - 1 FROM injections)
), doses AS (
  SELECT product, campaign_year, avg(dose_ml / dbh_cm) AS rate
  FROM (SELECT DISTINCT * FROM injections) WHERE dbh_cm > 0 AND dbh_cm <= 300 AND dose_ml IS NOT NULL GROUP BY ALL
), rates AS (SELECT product, arg_max(rate, campaign_year) AS rate FROM doses GROUP BY product)
SELECT d.borough_code, d.product, count(*) AS trees, count(*) FILTER (rate * dbh_cm IS NULL) AS unsized,
  coalesce(sum(rate * dbh_cm), 0) AS volume_ml
FROM due d LEFT JOIN sized USING (tree_id) LEFT JOIN rates r ON d.product IS NOT DISTINCT FROM r.product
GROUP BY ALL"""

RETREATMENT_SURVIVAL_SQL = """
WITH treated AS (
  SELECT tree_id, campaign_year, borough_code FROM injections
  QUALIFY row_number() OVER (PARTITION BY tree_id, campaign_year ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), followed AS (
  SELECT *, lead(campaign_year) OVER (PARTITION BY tree_id ORDER BY campaign_year) AS again FROM treated
), lengths AS (
  SELECT borough_code, again IS NOT NULL AS ended,
    coalesce(again, (SELECT max(campaign_year) FROM injections)) - campaign_year AS length FROM followed
), risks AS (
  SELECT borough_code, n::INT AS n, count(*) AS at_risk, count(*) FILTER (length = n AND ended) AS retreated
  FROM lengths, range(1, 200) r(n) WHERE length >= n GROUP BY ALL
)
SELECT *, 1 - product(1 - retreated / at_risk) OVER (PARTITION BY borough_code ORDER BY n) AS probability FROM risks"""
