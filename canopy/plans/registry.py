"""Park names against the park registry: unregistered names, spelling variants, links.

Names typed by field crews vary in case, accents, Unicode form and spacing. The folded
form (compatibility decomposition, combining marks removed, case folded, spaces
squeezed and trimmed) merges such spellings. Folding runs on distinct names only, and
registry joins run on per-name aggregates, so the record table is scanned once.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.keys import folded_name, names_park
from canopy.operators.components import connected_components
from canopy.operators.editlinks import one_edit_links
from canopy.sources.tables import injections, park_estimates, parks

DEFAULT_YEAR = 2016


def _spelling_counts(df: DataFrame) -> DataFrame:
    """``(spelling, records)`` over park-naming rows."""
    return (
        df.where(names_park())
        .groupBy(F.col("park_name").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unregistered_park_names(spark: SparkSession, source: str) -> DataFrame:
    """Park names matching no registered name exactly, with records and distinct years."""
    per_name = (
        injections(spark, source)
        .where(names_park())
        .groupBy(F.col("park_name").alias("park"))
        .agg(F.count(F.lit(1)).alias("records"), F.size(F.collect_set("campaign_year")).cast("long").alias("years"))
    )
    registered = parks(spark, source).select(F.col("park_name").alias("park")).distinct()
    return per_name.join(registered, "park", "left_anti").orderBy("park")


def park_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Spellings sharing a folded form with at least one other spelling, with their records."""
    spellings = _spelling_counts(injections(spark, source).select("park_name"))
    folded = spellings.withColumn("folded", folded_name("spelling"))
    # A folded group holds the few spellings of one name; the window spans that group.
    n = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("_n", n)
        .where(F.col("_n") >= 2)
        .select("folded", "spelling", "records")
        .orderBy("folded", "spelling")
    )


def registry_by_folded(spark: SparkSession, source: str) -> DataFrame:
    """``(folded, park_id)``: the registered park of each folded name, NULL when several."""
    reg = parks(spark, source).select("park_id", "park_name").withColumn("folded", folded_name("park_name"))
    return reg.groupBy("folded").agg(
        F.when(F.count(F.lit(1)) == 1, F.min("park_id")).alias("park_id")
    )


def folded_park_counts(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Records per folded park name in one year, spellings merged, with the registered id."""
    spellings = _spelling_counts(
        injections(spark, source).where(F.col("campaign_year") == year).select("park_name")
    )
    per_folded = (
        spellings.withColumn("folded", folded_name("spelling"))
        .where(F.col("folded") != "")
        .groupBy("folded")
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("spellings"))
    )
    return per_folded.join(registry_by_folded(spark, source), "folded", "left").select(
        "folded", "records", "spellings", "park_id"
    ).orderBy("folded")


def folded_top_parks(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The k most recorded parks of a year after merging spelling variants.

    Counts per exact spelling are folded and summed per folded form, then cut at k by
    count descending and folded form ascending, with rank 1..k. Folding runs on the
    distinct spellings only.
    """
    spellings = _spelling_counts(
        injections(spark, source).where(F.col("campaign_year") == year).select("park_name")
    )
    per_folded = (
        spellings.withColumn("folded", folded_name("spelling"))
        .where(F.col("folded") != "")
        .groupBy("folded")
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("spellings"))
    )
    top = per_folded.orderBy(F.desc("records"), F.asc("folded")).limit(k)
    order = Window.orderBy(F.desc("records"), F.asc("folded"))
    return top.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def unmatched_folded_park_names(spark: SparkSession, source: str) -> DataFrame:
    """Park names (all years) whose folded form matches no registered park's folded form.

    These are the names that spelling clean-up alone cannot link to the registry: typos,
    unregistered parks, or markers such as ``'NA'``. One row per exact name with its
    folded form, records and distinct years.
    """
    per_name = (
        injections(spark, source)
        .where(names_park())
        .groupBy(F.col("park_name").alias("park"))
        .agg(F.count(F.lit(1)).alias("records"), F.size(F.collect_set("campaign_year")).cast("long").alias("years"))
        .withColumn("folded", folded_name("park"))
    )
    registered = parks(spark, source).select(folded_name("park_name").alias("folded")).distinct()
    return per_name.join(registered, "folded", "left_anti").select("park", "folded", "records", "years").orderBy("park")


def registered_parks_without_treatment(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Registered parks active in the year whose exact name no record of that year uses."""
    # 1 January of the next year, 00:00 UTC, as an instant.
    year_end = F.timestamp_seconds(F.lit(calendar.timegm((year + 1, 1, 1, 0, 0, 0))))
    active = parks(spark, source).where(F.col("retired_on").isNull() | (F.col("retired_on") >= year_end))
    used = (
        injections(spark, source)
        .where((F.col("campaign_year") == year) & F.col("park_name").isNotNull())
        .select("park_name")
        .distinct()
    )
    return (
        active.join(used, "park_name", "left_anti")
        .select("park_id", "park_name", "borough_code")
        .orderBy("park_id")
    )


def park_treatment_density(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct treated trees per hectare for each registered park with an area, in one year."""
    trees = (
        injections(spark, source)
        .where((F.col("campaign_year") == year) & F.col("park_name").isNotNull())
        .groupBy("park_name")
        .agg(F.count_distinct("tree_id").alias("trees"))
    )
    reg = parks(spark, source).where(F.col("area_ha") > 0).select("park_id", "park_name", "area_ha")
    return (
        reg.join(trees, "park_name")
        .select("park_id", "park_name", "trees", (F.col("trees") / F.col("area_ha")).alias("per_ha"))
        .orderBy("park_id")
    )


def park_treatment_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per registered park and campaign year: distinct treated trees against the park's estimate.

    Parks without treatment are included, retired ones too. A name that is registered twice
    gives each of its parks the same trees. The years are one short array, added to every park.
    """
    records = injections(spark, source).select("campaign_year", "park_name", "tree_id")
    trees = records.where(names_park()).groupBy("park_name", "campaign_year").agg(F.count_distinct("tree_id").alias("trees"))
    years = records.agg(F.collect_set("campaign_year")).scalar()
    every = parks(spark, source).select("park_id", "park_name", F.explode(years).alias("campaign_year"))
    estimate = F.col("ash_trees_estimated")
    return (
        every.join(trees, ["park_name", "campaign_year"], "left")
        .join(park_estimates(spark, source), "park_id", "left")
        .withColumn("trees", F.coalesce("trees", F.lit(0).cast("long")))
        .select(
            "park_id", "campaign_year", "park_name", "trees", "ash_trees_estimated",
            F.when(estimate > 0, F.col("trees") / estimate).alias("coverage"),
        )
        .orderBy("park_id", "campaign_year")
    )


def park_registry_enrich(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each park-naming record line of a year with its registered park id and borough.

    A name registered twice takes the least id. The registry is reduced to one row per
    name before the join; Spark broadcasts it when its measured size allows, otherwise
    the join shuffles, and adaptive execution splits a skewed (very frequent) name.
    """
    records = (
        injections(spark, source)
        .where((F.col("campaign_year") == year) & names_park())
        .select("file_name", "line_no", "tree_id", "park_name")
        .distinct()
    )
    reg = (
        parks(spark, source)
        .groupBy("park_name")
        .agg(F.min(F.struct("park_id", "borough_code")).alias("_p"))
        .select("park_name", F.col("_p.park_id").alias("park_id"), F.col("_p.borough_code").alias("park_borough"))
    )
    return records.join(reg, "park_name", "left").select(
        "file_name", "line_no", "tree_id", "park_name", "park_id", "park_borough"
    )


def park_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Folded park names linked when one edit apart, grouped transitively.

    ``cluster`` is the least folded form of each connected component (code point order).
    """
    names = injections(spark, source).where(F.col("park_name").isNotNull()).select("park_name").distinct()
    nodes = (
        names.select(folded_name("park_name").alias("s"))
        .where(F.col("s") != "")
        .distinct()
        .checkpoint()
    )
    links = one_edit_links(nodes, "s")
    comps = connected_components(nodes.withColumnRenamed("s", "node"), links)
    return comps.select(F.col("node").alias("folded"), F.col("component").alias("cluster")).orderBy("folded")


# Grid cell side, in metres, for finding named records near an unnamed one.
NEAR_METRES = 250.0


def infer_missing_park_names(
    spark: SparkSession, source: str, radius_m: float = NEAR_METRES, null_values: tuple[str, ...] = (" ", "NA")
) -> DataFrame:
    """Suggest a park for park-site records with no usable park name, from named records nearby.

    Named park records are summarised per (grid cell, borough, park): count and centroid.
    Each unnamed park-site record with coordinates looks at its own and the eight
    surrounding cells of the same borough and takes the park with the most named records
    there, then the nearest centroid, then the name. The join runs against the per-cell
    summaries, so a busy park costs one row per cell, not one row per record pair.
    """
    df = injections(spark, source).where(F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull())
    cell_x = F.floor(F.col("x_coord") / radius_m).cast("long")
    cell_y = F.floor(F.col("y_coord") / radius_m).cast("long")
    named = df.where(names_park(null_values))
    summary = named.groupBy(
        cell_x.alias("cx"), cell_y.alias("cy"), "borough_code", F.col("park_name").alias("park")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x_coord").alias("mx"),
        F.avg("y_coord").alias("my"),
    )
    # Spread each cell summary to the 3 x 3 neighbourhood it serves: 9 rows per summary.
    offsets = F.explode(F.array(*[F.lit(d) for d in (-1, 0, 1)]))
    spread = (
        summary.withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .select(
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            "borough_code",
            "park",
            "n",
            "mx",
            "my",
        )
    )
    unnamed = (
        df.where((F.col("site_type") == "park") & ~names_park(null_values))
        .select(
            "file_name", "line_no", "tree_id", "campaign_year", "borough_code", "x_coord", "y_coord",
            cell_x.alias("cx"), cell_y.alias("cy"),
        )
        .distinct()
    )
    cand = unnamed.join(spread, ["cx", "cy", "borough_code"])
    per_park = cand.groupBy("file_name", "line_no", "tree_id", "campaign_year", "borough_code", "park").agg(
        F.sum("n").alias("support"),
        F.min(F.sqrt((F.col("x_coord") - F.col("mx")) ** 2 + (F.col("y_coord") - F.col("my")) ** 2)).alias(
            "distance_m"
        ),
    )
    best = per_park.groupBy("file_name", "line_no", "tree_id", "campaign_year", "borough_code").agg(
        F.max(F.struct("support", (-F.col("distance_m")).alias("nearness"), "park")).alias("_b")
    )
    return best.select(
        "file_name",
        "line_no",
        "tree_id",
        "campaign_year",
        "borough_code",
        F.col("_b.park").alias("suggested_park"),
        F.col("_b.support").alias("support"),
        (-F.col("_b.nearness")).alias("distance_m"),
    )


# Statements of the same results in plain SQL over the tables as views (default
# parameters). Tests run them on DuckDB.
_PARK = "park_name IS NOT NULL AND park_name <> ''"

UNREGISTERED_PARK_NAMES_SQL = f"""
SELECT park_name AS park, count(*) AS records, count(DISTINCT campaign_year) AS years
FROM injections WHERE {_PARK} AND park_name NOT IN (SELECT park_name FROM parks)
GROUP BY park_name ORDER BY park"""

REGISTERED_PARKS_WITHOUT_TREATMENT_SQL = """
SELECT park_id, park_name, borough_code FROM parks
WHERE (retired_on IS NULL OR retired_on >= TIMESTAMPTZ '2017-01-01 00:00:00+00')
  AND park_name NOT IN (SELECT park_name FROM injections
                        WHERE campaign_year = 2016 AND park_name IS NOT NULL)
ORDER BY park_id"""

PARK_TREATMENT_DENSITY_SQL = """
SELECT p.park_id, p.park_name, t.trees, t.trees / p.area_ha AS per_ha
FROM parks p JOIN (SELECT park_name, count(DISTINCT tree_id) AS trees FROM injections
                   WHERE campaign_year = 2016 GROUP BY park_name) t ON p.park_name = t.park_name
WHERE p.area_ha > 0 ORDER BY p.park_id"""

PARK_REGISTRY_ENRICH_SQL = f"""
SELECT i.file_name, i.line_no, i.tree_id, i.park_name, r.park_id, r.borough_code AS park_borough
FROM (SELECT DISTINCT file_name, line_no, tree_id, park_name FROM injections
      WHERE campaign_year = 2016 AND {_PARK}) i
LEFT JOIN (SELECT park_name, park_id, borough_code FROM parks
           QUALIFY row_number() OVER (PARTITION BY park_name ORDER BY park_id) = 1) r
  ON i.park_name = r.park_name"""

PARK_TREATMENT_COVERAGE_SQL = """
SELECT p.park_id, y.campaign_year, p.park_name, coalesce(t.trees, 0) AS trees, e.ash_trees_estimated,
       CASE WHEN e.ash_trees_estimated > 0 THEN coalesce(t.trees, 0) / e.ash_trees_estimated END AS coverage
FROM parks p CROSS JOIN (SELECT DISTINCT campaign_year FROM injections) y
LEFT JOIN (SELECT park_name, campaign_year, count(DISTINCT tree_id) AS trees FROM injections WHERE park_name <> '' GROUP BY ALL) t
  ON t.park_name = p.park_name AND t.campaign_year = y.campaign_year
LEFT JOIN park_estimates e ON e.park_id = p.park_id
ORDER BY p.park_id, y.campaign_year"""
