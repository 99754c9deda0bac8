"""Record-level jobs over the loaded treatment records: copies, upserts, checks, timing.

Exact copies of a record share ``file_name`` and ``line_no`` and are equal in every column;
jobs that say "copies count once" take the distinct rows of their projection (which keeps
that pair), a hash aggregation on a nearly unique key that never skews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from canopy.functions.keys import names_park, utc_date, utc_year, valid_dbh, week_start
from canopy.operators.quantiles import lower_median
from canopy.session import checkpoint_dir, new_folder
from canopy.sources.tables import INJECTION_COLUMNS, injections

DEFAULT_YEAR = 2016
RECORD_KEY = ["file_name", "line_no"]


def unique_records(df: DataFrame) -> DataFrame:
    """One row per record line (``file_name``, ``line_no``): exact copies count once.

    Rows sharing the record key are identical copies, so a distinct over the projected
    columns, which include the key, keeps one row per record line. It plans as a hash
    aggregate keyed on the columns, merged map-side before the shuffle.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"the projection must keep the record key; missing {missing}")
    return df.distinct()


def dedup_injections(spark: SparkSession, source: str) -> DataFrame:
    """Distinct rows over all seventeen columns (NULLs equal); corrections are kept."""
    return injections(spark, source).select(*INJECTION_COLUMNS).distinct()


def latest_records(df: DataFrame) -> DataFrame:
    """The most recently received row of each (tree, year).

    Ties on ``received_at`` go to the greatest ``file_name``, then ``line_no``. The
    greatest struct wins in one aggregation, partial before the shuffle; every column comes
    from the winning row, NULLs included.
    """
    rest = [c for c in INJECTION_COLUMNS if c not in ("tree_id", "campaign_year")]
    ordered = ["received_at", "file_name", "line_no"] + [
        c for c in rest if c not in ("received_at", "file_name", "line_no")
    ]
    best = df.groupBy("tree_id", "campaign_year").agg(F.max(F.struct(*ordered)).alias("_r"))
    return best.select("tree_id", "campaign_year", *[F.col(f"_r.{c}").alias(c) for c in rest]).select(
        *INJECTION_COLUMNS
    )


def latest_record_per_tree_year(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Merge the records into the current-records table at ``table`` (default: a new shared
    folder) and return it: the most recently received record of each tree in each year."""
    return merge_latest(spark, table or new_folder(spark, "current-records"), injections(spark, source))


# Rows of a campaign year in one bucket of the current-records table.
BUCKET_ROWS = 2_000_000


def _tree_bucket():
    return F.pmod(F.xxhash64("tree_id"), F.col("buckets")).cast("int")


def _join_with_nulls(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where a missing value equals a missing value."""
    renamed = other.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return df.join(renamed, same, how).drop(*[f"_{k}" for k in keys])


def merge_latest(spark: SparkSession, table_path: str, updates: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Merge ``updates`` into the current-records table at ``table_path``, keyed by tree and year.

    The table is partitioned by ``campaign_year``, the year's number of buckets and a hash
    bucket of ``tree_id``. A year gets its number of buckets, one for each ``bucket_rows``
    rows, when its first records come, and keeps it, so a key is always looked for where it
    lies. A merge rewrites only the partitions its updates fall in (dynamic partition
    overwrite), each of which keeps at least its update rows. The merged rows are checkpointed
    to the session's checkpoint folder before they overwrite the partitions they were read
    from, which cuts the lineage to the old files. Returns the table as read back, without the
    bucket columns.
    """
    checkpoint_dir(spark)
    parts = ["campaign_year", "buckets", "tree_bucket"]
    updates = updates.select(*INJECTION_COLUMNS)
    schema = StructType([*updates.schema.fields, StructField("buckets", IntegerType()), StructField("tree_bucket", IntegerType())])
    try:
        current = spark.read.schema(schema).parquet(table_path)
    except AnalysisException as exc:  # the table does not exist yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        current = spark.createDataFrame([], schema)
    # One row per campaign year.
    known = current.groupBy("campaign_year").agg(F.max("buckets").alias("known"))
    years = updates.groupBy("campaign_year").agg(F.ceil(F.count(F.lit(1)) / bucket_rows).cast("int").alias("wanted"))
    buckets = _join_with_nulls(years, known, ["campaign_year"], "left").select("campaign_year", F.coalesce("known", "wanted").alias("buckets"))
    # Broadcast: a shuffle on the year would bring all records of a campaign into one task.
    buckets = F.broadcast(buckets.checkpoint())
    placed = _join_with_nulls(updates, buckets, ["campaign_year"]).withColumn("tree_bucket", _tree_bucket())
    kept = _join_with_nulls(current, F.broadcast(placed.select(*parts).distinct()), parts, "left_semi")
    merged = (
        _join_with_nulls(latest_records(kept.unionByName(placed)), buckets, ["campaign_year"])
        .withColumn("tree_bucket", _tree_bucket())
        .checkpoint()
    )
    # Rebalancing keeps a bucket together while it is small and shares a large one among tasks.
    (
        merged.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(table_path)
    )
    return spark.read.schema(schema).parquet(table_path).select(*INJECTION_COLUMNS)


CHECKS = ("dbh_missing", "dbh_out_of_range", "date_missing", "date_outside_campaign", "coords_missing")


def with_check_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the failed checks, in check order (empty if clean)."""
    dbh = F.col("dbh_cm")
    when = F.col("injected_on")
    flags = [
        F.when(dbh.isNull(), F.lit("dbh_missing")),
        F.when(dbh.isNotNull() & ~valid_dbh(), F.lit("dbh_out_of_range")),
        F.when(when.isNull(), F.lit("date_missing")),
        F.when(when.isNotNull() & (utc_year(when) != F.col("campaign_year")), F.lit("date_outside_campaign")),
        F.when(F.col("x_coord").isNull() | F.col("y_coord").isNull(), F.lit("coords_missing")),
    ]
    return df.withColumn("reasons", F.array_compact(F.array(*flags)))


def split_checked_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): records passing every check, and failing ones with reasons.

    Copies of a record fail or pass together, so each side drops its own.
    """
    checked = with_check_reasons(df)
    failing = F.size("reasons") > 0
    return unique_records(checked.where(~failing).drop("reasons")), unique_records(checked.where(failing))


def validate_injection_records(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Set aside the records that break a basic value check, one row per record line.

    Writes the failing records with their reasons to ``<out>/quarantine`` and the others to
    ``<out>/clean`` (``out`` defaults to a new shared folder). Returns the quarantined lines.
    """
    out = out or new_folder(spark, "checked-records")
    clean, quarantine = split_checked_records(injections(spark, source))
    clean.write.mode("overwrite").partitionBy("campaign_year").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    written = spark.read.schema(quarantine.schema).parquet(f"{out}/quarantine")
    return written.select("file_name", "line_no", "tree_id", "reasons")


def _tree_years(spark: SparkSession, source: str) -> DataFrame:
    return injections(spark, source).select("tree_id", "campaign_year").distinct()


def tree_treatment_history(spark: SparkSession, source: str) -> DataFrame:
    """Per tree: its distinct campaign years, first, last, how many, and the longest gap.

    A tree has at most one entry per campaign year, so each collected list is small.
    """
    per_tree = _tree_years(spark, source).groupBy("tree_id").agg(
        F.array_sort(F.collect_list("campaign_year")).alias("years")
    )
    gaps = F.expr("transform(slice(years, 2, size(years) - 1), (y, i) -> y - years[i])")
    return per_tree.select(
        "tree_id",
        "years",
        F.element_at("years", 1).alias("first_year"),
        F.element_at("years", -1).alias("last_year"),
        F.size("years").alias("n_years"),
        F.coalesce(F.array_max(gaps), F.lit(0)).alias("max_gap"),
    )


def tree_dose_history(spark: SparkSession, source: str) -> DataFrame:
    """Per tree: years treated, total product injected and mean dose per cm of diameter.

    Each (tree, year) contributes its most recently received record, so a correction file
    replaces the first record instead of adding a second dose. The mean ml per cm is over
    records with a valid diameter and a known dose.
    """
    latest = latest_records(
        injections(spark, source).select(*INJECTION_COLUMNS)
    ).select("tree_id", "campaign_year", "dose_ml", "dbh_cm")
    ratio = F.when(valid_dbh() & F.col("dose_ml").isNotNull(), F.col("dose_ml") / F.col("dbh_cm"))
    return latest.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max("campaign_year").alias("last_year"),
        F.sum("dose_ml").alias("total_dose_ml"),
        F.avg(ratio).alias("mean_ml_per_cm"),
    )


PLACE_COLUMNS = ("borough_code", "site_type", "civic_no", "street", "park_name", "x_coord", "y_coord")


def planned_campaign(df: DataFrame, year: int | None = None) -> Column:
    """``year``, or the campaign after the last one in ``df``."""
    return F.lit(year) if year is not None else df.agg(F.max("campaign_year") + 1).scalar()


def treated_trees(
    df: DataFrame, year: int | None = None, interval: int = 2, columns: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Every tree treated before the campaign ``year`` (default: the one after the last), with
    ``last_year``, ``years_overdue`` (negative while it is protected), ``columns`` of its newest
    record and ``dbh_cm`` of the newest one with a valid diameter. One aggregation finds both."""
    planned = planned_campaign(df, year)
    newest = [F.col(c) for c in ("campaign_year", "received_at", "file_name", "line_no")]
    per_tree = df.where(F.col("campaign_year") < planned).groupBy("tree_id").agg(
        F.max(F.struct(*newest, *columns)).alias("_r"),
        F.max(F.when(valid_dbh(), F.struct(*newest, "dbh_cm"))).alias("_d"),
    )
    overdue = (planned - interval - F.col("last_year")).cast("int")
    return (
        per_tree.select("tree_id", F.col("_r.campaign_year").alias("last_year"), "_r", "_d")
        .withColumn("years_overdue", overdue)
        .select("tree_id", "last_year", "years_overdue", *[F.col("_r")[c].alias(c) for c in columns], F.col("_d.dbh_cm").alias("dbh_cm"))
    )


def trees_due_for_treatment(
    spark: SparkSession, source: str, year: int | None = None, interval: int = 2
) -> DataFrame:
    """Work list for the campaign ``year`` (default: the one after the last): trees whose last
    treatment is at least ``interval`` years old, with their place and last known diameter."""
    return treated_trees(injections(spark, source), year, interval).where("years_overdue >= 0")


def restated_park_counts(spark: SparkSession, source: str, cut_off_month: int = 1) -> DataFrame:
    """How late files and corrections changed each campaign's trees per park.

    First figures use the records received before the cut-off, the start of ``cut_off_month``
    in the year after the campaign (UTC); current figures use all. In each, a tree counts once
    a year, in the park its newest record names, or in none if that record names none.
    """
    cut_off = F.unix_date(F.make_date(F.col("campaign_year") + 1, F.lit(cut_off_month), F.lit(1))).cast("long") * 86_400
    newest = F.struct("received_at", "file_name", "line_no", "park_name")
    per_tree = injections(spark, source).groupBy("tree_id", "campaign_year").agg(
        F.max(F.when(F.unix_micros("received_at") < cut_off * 1_000_000, newest)).alias("first"), F.max(newest).alias("current")
    )
    states = F.array(*[
        F.struct(F.col(state)["park_name"].alias("park_name"), *[F.lit(int(state == s)).alias(f"{s}_trees") for s in ("first", "current")])
        for state in ("first", "current")
    ])
    counted = per_tree.select("campaign_year", F.inline(states)).where(names_park())
    sums = [F.sum(c).cast("long").alias(c) for c in ("first_trees", "current_trees")]
    return (
        counted.groupBy("campaign_year", F.col("park_name").alias("park")).agg(*sums)
        .withColumn("delta", F.col("current_trees") - F.col("first_trees"))
        .orderBy("campaign_year", "park")
    )


def retreatment_intervals(spark: SparkSession, source: str) -> DataFrame:
    """For each tree and treated year after its first: the previous year and the gap."""
    w = Window.partitionBy("tree_id").orderBy("campaign_year")
    return (
        _tree_years(spark, source)
        .withColumn("previous_year", F.lag("campaign_year").over(w))
        .where(F.col("previous_year").isNotNull())
        .withColumn("gap_years", F.col("campaign_year") - F.col("previous_year"))
    )


def _micros_between(later: str, earlier: str):
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_arrivals(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Record lines received more than ``days`` days after the injection, with whole days late."""
    df = unique_records(
        injections(spark, source)
        .where(F.col("injected_on").isNotNull())
        .select("file_name", "line_no", "tree_id", "campaign_year", "injected_on", "received_at")
    )
    lag = _micros_between("received_at", "injected_on")
    day = 86_400 * 1_000_000
    return (
        df.where(lag > F.lit(days * day))
        .select(
            "file_name",
            "line_no",
            "tree_id",
            "campaign_year",
            F.floor(lag / F.lit(day)).cast("long").alias("days_late"),
        )
    )


# Bucket width, in seconds, for locating a median lag: one hour.
LAG_BUCKET_SECONDS = 3600


def delivery_lag_by_borough(spark: SparkSession, source: str) -> DataFrame:
    """Per borough and year: how many lags, the lower median and the maximum, in seconds.

    The lower median (position ceil(n/2)) is exact and computed without collecting a
    group's lags in one task: an hourly histogram locates the median's hour, then only
    that hour's lags are ranked.
    """
    df = unique_records(
        injections(spark, source)
        .where(F.col("injected_on").isNotNull())
        .select("file_name", "line_no", "borough_code", "campaign_year", "injected_on", "received_at")
    )
    keys = ["borough_code", "campaign_year"]
    lags = df.select(*keys, (F.unix_seconds("received_at") - F.unix_seconds("injected_on")).alias("lag"))
    return (
        lower_median(lags, keys, "lag", LAG_BUCKET_SECONDS, "median_s", largest="max_s")
        .select(*keys, "n", F.col("median_s").cast("long"), "max_s")
        .orderBy(*keys)
    )


def weekly_injection_counts(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Record lines per borough and week of injection (weeks start Monday 00:00 UTC)."""
    df = unique_records(
        injections(spark, source)
        .where((F.col("campaign_year") == year) & F.col("injected_on").isNotNull())
        .select("file_name", "line_no", "borough_code", "injected_on")
    )
    return (
        df.groupBy("borough_code", week_start("injected_on").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("borough_code", "week_start")
    )


def campaign_progress_cumulative(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Daily record lines per borough through a year, with the running total.

    The running sum is a window over the per-day counts of one borough (at most a few
    hundred days), not over records.
    """
    df = unique_records(
        injections(spark, source)
        .where((F.col("campaign_year") == year) & F.col("injected_on").isNotNull())
        .select("file_name", "line_no", "borough_code", "injected_on")
    )
    daily = df.groupBy("borough_code", utc_date("injected_on").alias("day")).agg(
        F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("borough_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running", F.sum("records").over(w)).orderBy("borough_code", "day")


def dbh_stats_by_park(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Diameter statistics of each park's valid diameters in one year (copies once).

    The median is exact (mean of the two middle values for even n); its buffer holds one
    entry per distinct diameter of a park, which diameters to 0.1 cm keep small.
    """
    df = unique_records(
        injections(spark, source)
        .where((F.col("campaign_year") == year) & names_park() & valid_dbh())
        .select("file_name", "line_no", "park_name", "dbh_cm")
    )
    return (
        df.groupBy(F.col("park_name").alias("park"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("dbh_cm").alias("min_cm"),
            F.max("dbh_cm").alias("max_cm"),
            F.avg("dbh_cm").alias("mean_cm"),
            F.median("dbh_cm").alias("median_cm"),
        )
        .orderBy("park")
    )


def dose_per_cm_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Mean injected ml per cm of valid diameter, per product (NULL its own group) and year."""
    df = unique_records(
        injections(spark, source)
        .where(valid_dbh() & F.col("dose_ml").isNotNull())
        .select("file_name", "line_no", "product", "campaign_year", "dose_ml", "dbh_cm")
    )
    return (
        df.groupBy("product", "campaign_year")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("dose_ml") / F.col("dbh_cm")).alias("ml_per_cm"))
        .orderBy("product", "campaign_year")
    )


def species_mix_by_borough(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct trees per (borough, species) in one year and their share within the borough."""
    trees = (
        injections(spark, source)
        .where(F.col("campaign_year") == year)
        .select("borough_code", "species", "tree_id")
        .distinct()
        .groupBy("borough_code", "species")
        .agg(F.count(F.lit(1)).alias("trees"))
    )
    totals = trees.groupBy("borough_code").agg(F.sum("trees").alias("_total"))
    # One row per borough: small and bounded, broadcast onto the species rows.
    return (
        trees.join(F.broadcast(totals), "borough_code")
        .select("borough_code", "species", "trees", (F.col("trees") / F.col("_total")).alias("share"))
        .orderBy("borough_code", "species")
    )


# Statements of the same results in plain SQL over the tables as views (default
# parameters). Exact copies share file_name and line_no and are equal rows, so
# ``SELECT DISTINCT *`` keeps one of each. Tests run them on DuckDB.
_UNIQUE = "(SELECT DISTINCT * FROM injections)"
_COLS = ", ".join(INJECTION_COLUMNS)

DEDUP_INJECTIONS_SQL = f"SELECT DISTINCT {_COLS} FROM injections"

LATEST_RECORD_PER_TREE_YEAR_SQL = f"""
SELECT {_COLS} FROM {_UNIQUE}
QUALIFY row_number() OVER (PARTITION BY tree_id, campaign_year
                           ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1"""

VALIDATE_INJECTION_RECORDS_SQL = f"""
SELECT file_name, line_no, tree_id, reasons FROM (
  SELECT file_name, line_no, tree_id, list_filter([
    CASE WHEN dbh_cm IS NULL THEN 'dbh_missing' END,
    CASE WHEN dbh_cm IS NOT NULL AND NOT (dbh_cm > 0 AND dbh_cm <= 300) THEN 'dbh_out_of_range' END,
    CASE WHEN injected_on IS NULL THEN 'date_missing' END,
    CASE WHEN injected_on IS NOT NULL
              AND year(injected_on AT TIME ZONE 'UTC') <> campaign_year THEN 'date_outside_campaign' END,
    CASE WHEN x_coord IS NULL OR y_coord IS NULL THEN 'coords_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM {_UNIQUE})
WHERE len(reasons) > 0"""

TREE_TREATMENT_HISTORY_SQL = """
SELECT tree_id, list_sort(list(campaign_year)) AS years, min(campaign_year) AS first_year,
       max(campaign_year) AS last_year, CAST(count(*) AS INTEGER) AS n_years,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap
FROM (SELECT tree_id, campaign_year,
             campaign_year - lag(campaign_year) OVER (PARTITION BY tree_id ORDER BY campaign_year) AS gap
      FROM (SELECT DISTINCT tree_id, campaign_year FROM injections))
GROUP BY tree_id"""

RETREATMENT_INTERVALS_SQL = """
SELECT * FROM (
  SELECT tree_id, campaign_year,
         lag(campaign_year) OVER (PARTITION BY tree_id ORDER BY campaign_year) AS previous_year,
         campaign_year - lag(campaign_year) OVER (PARTITION BY tree_id ORDER BY campaign_year) AS gap_years
  FROM (SELECT DISTINCT tree_id, campaign_year FROM injections))
WHERE previous_year IS NOT NULL"""

LATE_ARRIVALS_SQL = f"""
SELECT file_name, line_no, tree_id, campaign_year,
       CAST(floor((epoch_us(received_at) - epoch_us(injected_on)) / 86400000000.0) AS BIGINT) AS days_late
FROM {_UNIQUE}
WHERE injected_on IS NOT NULL AND epoch_us(received_at) - epoch_us(injected_on) > 30 * 86400000000"""

DELIVERY_LAG_BY_BOROUGH_SQL = f"""
SELECT borough_code, campaign_year, count(*) AS n,
       quantile_disc(lag, 0.5) AS median_s, max(lag) AS max_s
FROM (SELECT borough_code, campaign_year,
             CAST(floor(epoch_us(received_at) / 1000000.0) AS BIGINT)
             - CAST(floor(epoch_us(injected_on) / 1000000.0) AS BIGINT) AS lag
      FROM {_UNIQUE} WHERE injected_on IS NOT NULL)
GROUP BY borough_code, campaign_year ORDER BY borough_code, campaign_year"""

WEEKLY_INJECTION_COUNTS_SQL = f"""
SELECT borough_code, CAST(date_trunc('week', injected_on AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS records
FROM {_UNIQUE} WHERE campaign_year = 2016 AND injected_on IS NOT NULL
GROUP BY ALL ORDER BY borough_code, week_start"""

CAMPAIGN_PROGRESS_CUMULATIVE_SQL = f"""
SELECT borough_code, day, records,
       sum(records) OVER (PARTITION BY borough_code ORDER BY day) AS running
FROM (SELECT borough_code, CAST(injected_on AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records
      FROM {_UNIQUE} WHERE campaign_year = 2016 AND injected_on IS NOT NULL GROUP BY ALL)
ORDER BY borough_code, day"""

DBH_STATS_BY_PARK_SQL = f"""
SELECT park_name AS park, count(*) AS n, min(dbh_cm) AS min_cm, max(dbh_cm) AS max_cm,
       avg(dbh_cm) AS mean_cm, median(dbh_cm) AS median_cm
FROM {_UNIQUE}
WHERE campaign_year = 2016 AND park_name IS NOT NULL AND park_name <> ''
  AND dbh_cm IS NOT NULL AND dbh_cm > 0 AND dbh_cm <= 300
GROUP BY park_name ORDER BY park"""

DOSE_PER_CM_BY_PRODUCT_SQL = f"""
SELECT product, campaign_year, count(*) AS n, avg(dose_ml / dbh_cm) AS ml_per_cm
FROM {_UNIQUE}
WHERE dbh_cm IS NOT NULL AND dbh_cm > 0 AND dbh_cm <= 300 AND dose_ml IS NOT NULL
GROUP BY product, campaign_year ORDER BY product NULLS FIRST, campaign_year"""

SPECIES_MIX_BY_BOROUGH_SQL = """
SELECT borough_code, species, trees, trees / sum(trees) OVER (PARTITION BY borough_code) AS share
FROM (SELECT borough_code, species, count(DISTINCT tree_id) AS trees
      FROM injections WHERE campaign_year = 2016 GROUP BY borough_code, species)
ORDER BY borough_code, species NULLS FIRST"""

TREE_DOSE_HISTORY_SQL = f"""
SELECT tree_id, count(*) AS n_years, max(campaign_year) AS last_year, sum(dose_ml) AS total_dose_ml,
       avg(CASE WHEN dbh_cm > 0 AND dbh_cm <= 300 AND dose_ml IS NOT NULL THEN dose_ml / dbh_cm END) AS mean_ml_per_cm
FROM (SELECT * FROM {_UNIQUE}
      QUALIFY row_number() OVER (PARTITION BY tree_id, campaign_year
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
GROUP BY tree_id"""

TREES_DUE_FOR_TREATMENT_SQL = """
WITH y AS (SELECT max(campaign_year) + 1 AS planned FROM injections),
r AS (SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY campaign_year DESC, received_at DESC, file_name DESC, line_no DESC) AS n
      FROM injections),
d AS (SELECT tree_id, dbh_cm FROM injections WHERE dbh_cm > 0 AND dbh_cm <= 300
      QUALIFY row_number() OVER (PARTITION BY tree_id ORDER BY campaign_year DESC, received_at DESC, file_name DESC, line_no DESC) = 1)
SELECT r.tree_id, campaign_year AS last_year, planned - 2 - campaign_year AS years_overdue, borough_code, site_type,
       civic_no, street, park_name, x_coord, y_coord, d.dbh_cm
FROM r CROSS JOIN y LEFT JOIN d ON d.tree_id = r.tree_id WHERE n = 1 AND campaign_year <= planned - 2"""

RESTATED_PARK_COUNTS_SQL = """
WITH r AS (SELECT *, received_at < make_timestamptz(campaign_year + 1, 1, 1, 0, 0, 0, 'UTC') AS early FROM injections),
a AS (SELECT campaign_year, park_name, 1 AS f, 0 AS c FROM r WHERE early
      QUALIFY row_number() OVER (PARTITION BY tree_id, campaign_year ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
      UNION ALL
      SELECT campaign_year, park_name, 0, 1 FROM r
      QUALIFY row_number() OVER (PARTITION BY tree_id, campaign_year ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
SELECT campaign_year, park_name AS park, sum(f)::BIGINT AS first_trees, sum(c)::BIGINT AS current_trees, (sum(c) - sum(f))::BIGINT AS delta
FROM a WHERE park_name <> '' GROUP BY ALL ORDER BY campaign_year, park"""
