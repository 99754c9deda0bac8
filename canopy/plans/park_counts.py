"""Park-keyed counts over the loaded treatment records (``injections``).

A record names a park when ``park_name`` is neither NULL nor the empty string; ``' '`` and
``'NA'`` are names like any other unless given as markers. Names compare exactly and sort
by code point. Every row counts, repeated copies included, unless a job says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.keys import names_park
from canopy.operators import keyed
from canopy.operators.report import report_lines, write_report
from canopy.session import new_folder
from canopy.sources.tables import boroughs, injections

DEFAULT_YEAR = 2016
DEFAULT_OTHER_YEAR = 2015


def _year(spark: SparkSession, source: str, year: int, *cols: str) -> DataFrame:
    """Records of one campaign year; the filter and projection reach the Parquet scan."""
    df = injections(spark, source).where(F.col("campaign_year") == year)
    return df.select(*cols) if cols else df


def _park_rows(df: DataFrame) -> DataFrame:
    return df.where(names_park()).withColumnRenamed("park_name", "park")


def record_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of records filed under one campaign year."""
    return keyed.count_records(_year(spark, source, year, "campaign_year"))


def park_record_count(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of records of one year that name a park (rows, not parks)."""
    return keyed.count_present(_year(spark, source, year, "park_name"), "park_name")


def distinct_parks(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct park names of one year, ascending by code point."""
    return keyed.distinct_keys(_year(spark, source, year, "park_name"), "park_name", alias="park")


def park_record_counts(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Records naming each park in one year, by park name."""
    return keyed.key_counts(_year(spark, source, year, "park_name"), "park_name", alias="park")


def top_parks(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """The k most recorded parks of one year, ties broken by name, with rank 1..k."""
    return keyed.top_keys(_year(spark, source, year, "park_name"), "park_name", k=k, alias="park")


def common_parks(
    spark: SparkSession,
    source: str,
    year: int = DEFAULT_YEAR,
    other_year: int = DEFAULT_OTHER_YEAR,
    method: str = "aggregate",
) -> DataFrame:
    """Park names named in both years, ascending.

    Both years come from one table, so the default plan is a single scan and a single
    aggregation: keep the parks seen in two distinct years. ``method='intersect'`` or
    ``'join'`` reads each year as its own input and intersects the distinct keys.
    """
    if method != "aggregate":
        return keyed.common_keys(
            _year(spark, source, year, "park_name"),
            _year(spark, source, other_year, "park_name"),
            "park_name",
            method=method,
            alias="park",
        )
    if year == other_year:
        return distinct_parks(spark, source, year)
    rows = (
        injections(spark, source)
        .where(F.col("campaign_year").isin(year, other_year) & names_park())
        .select("park_name", "campaign_year")
    )
    # Two per-park flags merge map-side, so the plan has a single shuffle on the park.
    return (
        rows.groupBy(F.col("park_name").alias("park"))
        .agg(
            F.bool_or(F.col("campaign_year") == year).alias("_in1"),
            F.bool_or(F.col("campaign_year") == other_year).alias("_in2"),
        )
        .where(F.col("_in1") & F.col("_in2"))
        .select("park")
        .orderBy("park")
    )


def yearly_park_counts(spark: SparkSession, source: str) -> DataFrame:
    """Records per (campaign year, park) for every year at once."""
    return (
        _park_rows(injections(spark, source).select("campaign_year", "park_name"))
        .groupBy("campaign_year", "park")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("campaign_year", "park")
    )


def top_parks_per_year(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k most recorded parks within each campaign year, rank 1..k, cutting ties.

    The ranking runs over per-(year, park) counts, never over the records, and in two
    stages (within hash buckets of parks, then over the bucket winners), so no task ranks
    all parks of a year.
    """
    counts = (
        _park_rows(injections(spark, source).select("campaign_year", "park_name"))
        .groupBy("campaign_year", "park")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = keyed.top_k_per_group(counts, ["campaign_year"], [F.desc("count"), F.asc("park")], k, key="park")
    return top.withColumn("rank", F.col("rank").cast("int")).orderBy("campaign_year", "rank")


def park_share(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each park's count and its share of the year's park-naming records; the total is a
    scalar subquery over the per-park counts."""
    counts = (
        _park_rows(_year(spark, source, year, "park_name")).groupBy("park").agg(F.count(F.lit(1)).alias("count"))
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.select("park", "count", (F.col("count") / total).alias("share")).orderBy("park")


def year_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per year: records, records naming a park, and distinct park names."""
    df = injections(spark, source).select("campaign_year", "park_name")
    park = F.when(names_park(), F.col("park_name"))
    return (
        df.groupBy("campaign_year")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(park).alias("park_records"),
            F.count_distinct(park).alias("parks"),
        )
        .orderBy("campaign_year")
    )


def park_counts_with_markers(
    spark: SparkSession,
    source: str,
    year: int = DEFAULT_YEAR,
    markers: Sequence[str] = ("NA",),
) -> DataFrame:
    """Records per park of one year, where the given marker strings also mean 'no park'."""
    return keyed.key_counts(
        _year(spark, source, year, "park_name"), "park_name", null_values=markers, alias="park"
    )


def park_counts_report_lines(
    spark: SparkSession, source: str, year: int = DEFAULT_YEAR, out: str | None = None
) -> DataFrame:
    """One year's per-park counts rendered as ordered ``park,count`` lines, numbered from 1.

    The lines are written to ``out`` (default: a new shared folder) as UTF-8 text files whose
    lines, read in file-name order, follow ``line_no``; earlier output is replaced.
    """
    lines = report_lines(park_record_counts(spark, source, year), ["park", "count"], ["park"])
    write_report(lines, out or new_folder(spark, "park-counts-report"))
    return lines


def borough_park_counts(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Records per park within each borough for one year."""
    return (
        _park_rows(_year(spark, source, year, "borough_code", "park_name"))
        .groupBy("borough_code", "park")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("borough_code", "park")
    )


def _years_present(spark: SparkSession, source: str):
    """Scalar subquery: how many distinct campaign years the records hold.

    Years are collected as a set, at most one entry per campaign year, so the state stays
    small and the aggregation needs one shuffle.
    """
    return injections(spark, source).agg(F.size(F.collect_set("campaign_year"))).scalar()


def common_parks_all_years(spark: SparkSession, source: str) -> DataFrame:
    """Park names named in every campaign year present in the records."""
    per_park = (
        _park_rows(injections(spark, source).select("campaign_year", "park_name"))
        .groupBy("park")
        .agg(F.size(F.collect_set("campaign_year")).alias("_years"))
    )
    return per_park.where(F.col("_years") == _years_present(spark, source)).select("park").orderBy("park")


def park_first_last_year(spark: SparkSession, source: str) -> DataFrame:
    """Per park name: first and last year named, number of years, and whether every year."""
    per_park = (
        _park_rows(injections(spark, source).select("campaign_year", "park_name"))
        .groupBy("park")
        .agg(
            F.min("campaign_year").alias("first_year"),
            F.max("campaign_year").alias("last_year"),
            F.size(F.collect_set("campaign_year")).alias("n_years"),
        )
    )
    every = F.coalesce(F.col("n_years") == _years_present(spark, source), F.lit(False))
    return per_park.select("park", "first_year", "last_year", "n_years", every.alias("every_year")).orderBy("park")


def park_rank_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Every park's dense rank by record count within each year (ties share a rank)."""
    counts = (
        _park_rows(injections(spark, source).select("campaign_year", "park_name"))
        .groupBy("campaign_year", "park")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = keyed.dense_rank_per_group(counts, ["campaign_year"], "count")
    return ranked.select("campaign_year", "park", "count", "rank").orderBy("campaign_year", "rank", "park")


def year_over_year_park_change(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per park named in Y or Y-1: both counts (0 when absent) and the change.

    One scan of the two years and one conditional aggregation; no join.
    """
    rows = (
        injections(spark, source)
        .where(F.col("campaign_year").isin(year, year - 1) & names_park())
        .select("campaign_year", "park_name")
    )
    counts = rows.groupBy(F.col("park_name").alias("park")).agg(
        F.count_if(F.col("campaign_year") == year).alias("count_y"),
        F.count_if(F.col("campaign_year") == year - 1).alias("count_prev"),
    )
    return counts.withColumn("delta", F.col("count_y") - F.col("count_prev")).orderBy("park")


def parks_new_and_dropped(
    spark: SparkSession, source: str, year: int = DEFAULT_YEAR, other_year: int = DEFAULT_OTHER_YEAR
) -> DataFrame:
    """Park names in exactly one of two years: 'new' if only in Y1, 'dropped' if only in Y2."""
    rows = (
        injections(spark, source)
        .where(F.col("campaign_year").isin(year, other_year) & names_park())
        .select("campaign_year", "park_name")
    )
    flags = rows.groupBy(F.col("park_name").alias("park")).agg(
        F.max((F.col("campaign_year") == year).cast("int")).alias("_in1"),
        F.max((F.col("campaign_year") == other_year).cast("int")).alias("_in2"),
    )
    return (
        flags.where(F.col("_in1") != F.col("_in2"))
        .select("park", F.when(F.col("_in1") == 1, "new").otherwise("dropped").alias("status"))
        .orderBy("park")
    )


def file_record_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per loaded source file: records (copies included), distinct lines, park records, arrival."""
    df = injections(spark, source).select("file_name", "line_no", "park_name", "received_at")
    return (
        df.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("line_no").alias("lines"),
            F.count_if(names_park()).alias("park_records"),
            F.max("received_at").alias("received_at"),
        )
    )


def borough_summary(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per registered borough, one year's records, park records, parks, trees and coverage.

    Boroughs without records get zeros.
    """
    df = _year(spark, source, year, "borough_code", "park_name", "tree_id")
    park = F.when(names_park(), F.col("park_name"))
    per_borough = df.groupBy("borough_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(park).alias("park_records"),
        F.count_distinct(park).alias("parks"),
        F.count_distinct("tree_id").alias("trees"),
    )
    b = boroughs(spark, source).select("borough_code", "borough_name", "ash_trees_estimated")
    joined = b.join(per_borough, "borough_code", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "borough_code",
        "borough_name",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("park_records", zero).alias("park_records"),
        F.coalesce("parks", zero).alias("parks"),
        F.coalesce("trees", zero).alias("trees"),
        (F.coalesce("trees", zero) / F.col("ash_trees_estimated")).cast("double").alias("coverage"),
    ).orderBy("borough_code")


# Statements of the same results in plain SQL over the tables as views (default
# parameters: year 2016, other year 2015, k = 10, markers ['NA']). Tests run them on DuckDB
# and compare with the DataFrame jobs.
_PARK = "park_name IS NOT NULL AND park_name <> ''"

RECORD_COUNT_SQL = "SELECT count(*) AS count FROM injections WHERE campaign_year = 2016"

PARK_RECORD_COUNT_SQL = f"SELECT count(*) AS count FROM injections WHERE campaign_year = 2016 AND {_PARK}"

DISTINCT_PARKS_SQL = f"""
SELECT DISTINCT park_name AS park FROM injections
WHERE campaign_year = 2016 AND {_PARK} ORDER BY park"""

PARK_RECORD_COUNTS_SQL = f"""
SELECT park_name AS park, count(*) AS count FROM injections
WHERE campaign_year = 2016 AND {_PARK} GROUP BY park_name ORDER BY park"""

TOP_PARKS_SQL = f"""
SELECT park, count, CAST(row_number() OVER (ORDER BY count DESC, park) AS INTEGER) AS rank
FROM (SELECT park_name AS park, count(*) AS count FROM injections
      WHERE campaign_year = 2016 AND {_PARK} GROUP BY park_name)
ORDER BY rank LIMIT 10"""

COMMON_PARKS_SQL = f"""
SELECT park_name AS park FROM injections WHERE campaign_year = 2016 AND {_PARK}
INTERSECT
SELECT park_name AS park FROM injections WHERE campaign_year = 2015 AND {_PARK}
ORDER BY park"""

YEARLY_PARK_COUNTS_SQL = f"""
SELECT campaign_year, park_name AS park, count(*) AS count FROM injections
WHERE {_PARK} GROUP BY campaign_year, park_name ORDER BY campaign_year, park"""

TOP_PARKS_PER_YEAR_SQL = f"""
SELECT * FROM (
  SELECT campaign_year, park, count,
         CAST(row_number() OVER (PARTITION BY campaign_year ORDER BY count DESC, park) AS INTEGER) AS rank
  FROM (SELECT campaign_year, park_name AS park, count(*) AS count FROM injections
        WHERE {_PARK} GROUP BY campaign_year, park_name))
WHERE rank <= 10 ORDER BY campaign_year, rank"""

PARK_SHARE_SQL = f"""
SELECT park, count, count / sum(count) OVER () AS share
FROM (SELECT park_name AS park, count(*) AS count FROM injections
      WHERE campaign_year = 2016 AND {_PARK} GROUP BY park_name)
ORDER BY park"""

YEAR_SUMMARY_SQL = f"""
SELECT campaign_year, count(*) AS records,
       count(*) FILTER (WHERE {_PARK}) AS park_records,
       count(DISTINCT park_name) FILTER (WHERE {_PARK}) AS parks
FROM injections GROUP BY campaign_year ORDER BY campaign_year"""

PARK_COUNTS_WITH_MARKERS_SQL = f"""
SELECT park_name AS park, count(*) AS count FROM injections
WHERE campaign_year = 2016 AND {_PARK} AND park_name <> 'NA'
GROUP BY park_name ORDER BY park"""

PARK_COUNTS_REPORT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY park) AS line_no, park || ',' || CAST(count AS VARCHAR) AS line
FROM (SELECT park_name AS park, count(*) AS count FROM injections
      WHERE campaign_year = 2016 AND {_PARK} GROUP BY park_name)
ORDER BY line_no"""

BOROUGH_PARK_COUNTS_SQL = f"""
SELECT borough_code, park_name AS park, count(*) AS count FROM injections
WHERE campaign_year = 2016 AND {_PARK} GROUP BY borough_code, park_name ORDER BY borough_code, park"""

COMMON_PARKS_ALL_YEARS_SQL = f"""
SELECT park_name AS park FROM injections WHERE {_PARK} GROUP BY park_name
HAVING count(DISTINCT campaign_year) = (SELECT count(DISTINCT campaign_year) FROM injections)
ORDER BY park"""

PARK_FIRST_LAST_YEAR_SQL = f"""
SELECT park_name AS park, min(campaign_year) AS first_year, max(campaign_year) AS last_year,
       CAST(count(DISTINCT campaign_year) AS INTEGER) AS n_years,
       count(DISTINCT campaign_year) = (SELECT count(DISTINCT campaign_year) FROM injections) AS every_year
FROM injections WHERE {_PARK} GROUP BY park_name ORDER BY park"""

PARK_RANK_BY_YEAR_SQL = f"""
SELECT campaign_year, park, count,
       CAST(dense_rank() OVER (PARTITION BY campaign_year ORDER BY count DESC) AS INTEGER) AS rank
FROM (SELECT campaign_year, park_name AS park, count(*) AS count FROM injections
      WHERE {_PARK} GROUP BY campaign_year, park_name)
ORDER BY campaign_year, rank, park"""

YEAR_OVER_YEAR_PARK_CHANGE_SQL = f"""
SELECT park_name AS park,
       count(*) FILTER (WHERE campaign_year = 2016) AS count_y,
       count(*) FILTER (WHERE campaign_year = 2015) AS count_prev,
       count(*) FILTER (WHERE campaign_year = 2016) - count(*) FILTER (WHERE campaign_year = 2015) AS delta
FROM injections WHERE campaign_year IN (2016, 2015) AND {_PARK}
GROUP BY park_name ORDER BY park"""

PARKS_NEW_AND_DROPPED_SQL = f"""
SELECT park, CASE WHEN in1 THEN 'new' ELSE 'dropped' END AS status FROM (
  SELECT park_name AS park, bool_or(campaign_year = 2016) AS in1, bool_or(campaign_year = 2015) AS in2
  FROM injections WHERE campaign_year IN (2016, 2015) AND {_PARK} GROUP BY park_name)
WHERE in1 <> in2 ORDER BY park"""

FILE_RECORD_COUNTS_SQL = f"""
SELECT file_name, count(*) AS records, count(DISTINCT line_no) AS lines,
       count(*) FILTER (WHERE {_PARK}) AS park_records, max(received_at) AS received_at
FROM injections GROUP BY file_name"""

BOROUGH_SUMMARY_SQL = f"""
SELECT b.borough_code, b.borough_name,
       coalesce(i.records, 0) AS records, coalesce(i.park_records, 0) AS park_records,
       coalesce(i.parks, 0) AS parks, coalesce(i.trees, 0) AS trees,
       coalesce(i.trees, 0) / b.ash_trees_estimated AS coverage
FROM boroughs b LEFT JOIN (
  SELECT borough_code, count(*) AS records, count(*) FILTER (WHERE {_PARK}) AS park_records,
         count(DISTINCT park_name) FILTER (WHERE {_PARK}) AS parks, count(DISTINCT tree_id) AS trees
  FROM injections WHERE campaign_year = 2016 GROUP BY borough_code) i
ON b.borough_code = i.borough_code ORDER BY b.borough_code"""
