"""Parquet tables of the treatment programme, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("injections", "parks", "park_estimates", "boroughs", "delivery_lines", "deliveries")

# Columns of the loaded treatment records, in table order.
INJECTION_COLUMNS = (
    "tree_id", "campaign_year", "borough_code", "site_type", "civic_no", "street",
    "park_name", "species", "dbh_cm", "dose_ml", "product", "x_coord", "y_coord",
    "injected_on", "received_at", "file_name", "line_no",
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``source`` (``<source>/<name>.parquet``).

    Parquet scans prune columns and take pushed filters, so callers simply select and
    filter what they need.
    """
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def injections(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "injections")


def parks(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "parks")


def park_estimates(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "park_estimates")


def boroughs(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "boroughs")


def delivery_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "delivery_lines")


def deliveries(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "deliveries")
