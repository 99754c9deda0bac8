"""Exact order statistics per group without holding a group's values in one task.

A percentile buffer keeps every distinct value of a group together; for a large group
with fine-grained values that is one task holding millions of entries. Instead:

1. count each group and each (group, coarse bucket), bucket = floor(value / width);
2. a running sum over a group's buckets (one row per occupied bucket) finds the bucket
   holding the wanted rank and the rank inside it;
3. only that bucket's rows are counted per distinct value, and a running sum over them
   picks the value.

Every step is a hash aggregation or a window over aggregated rows whose size is bounded by
the bucket count of a group (step 2) or the distinct values of one bucket (step 3).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_at_rank(
    df: DataFrame, keys: Sequence[str], value: str, rank: Column, width: float, name: str = "value",
    largest: str | None = None,
) -> DataFrame:
    """Per group of ``keys``: the value at 1-based ``rank`` in ascending order.

    ``rank`` is an expression over ``n`` (the group's row count), e.g. ``ceil(n / 2)``.
    NULL values are ignored. Returns ``keys``, ``n``, ``name`` and, under the name ``largest`` if
    given, the group's greatest value.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    rows = rows.withColumn("_b", F.floor(F.col("_v") / F.lit(width)))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_m"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        per_bucket.withColumn("_cum", F.sum("_c").over(w))
        .withColumn("n", F.sum("_c").over(Window.partitionBy(*keys)))
        .withColumn("_max", F.max("_m").over(Window.partitionBy(*keys)))
        .withColumn("_r", rank)
        .where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
        .select(*keys, "n", "_max", "_b", (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_rb"))
    )
    in_bucket = rows.join(located.select(*keys, "_b"), [*keys, "_b"]).groupBy(*keys, "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    w2 = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        in_bucket.withColumn("_cum", F.sum("_c").over(w2))
        .join(located.select(*keys, "n", "_max", "_rb"), keys)
        .where((F.col("_cum") >= F.col("_rb")) & (F.col("_cum") - F.col("_c") < F.col("_rb")))
    )
    return picked.select(*keys, "n", F.col("_v").alias(name), *([F.col("_max").alias(largest)] if largest else []))


def lower_median(df: DataFrame, keys: Sequence[str], value: str, width: float, name: str = "median",
                 largest: str | None = None) -> DataFrame:
    """Per group: the value at position ceil(n/2) in ascending order."""
    return value_at_rank(df, keys, value, F.ceil(F.col("n") / 2), width, name, largest)
