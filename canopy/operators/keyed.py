"""Analyses keyed by one categorical column.

Each function takes a DataFrame and the key (a column name, or a position counted from
zero) and returns a DataFrame; nothing is collected or cached. Missing keys are NULL or
the empty string; other markers are opt-in through ``null_values``. Keys compare exactly
(binary collation), so results sort by code point.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.keys import names_key


def key_column(df: DataFrame, key: str | int) -> str:
    """Resolve a key given by name or by position to a column name."""
    if isinstance(key, int):
        if key < 0 or key >= len(df.columns):
            raise KeyError(f"no column at position {key}; the table has {len(df.columns)}")
        return df.columns[key]
    if key not in df.columns:
        raise KeyError(f"no column named {key!r}; columns are {df.columns}")
    return key


def present_keys(df: DataFrame, key: str | int, null_values: Iterable[str] = ()) -> DataFrame:
    """Rows whose key is present (not NULL, not empty, not a listed marker)."""
    name = key_column(df, key)
    return df.where(names_key(name, null_values))


def count_records(df: DataFrame) -> DataFrame:
    """One row: the number of records."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_present(df: DataFrame, key: str | int, null_values: Iterable[str] = ()) -> DataFrame:
    """One row: the number of records that have a key (rows, not distinct keys)."""
    return count_records(present_keys(df, key, null_values))


def distinct_keys(
    df: DataFrame, key: str | int, null_values: Iterable[str] = (), alias: str | None = None
) -> DataFrame:
    """Distinct present keys, ascending by code point."""
    name = key_column(df, key)
    out = alias or name
    return (
        present_keys(df, name, null_values)
        .select(F.col(name).alias(out))
        .distinct()
        .orderBy(out)
    )


def key_counts(
    df: DataFrame, key: str | int, null_values: Iterable[str] = (), alias: str | None = None
) -> DataFrame:
    """``(key, count)`` for every present key, ascending by key.

    Plans as a partial aggregate before the shuffle and a final one after it, so a key
    holding a large share of the rows sends one row per input partition.
    """
    name = key_column(df, key)
    out = alias or name
    return (
        present_keys(df, name, null_values)
        .groupBy(F.col(name).alias(out))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(out)
    )


def top_keys(
    df: DataFrame,
    key: str | int,
    k: int = 10,
    null_values: Iterable[str] = (),
    alias: str | None = None,
    with_rank: bool = True,
) -> DataFrame:
    """The k keys with most records: count descending, then key ascending; cut at k rows.

    The sort and limit plan as one top-k (``TakeOrderedAndProject``): each partition keeps
    its own k best rows, so nothing but k rows per partition reaches the final merge.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    name = key_column(df, key)
    out = alias or name
    counts = (
        present_keys(df, name, null_values)
        .groupBy(F.col(name).alias(out))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = counts.orderBy(F.desc("count"), F.asc(out)).limit(k)
    if not with_rank:
        return top
    order = Window.orderBy(F.desc("count"), F.asc(out))
    return top.withColumn("rank", F.row_number().over(order)).orderBy("rank")


def common_keys(
    left: DataFrame,
    right: DataFrame,
    key: str | int,
    right_key: str | int | None = None,
    null_values: Iterable[str] = (),
    method: str = "intersect",
    alias: str | None = None,
) -> DataFrame:
    """Present keys found on both sides, ascending.

    ``method='intersect'`` uses a distinct set intersection; ``method='join'`` joins the two
    deduplicated key lists. Both drop missing keys first, because ``intersect`` would match
    NULL with NULL. Deduplicating each side before the join keeps the shuffled and build
    sides as small as the distinct keys.
    """
    lname = key_column(left, key)
    rname = key_column(right, key if right_key is None else right_key)
    out = alias or lname
    a = present_keys(left, lname, null_values).select(F.col(lname).alias(out)).distinct()
    b = present_keys(right, rname, null_values).select(F.col(rname).alias(out)).distinct()
    if method == "intersect":
        both = a.intersect(b)
    elif method == "join":
        both = a.join(b, [out], "inner")
    else:
        raise ValueError(f"unknown method {method!r}; use 'intersect' or 'join'")
    return both.orderBy(out)


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list,
    k: int,
    key: str,
    buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first k rows of each group under ``order`` (a total order), with rank 1..k.

    Two stages keep every window task small: rows are first cut to k within each
    (group, hash bucket of ``key``), then at most k x ``buckets`` survivors per group are
    ranked. The result equals ranking the whole group at once, because a row in a
    group's top k is in its bucket's top k.
    """
    bucket = F.abs(F.xxhash64(F.col(key))) % buckets
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def dense_rank_per_group(df: DataFrame, group: list[str], value: str, rank_name: str = "rank") -> DataFrame:
    """Add the dense rank of ``value`` (descending) within each group: 1 + the number of
    distinct greater values. The window runs over each group's distinct values only, and
    the ranks are joined back on (group, value)."""
    values = df.select(*group, value).distinct()
    ranks = values.withColumn(
        rank_name, F.dense_rank().over(Window.partitionBy(*group).orderBy(F.desc(value))).cast("int")
    )
    return df.join(ranks, [*group, value])
