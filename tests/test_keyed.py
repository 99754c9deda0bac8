"""Keyed analyses on a small two-year fixture with ties, case and accent variants, and
missing keys (NULL and the empty string)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from canopy.operators import keyed

# Park names with their row counts in year A and year B, in code-point order.
FIXTURE = [
    ("", 6, 2),
    ("9E/RIVE, ALLÉE", 2, 0),
    ("ASPEN 2", 1, 0),
    ("BIRCH, PARC", 4, 3),
    ("Birch, parc", 3, 0),
    ("BÉLIER, PARC", 2, 0),
    ("CEDAR, PARC", 5, 0),
    ("ERABLE, PARC", 0, 1),
    ("L'ORME, PARC DE", 2, 0),
    ("OAK (NORD), PARC", 2, 0),
    ("OAK, PARC", 1, 0),
    ("WILLOW", 1, 0),
    ("ZINNIA", 3, 2),
    ("cedar, parc", 0, 1),
    ("ÉRABLE, PARC", 4, 1),
]


def _year(spark, column: int, partitions: int = 3):
    rows = [(name or None if i % 2 else name,) for name, *counts in FIXTURE for i in range(counts[column])]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "park_name string").repartition(partitions)


@pytest.fixture()
def year_a(spark):
    return _year(spark, 0)


@pytest.fixture()
def year_b(spark):
    return _year(spark, 1)


def test_counts(year_a):
    assert keyed.count_records(year_a).first()["count"] == 36
    assert keyed.count_present(year_a, "park_name").first()["count"] == 30


def test_distinct_keys_in_code_point_order(year_a):
    got = [r[0] for r in keyed.distinct_keys(year_a, "park_name").collect()]
    expected = [name for name, a, _ in FIXTURE if name and a]
    assert got == expected
    assert got == sorted(got)  # Python sorts str by code point


def test_key_counts(year_a):
    got = [tuple(r) for r in keyed.key_counts(year_a, "park_name").collect()]
    assert got == [(name, a) for name, a, _ in FIXTURE if name and a]
    assert sum(c for _, c in got) == 30


def test_top_keys_breaks_ties_by_name_and_cuts_through_them(year_a):
    got = [tuple(r) for r in keyed.top_keys(year_a, "park_name", k=10).collect()]
    assert [r[0] for r in got] == [
        "CEDAR, PARC", "BIRCH, PARC", "ÉRABLE, PARC", "Birch, parc", "ZINNIA",
        "9E/RIVE, ALLÉE", "BÉLIER, PARC", "L'ORME, PARC DE", "OAK (NORD), PARC", "ASPEN 2",
    ]
    assert [r[2] for r in got] == list(range(1, 11))


def test_top_keys_returns_all_when_fewer(year_b):
    got = keyed.top_keys(year_b, "park_name", k=10).collect()
    assert len(got) == 5


@pytest.mark.parametrize("method", ["intersect", "join"])
def test_common_keys(year_a, year_b, method):
    got = [r[0] for r in keyed.common_keys(year_a, year_b, "park_name", method=method).collect()]
    assert got == ["BIRCH, PARC", "ZINNIA", "ÉRABLE, PARC"]


def test_key_by_position(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None), ("c", "x")], "c0 string, c1 string")
    assert [tuple(r) for r in keyed.key_counts(df, 1).collect()] == [("x", 2)]
    with pytest.raises(KeyError):
        keyed.key_counts(df, 5)


def test_markers_are_opt_in(spark):
    df = spark.createDataFrame([("NA",), (" ",), ("na",), ("",), (None,)], "k string")
    assert keyed.count_present(df, "k").first()[0] == 3
    assert keyed.count_present(df, "k", null_values=["NA"]).first()[0] == 2


def test_empty_input_gives_zero_and_empty_lists(spark):
    df = spark.createDataFrame([], "k string")
    assert keyed.count_records(df).first()[0] == 0
    assert keyed.distinct_keys(df, "k").count() == 0
    assert keyed.top_keys(df, "k").count() == 0


def test_top_k_plans_as_one_take_ordered(year_a):
    plan = keyed.top_keys(year_a, "park_name", with_rank=False)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_keyed_plans(year_a, year_b):
    for df in (
        keyed.key_counts(year_a, "park_name"),
        keyed.top_keys(year_a, "park_name"),
        keyed.common_keys(year_a, year_b, "park_name"),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    base = [tuple(r) for r in keyed.key_counts(_year(spark, 0, 1), "park_name").collect()]
    for n in (2, 5, 11):
        df = _year(spark, 0, n)
        assert [tuple(r) for r in keyed.key_counts(df, "park_name").collect()] == base
        assert keyed.count_present(df.withColumn("park_name", F.col("park_name")), "park_name").first()[0] == 30


def test_top_k_per_group_equals_full_ranking(spark):
    rng = random.Random(5)
    rows = [(g, f"p{i:03d}", rng.randint(1, 9)) for g in (1, 2, 3) for i in range(rng.randint(0, 150))]
    df = spark.createDataFrame(rows, "g int, park string, count long")
    got = {
        (r["g"], r["rank"]): (r["park"], r["count"])
        for r in keyed.top_k_per_group(df, ["g"], [F.desc("count"), F.asc("park")], 7, "park", buckets=5).collect()
    }
    expected = {}
    for g in (1, 2, 3):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        expected.update({(g, i + 1): (p, c) for i, (_, p, c) in enumerate(ordered)})
    assert got == expected


def test_dense_rank_per_group(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 3), (1, "d", 1), (2, "e", 2)], "g int, park string, count long")
    got = {r["park"]: r["rank"] for r in keyed.dense_rank_per_group(df, ["g"], "count").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 1}
