"""Exact ranked values per group against sorting in Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from canopy.operators.quantiles import lower_median, value_at_rank


def test_lower_median_matches_sorting(spark):
    rng = random.Random(11)
    rows = [(g, rng.randint(-5000, 50000)) for g in "abcd" for _ in range(rng.randint(1, 400))]
    rows += [("e", 7)] + [("f", None), ("f", 3)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: (r["n"], r["median"]) for r in lower_median(df, ["g"], "v", 1000).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: (len(vs), sorted(vs)[math.ceil(len(vs) / 2) - 1]) for g, vs in groups.items()}


def test_value_at_rank_any_rank_and_width(spark):
    rows = [(1, float(v)) for v in [5, 1, 4, 1, 5, 9, 2, 6, 5, 3]]
    df = spark.createDataFrame(rows, "g int, v double")
    ordered = sorted(v for _, v in rows)
    for k in range(1, 11):
        for width in (0.5, 3.0, 100.0):
            r = value_at_rank(df, ["g"], "v", F.lit(k), width).first()
            assert r["value"] == ordered[k - 1]
