"""Approximate aggregates stay within their stated errors of the exact answers."""

from __future__ import annotations

import pytest

import math

from canopy.plans import park_counts, sketches
from canopy.sources.tables import injections
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_parks_per_year_within_5_percent(spark, scale):
    folder = data_dir(scale)
    exact = {r["campaign_year"]: r["parks"] for r in park_counts.year_summary(spark, folder).collect()}
    for r in sketches.approx_distinct_parks_per_year(spark, folder).collect():
        assert abs(r["parks_est"] - exact[r["campaign_year"]]) <= 0.05 * exact[r["campaign_year"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_trees_per_borough_within_5_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(
        duck(folder).execute("SELECT borough_code, count(DISTINCT tree_id) FROM injections GROUP BY 1").fetchall()
    )
    for r in sketches.approx_distinct_trees_per_borough(spark, folder).collect():
        assert abs(r["trees_est"] - exact[r["borough_code"]]) <= 0.05 * exact[r["borough_code"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dbh_percentiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    for r in sketches.approx_dbh_percentiles(spark, folder).collect():
        values = [
            v[0]
            for v in con.execute(
                "SELECT dbh_cm FROM injections WHERE borough_code = ? AND campaign_year = ? "
                "AND dbh_cm > 0 AND dbh_cm <= 300 ORDER BY dbh_cm",
                [r["borough_code"], r["campaign_year"]],
            ).fetchall()
        ]
        n = len(values)
        assert n == r["n"]
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)
        assert r["p10"] <= r["p50"] <= r["p90"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    folder = data_dir(scale)
    counts = {r["park"]: r["count"] for r in park_counts.yearly_park_counts(spark, folder).groupBy("park").sum("count").withColumnRenamed("sum(count)", "count").collect()}
    n = sum(counts.values())
    got = {r["park"]: r["count_est"] for r in sketches.approx_top_parks(spark, folder).collect()}
    for park, c in counts.items():
        if c >= 0.01 * n:
            assert park in got
        if c < 0.005 * n:
            assert park not in got
    for park, est in got.items():
        assert abs(est - counts[park]) <= 0.001 * n
    assert injections(spark, folder).count() > 0
