"""Breaks of the seasonal pace against cumulative sums taken step by step."""

from __future__ import annotations

import random

from canopy.plans.pace import pace_breaks, weekly_pace

PACE = "borough_code string, campaign_year int, week int, trees long, expected double, deviation double"


def test_breaks_equal_a_running_sum_that_restarts(spark):
    dice = random.Random(4)
    series = {("B1", y): [dice.gauss((0, 0, 1.5, -2)[y % 4], 1) for _ in range(25)] for y in range(12)}
    series["B2", 0] = [9.0]  # the first week can be a break
    rows = [(b, y, w + 18, 1, 1.0, d) for (b, y), ds in series.items() for w, d in enumerate(ds)]
    expected = set()
    for (b, y), ds in series.items():
        for side, sign in (("ahead", 1), ("behind", -1)):
            total, since = 0.0, 18
            for w, d in enumerate(ds, 18):
                total = max(0.0, total + sign * d - 0.5)
                if total <= 1e-12:
                    since = w + 1
                elif total > 8 and sign * d > 0.5:
                    expected.add((b, y, w, side, round(total, 6), since))
    got = pace_breaks(spark.createDataFrame(rows, PACE)).collect()
    assert {(r.borough_code, r.campaign_year, r.week, r.side, round(r.strength, 6), r.since) for r in got} == expected
    assert len(got) == len(expected) > 10


def _treated(spark, weeks):
    """One row for each treated tree of ``{(borough, year): {day of June: trees}}``."""
    rows = [(b, y, f"{y}-06-{d:02} 12:00:00") for (b, y), days in weeks.items() for d, n in days.items() for _ in range(n)]
    return spark.createDataFrame(rows, "borough_code string, campaign_year int, at string").selectExpr(
        "borough_code", "campaign_year", "cast(at as timestamp) injected_on"
    )


def test_expected_trees_follow_the_median_season(spark):
    usual = {4: 10, 11: 20, 18: 30}
    treated = _treated(spark, {("B1", 2013): usual, ("B1", 2014): usual, ("B1", 2015): {4: 60}, ("B2", 2013): {4: 5}})
    undated = treated.limit(3).selectExpr("borough_code", "campaign_year", "cast(null as timestamp) injected_on")
    got = {(r.borough_code, r.campaign_year, r.week): (r.trees, round(r.expected, 6)) for r in weekly_pace(treated.unionByName(undated)).collect()}
    assert [got["B1", 2015, w] for w in (22, 23, 24)] == [(60, 10.0), (0, 20.0), (0, 30.0)]  # idle weeks count too
    assert got["B1", 2013, 23] == (20, 20.0) and got["B2", 2013, 22] == (5, 5.0) and len(got) == 10


def test_campaigns_without_common_weeks_and_no_records(spark):
    treated = _treated(spark, {("B1", 2013): {4: 9}, ("B1", 2014): {11: 9}, ("B1", 2015): {18: 9}})
    assert pace_breaks(weekly_pace(treated)).isEmpty()
    assert pace_breaks(weekly_pace(treated.limit(0))).isEmpty()
