"""Trees per run of months from stored summaries, against exact counts."""

from __future__ import annotations

import glob
import os

import pytest

from canopy.plans import monthly_trees
from canopy.sources.tables import injections
from tests.conftest import data_dir, duck

EXACT = """
WITH t AS (
  SELECT DISTINCT borough_code, tree_id, date_trunc('month', injected_on AT TIME ZONE 'UTC')::DATE AS month
  FROM injections WHERE injected_on IS NOT NULL
), span AS (
  SELECT borough_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM t GROUP BY 1
)
SELECT s.borough_code, s.month, count(DISTINCT t.tree_id)
FROM span s LEFT JOIN t ON t.borough_code = s.borough_code AND t.month <= s.month AND t.month > s.month - INTERVAL {} MONTH
GROUP BY ALL"""


@pytest.mark.parametrize("scale,months", [("sf0.01", 24), ("sf0.1", 24), ("odd", 24), ("sf0.01", 3)])
def test_every_month_is_within_five_percent(spark, scale, months):
    got = {r[:2]: r[2] for r in map(tuple, monthly_trees.protected_trees_by_month(spark, data_dir(scale), months).collect())}
    exact = {r[:2]: r[2] for r in duck(data_dir(scale)).execute(EXACT.format(months)).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    if months == 3:  # winters without injections have no protected trees
        assert 0 in exact.values()


def test_new_records_leave_other_months_alone(spark, scratch):
    table = os.path.join(scratch, "trees")
    records = injections(spark, data_dir("sf0.01"))
    old, new = records.where("year(injected_on) < 2020"), records.where("injected_on >= '2019-08-01' or injected_on is null")
    monthly_trees.add_to_summaries(spark, table, old)
    files = set(glob.glob(f"{table}/month=*/*.parquet"))
    early = {f for f in files if f.split("month=")[1] < "2019-08"}
    for _ in range(2):  # the second time nothing is new
        summaries = monthly_trees.add_to_summaries(spark, table, new)
    assert early and early <= set(glob.glob(f"{table}/month=*/*.parquet"))
    assert summaries.count() == summaries.select("borough_code", "month").distinct().count()
    got = monthly_trees.protected_trees(summaries).collect()
    whole = monthly_trees.protected_trees_by_month(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, whole))


def test_any_run_of_months_is_answered_from_the_summaries(spark, scratch):
    records = injections(spark, data_dir("sf0.01"))
    summaries = monthly_trees.add_to_summaries(spark, os.path.join(scratch, "trees"), records)
    got = {r[0]: r[1] for r in monthly_trees.trees_between(summaries, "2016-06-15", "2018-07-01").collect()}
    exact = dict(duck(data_dir("sf0.01")).execute(
        "SELECT borough_code, count(DISTINCT tree_id) FROM injections WHERE injected_on AT TIME ZONE 'UTC' >= '2016-06-01' "
        "AND injected_on AT TIME ZONE 'UTC' < '2018-08-01' GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys() and all(abs(got[b] - n) <= 0.05 * n for b, n in exact.items())


def test_no_records_and_records_without_a_date(spark, scratch):
    records = injections(spark, data_dir("sf0.01"))
    for i, none in enumerate((records.limit(0), records.where("injected_on is null"))):
        assert monthly_trees.protected_trees(monthly_trees.add_to_summaries(spark, os.path.join(scratch, str(i)), none)).isEmpty()
