"""Laws between the keyed analyses on random inputs, and plan properties of the jobs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canopy.operators import keyed
from canopy.plans import park_counts
from canopy.sources.tables import injections
from tests.conftest import data_dir

# Keys drawn from a small alphabet so that repeats, case variants, accents, blanks and
# NULLs all occur.
KEYS = st.one_of(st.none(), st.sampled_from(["", " ", "NA", "a", "A", "á", "b, c", "Z", "é"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(KEYS, max_size=40), right=st.lists(KEYS, max_size=40), parts=st.integers(1, 6))
def test_keyed_laws(spark, left, right, parts):
    a = spark.createDataFrame([(k,) for k in left], "k string").repartition(parts)
    b = spark.createDataFrame([(k,) for k in right], "k string").repartition(parts)
    present = [k for k in left if k]
    assert keyed.count_records(a).first()[0] == len(left)
    assert keyed.count_present(a, "k").first()[0] == len(present)
    distinct = [r[0] for r in keyed.distinct_keys(a, "k").collect()]
    assert distinct == sorted(set(present))
    counts = [tuple(r) for r in keyed.key_counts(a, "k").collect()]
    assert [k for k, _ in counts] == distinct
    assert sum(c for _, c in counts) == len(present)
    top = [(r[0], r[1]) for r in keyed.top_keys(a, "k", k=3).collect()]
    assert top == sorted(counts, key=lambda kc: (-kc[1], kc[0]))[:3]
    common = [r[0] for r in keyed.common_keys(a, b, "k").collect()]
    assert common == [r[0] for r in keyed.common_keys(a, b, "k", method="join").collect()]
    assert common == sorted(set(present) & {k for k in right if k})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_projection_reach_the_scan(spark):
    plan = _plan(park_counts.park_record_counts(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(campaign_year), EqualTo(campaign_year,2016)" in plan
    assert "ReadSchema: struct<campaign_year:int,park_name:string>" in plan


def test_common_parks_shuffles_once_before_the_sort(spark):
    plan = _plan(park_counts.common_parks(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def _all_table_jobs():
    import inspect

    from canopy.plans import deliveries, records, registry, sketches

    skip = {"merge_latest", "split_checked_records", "split_delivery_lines"}
    jobs = []
    for module in (park_counts, records, sketches, registry, deliveries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in skip:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]:
                jobs.append((name, fn))
    return jobs


FOLDING = {"park_name_variants", "folded_park_counts", "park_name_clusters", "folded_top_parks", "unmatched_folded_park_names", "registry_by_folded"}


def test_no_pair_joins_and_python_only_for_folding(spark):
    folder = data_dir("sf0.01")
    for name, fn in _all_table_jobs():
        plan = _plan(fn(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        if name not in FOLDING:
            assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_record_dedup_is_hash_aggregated(spark):
    from canopy.plans import records

    folder = data_dir("sf0.01")
    failing = records.split_checked_records(injections(spark, folder))[1]
    for found in (records.dedup_injections(spark, folder), failing, records.late_arrivals(spark, folder)):
        plan = _plan(found)
        assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_lag_median_holds_no_percentile_buffer(spark):
    from canopy.plans import records

    plan = _plan(records.delivery_lag_by_borough(spark, data_dir("sf0.01"))).lower()
    assert "percentile" not in plan
