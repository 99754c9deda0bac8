"""Each job equals its SQL statement run on DuckDB over the same tables, rows and order."""

from __future__ import annotations

import datetime

import pytest

from canopy.plans import deliveries, park_counts, protection, records, registry
from tests.conftest import data_dir, duck

CASES = [
    (park_counts.record_count, park_counts.RECORD_COUNT_SQL),
    (park_counts.park_record_count, park_counts.PARK_RECORD_COUNT_SQL),
    (park_counts.distinct_parks, park_counts.DISTINCT_PARKS_SQL),
    (park_counts.park_record_counts, park_counts.PARK_RECORD_COUNTS_SQL),
    (park_counts.top_parks, park_counts.TOP_PARKS_SQL),
    (park_counts.common_parks, park_counts.COMMON_PARKS_SQL),
    (park_counts.yearly_park_counts, park_counts.YEARLY_PARK_COUNTS_SQL),
    (park_counts.top_parks_per_year, park_counts.TOP_PARKS_PER_YEAR_SQL),
    (park_counts.park_share, park_counts.PARK_SHARE_SQL),
    (park_counts.year_summary, park_counts.YEAR_SUMMARY_SQL),
    (park_counts.park_counts_with_markers, park_counts.PARK_COUNTS_WITH_MARKERS_SQL),
    (park_counts.park_counts_report_lines, park_counts.PARK_COUNTS_REPORT_LINES_SQL),
    (park_counts.borough_park_counts, park_counts.BOROUGH_PARK_COUNTS_SQL),
    (park_counts.common_parks_all_years, park_counts.COMMON_PARKS_ALL_YEARS_SQL),
    (park_counts.park_first_last_year, park_counts.PARK_FIRST_LAST_YEAR_SQL),
    (park_counts.park_rank_by_year, park_counts.PARK_RANK_BY_YEAR_SQL),
    (park_counts.year_over_year_park_change, park_counts.YEAR_OVER_YEAR_PARK_CHANGE_SQL),
    (park_counts.parks_new_and_dropped, park_counts.PARKS_NEW_AND_DROPPED_SQL),
    (park_counts.file_record_counts, park_counts.FILE_RECORD_COUNTS_SQL),
    (park_counts.borough_summary, park_counts.BOROUGH_SUMMARY_SQL),
    (records.dedup_injections, records.DEDUP_INJECTIONS_SQL),
    (records.latest_record_per_tree_year, records.LATEST_RECORD_PER_TREE_YEAR_SQL),
    (records.validate_injection_records, records.VALIDATE_INJECTION_RECORDS_SQL),
    (records.tree_treatment_history, records.TREE_TREATMENT_HISTORY_SQL),
    (records.retreatment_intervals, records.RETREATMENT_INTERVALS_SQL),
    (records.tree_dose_history, records.TREE_DOSE_HISTORY_SQL),
    (records.late_arrivals, records.LATE_ARRIVALS_SQL),
    (records.delivery_lag_by_borough, records.DELIVERY_LAG_BY_BOROUGH_SQL),
    (records.weekly_injection_counts, records.WEEKLY_INJECTION_COUNTS_SQL),
    (records.campaign_progress_cumulative, records.CAMPAIGN_PROGRESS_CUMULATIVE_SQL),
    (records.dbh_stats_by_park, records.DBH_STATS_BY_PARK_SQL),
    (records.dose_per_cm_by_product, records.DOSE_PER_CM_BY_PRODUCT_SQL),
    (records.species_mix_by_borough, records.SPECIES_MIX_BY_BOROUGH_SQL),
    (records.trees_due_for_treatment, records.TREES_DUE_FOR_TREATMENT_SQL),
    (records.restated_park_counts, records.RESTATED_PARK_COUNTS_SQL),
    (registry.park_treatment_coverage, registry.PARK_TREATMENT_COVERAGE_SQL),
    (registry.unregistered_park_names, registry.UNREGISTERED_PARK_NAMES_SQL),
    (registry.registered_parks_without_treatment, registry.REGISTERED_PARKS_WITHOUT_TREATMENT_SQL),
    (registry.park_treatment_density, registry.PARK_TREATMENT_DENSITY_SQL),
    (registry.park_registry_enrich, registry.PARK_REGISTRY_ENRICH_SQL),
    (protection.retreatment_survival, protection.RETREATMENT_SURVIVAL_SQL),
    (deliveries.current_delivery_files, deliveries.CURRENT_DELIVERY_FILES_SQL),
    (deliveries.strip_repeated_headers, deliveries.STRIP_REPEATED_HEADERS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    got = _rows(job(spark, folder).collect())
    expected = _rows(duck(folder).execute(sql).fetchall())
    tail = sql.strip().splitlines()[-1].rsplit(")", 1)[-1]
    if "ORDER BY" in tail.upper():
        assert got == expected
    else:
        assert sorted(map(repr, got)) == sorted(map(repr, expected))


@pytest.mark.parametrize(
    "job,sql",
    [
        (records.weekly_injection_counts, records.WEEKLY_INJECTION_COUNTS_SQL),
        (records.campaign_progress_cumulative, records.CAMPAIGN_PROGRESS_CUMULATIVE_SQL),
        (records.validate_injection_records, records.VALIDATE_INJECTION_RECORDS_SQL),
        (registry.registered_parks_without_treatment, registry.REGISTERED_PARKS_WITHOUT_TREATMENT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_dates_are_utc_whatever_the_session_zone(spark, job, sql):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        got = sorted(map(repr, _rows(job(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == sorted(map(repr, _rows(duck(folder).execute(sql).fetchall())))
