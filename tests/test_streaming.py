"""Streaming jobs: results equal the batch answers, across micro-batches and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from canopy.functions.keys import names_park
from canopy.sources.tables import injections
from canopy.streaming import parks, weekly
from canopy.streaming.common import table_stream
from tests.conftest import data_dir


def _split_source(spark, scratch, parts=6):
    """Copy the records into several files, in received_at order, under <src>/injections.parquet."""
    src = os.path.join(scratch, "src")
    injections(spark, data_dir("sf0.01")).repartitionByRange(parts, "received_at").write.parquet(
        os.path.join(src, "injections.parquet")
    )
    return src


def _exact_counts(spark):
    df = injections(spark, data_dir("sf0.01")).where(names_park())
    return {r[0]: r[1] for r in df.groupBy("park_name").count().collect()}


def _restart_in_two_runs(spark, scratch, run):
    """Run a job over the first half of the files, then again after the rest arrive."""
    full = _split_source(spark, scratch)
    files = sorted(glob.glob(os.path.join(full, "injections.parquet", "part-*.parquet")))
    live = os.path.join(scratch, "live", "injections.parquet")
    os.makedirs(live)
    state = os.path.join(scratch, "state")
    for f in files[:3]:
        shutil.copy(f, live)
    run(table_stream(spark, os.path.dirname(live), "injections", max_files_per_trigger=1), state)
    for f in files[3:]:
        shutil.copy(f, live)
    stream = table_stream(spark, os.path.dirname(live), "injections", max_files_per_trigger=1)
    return run(stream, state)


def test_park_counts_survive_restart(spark, scratch):
    out = _restart_in_two_runs(spark, scratch, lambda s, st: parks.run_park_counts(spark, s, st))
    assert {r["park"]: r["count"] for r in out.collect()} == _exact_counts(spark)


@pytest.mark.parametrize("module,job", [(parks, "run_park_counts"), (parks, "run_first_seen_parks"), (weekly, "run_weekly_counts")])
def test_a_batch_that_fails_while_writing_is_replayed_without_loss(spark, scratch, monkeypatch, module, job):
    src = _split_source(spark, scratch, parts=3)
    write, state = module.write_changes, os.path.join(scratch, "state")

    def fails_once(changes, path, batch_id):
        write(changes.limit(5) if batch_id == 1 else changes, path, batch_id)
        if batch_id == 1:
            raise OSError("lost while writing")

    stream = table_stream(spark, src, "injections", max_files_per_trigger=1)
    monkeypatch.setattr(module, "write_changes", fails_once)
    with pytest.raises(Exception, match="lost while writing"):
        getattr(module, job)(spark, stream, state)
    monkeypatch.setattr(module, "write_changes", write)
    resumed = getattr(module, job)(spark, table_stream(spark, src, "injections", max_files_per_trigger=1), state)
    whole = getattr(module, job)(spark, table_stream(spark, src, "injections"), os.path.join(scratch, "whole"))
    assert whole.count() > 5 and resumed.exceptAll(whole).isEmpty() and whole.exceptAll(resumed).isEmpty()


def test_park_counts_rerun_counts_nothing_twice(spark, scratch):
    src = _split_source(spark, scratch)
    first = parks.stream_park_counts(spark, src, os.path.join(scratch, "st"))
    again = parks.stream_park_counts(spark, src, os.path.join(scratch, "st"))
    assert {tuple(r) for r in first.collect()} == {tuple(r) for r in again.collect()}
    assert {r["park"]: r["count"] for r in again.collect()} == _exact_counts(spark)


def test_first_seen_parks(spark, scratch):
    out = _restart_in_two_runs(spark, scratch, lambda s, st: parks.run_first_seen_parks(spark, s, st))
    got = {r["park"]: (r["first_received_at"], r["first_year"]) for r in out.collect()}
    assert len(got) == out.count()  # each name announced once
    df = injections(spark, data_dir("sf0.01")).where(names_park())
    best = df.groupBy("park_name").agg(F.min(F.struct("received_at", "campaign_year")).alias("m")).collect()
    assert got == {r[0]: (r["m"]["received_at"], r["m"]["campaign_year"]) for r in best}


def test_weekly_counts_match_batch(spark, scratch):
    out = _restart_in_two_runs(spark, scratch, lambda s, st: weekly.run_weekly_counts(spark, s, st))
    got = {(r["borough_code"], r["week_start"]): (r["records"], r["late"]) for r in out.collect()}
    df = injections(spark, data_dir("sf0.01")).where(F.col("injected_on").isNotNull())
    week = F.date_trunc("week", "injected_on")
    closes = week + F.expr("INTERVAL 37 DAYS")
    exact = (
        df.groupBy("borough_code", week.alias("w"))
        .agg(F.count_if(F.col("received_at") < closes).alias("r"), F.count_if(F.col("received_at") >= closes).alias("l"))
        .where("r > 0")
        .collect()
    )
    assert got == {(r["borough_code"], r["w"]): (r["r"], r["l"]) for r in exact}


def test_closed_weeks_are_announced_once(spark, scratch):
    state = os.path.join(scratch, "state")
    src = _split_source(spark, scratch)
    stream = table_stream(spark, src, "injections", max_files_per_trigger=1)
    weekly.run_weekly_counts(spark, stream, state)
    closed = spark.read.parquet(os.path.join(state, "closed"))
    keys = [(r["borough_code"], r["week_start"]) for r in closed.collect()]
    assert keys and len(keys) == len(set(keys))
    latest = injections(spark, data_dir("sf0.01")).agg(F.max("received_at")).first()[0]
    assert all(r["closed_at"] <= latest for r in closed.collect())


def test_first_seen_exact_when_files_arrive_in_reverse_order(spark, scratch):
    full = _split_source(spark, scratch)
    files = sorted(glob.glob(os.path.join(full, "injections.parquet", "part-*.parquet")))
    live = os.path.join(scratch, "rev", "injections.parquet")
    os.makedirs(live)
    # Latest records first: each file's modification time runs against its content's order.
    for i, f in enumerate(reversed(files)):
        dest = shutil.copy(f, live)
        os.utime(dest, (1_600_000_000 + i, 1_600_000_000 + i))
    stream = table_stream(spark, os.path.dirname(live), "injections", max_files_per_trigger=1)
    out = parks.run_first_seen_parks(spark, stream, os.path.join(scratch, "state"))
    got = {r["park"]: (r["first_received_at"], r["first_year"]) for r in out.collect()}
    assert len(got) == out.count()
    announced = spark.read.parquet(os.path.join(scratch, "state", "announced"))
    assert sorted(r.park for r in announced.collect()) == sorted(got)  # corrections announce nothing
    assert announced.select("park", "first_received_at").exceptAll(out.select("park", "first_received_at")).count() > 0
    df = injections(spark, data_dir("sf0.01")).where(names_park())
    best = df.groupBy("park_name").agg(F.min(F.struct("received_at", "campaign_year")).alias("m")).collect()
    assert got == {r[0]: (r["m"]["received_at"], r["m"]["campaign_year"]) for r in best}
