"""Alarms for overdue senders: exact at the edges, raised once, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from canopy.sources.tables import deliveries
from canopy.streaming import overdue
from canopy.streaming.common import read_table_or_empty, table_stream
from tests.conftest import data_dir, duck
from tests.test_sql_statements import _rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_alarms_equal_the_sql_statement(spark, scratch, scale):
    got = overdue.stream_overdue_senders(spark, data_dir(scale), scratch).collect()
    assert _rows(got) == _rows(duck(data_dir(scale)).execute(overdue.STREAM_OVERDUE_SENDERS_SQL).fetchall())
    assert got


def _arrive(spark, folder, rows, turn):
    """Add a file to the stream's source; its modification time follows ``turn``."""
    path = os.path.join(folder, "deliveries.parquet")
    frame = spark.createDataFrame(rows, "sender string, campaign_year int, received_at timestamp")
    before = set(os.listdir(path)) if os.path.isdir(path) else set()
    frame.coalesce(1).write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - before:
        os.utime(os.path.join(path, name), (1_600_000_000 + turn,) * 2)


def _at(day, hour=0, month=6, micros=0):
    return dt.datetime(2016, month, day, hour, 0, 0, micros, dt.timezone.utc)


def _log(spark, folder, name):
    table = read_table_or_empty(spark, os.path.join(folder, name), "sender string, batch long")
    return sorted((r.sender, r.batch) for r in table.collect())


def test_each_alarm_is_raised_once_and_its_end_noted(spark, scratch):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")

    def run():
        stream = table_stream(spark, source, "deliveries", max_files_per_trigger=1)
        return {(r.sender, r.last_received_at, r.resumed_at) for r in overdue.run_overdue_senders(spark, stream, state).collect()}

    def local(moment):
        return moment.astimezone().replace(tzinfo=None)  # as rows hold it

    _arrive(spark, source, [("late", 2016, _at(1)), ("late", 2016, _at(1)), ("punctual", 2016, _at(1))], 0)
    assert run() == set()
    # Just in time is no alarm, and a deadline at the stream's latest arrival has not passed yet.
    _arrive(spark, source, [("punctual", 2016, _at(15))], 1)
    assert run() == set()
    _arrive(spark, source, [("punctual", 2016, _at(15, micros=1))], 2)
    assert run() == {("late", local(_at(1)), None)}
    assert len(_log(spark, state, "raised")) == 1 and not _log(spark, state, "resumed")
    _arrive(spark, source, [("late", 2016, _at(20)), ("punctual", 2016, _at(20))], 3)
    assert run() == run() == {("late", local(_at(1)), local(_at(20)))}
    assert len(_log(spark, state, "raised")) == len(_log(spark, state, "resumed")) == 1
    # The season ends on 1 October: deadlines from then on raise nothing.
    _arrive(spark, source, [("late", 2016, _at(17, month=9)), ("punctual", 2016, _at(16, 23, month=9)), ("late", 2016, _at(1, month=12))], 4)
    assert {(s, last) for s, last, _ in run()} == {
        ("late", local(_at(1))), ("late", local(_at(20))), ("punctual", local(_at(20))), ("punctual", local(_at(16, 23, month=9)))
    }


def test_a_failed_batch_and_small_batches_change_nothing(spark, scratch, monkeypatch):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    deliveries(spark, data_dir("sf0.1")).repartitionByRange(4, "received_at").write.parquet(f"{source}/deliveries.parquet")
    write = overdue.write_changes

    def fails_once(changes, path, batch_id):
        write(changes, path, batch_id)
        if batch_id == 1 and path.endswith("raised"):
            raise OSError("lost after writing")

    monkeypatch.setattr(overdue, "write_changes", fails_once)
    with pytest.raises(Exception, match="lost after writing"):
        overdue.run_overdue_senders(spark, table_stream(spark, source, "deliveries", 1), state)
    monkeypatch.setattr(overdue, "write_changes", write)
    got = overdue.run_overdue_senders(spark, table_stream(spark, source, "deliveries", 1), state).collect()
    whole = overdue.stream_overdue_senders(spark, data_dir("sf0.1"), os.path.join(scratch, "whole")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, whole))
    raised = spark.read.parquet(os.path.join(state, "raised"))
    assert raised.count() == raised.select(*overdue.ALARM).distinct().count() >= len(got)


def test_waiting_less_than_a_day_is_refused(spark):
    with pytest.raises(ValueError, match="1 or more"):
        overdue.overdue_alarms(spark.createDataFrame([], overdue.DAYS_SCHEMA), 0)
