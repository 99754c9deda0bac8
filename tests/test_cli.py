"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from canopy.__main__ import jobs, main
from tests.conftest import data_dir


def test_jobs_take_spark_and_source():
    found = jobs()
    assert {"top_parks", "record_count", "park_name_clusters", "stream_park_counts"} <= set(found)


def test_main_writes_result(spark, scratch):
    out = os.path.join(scratch, "top")
    main(["top_parks", "--source", data_dir("sf0.01"), "--param", "k=3", "--out", out, "--format", "json"])
    assert spark.read.json(out).count() == 3


def test_main_runs_a_checkpointing_job(spark, scratch):
    out = os.path.join(scratch, "clusters")
    main(["park_name_clusters", "--source", data_dir("sf0.001"), "--checkpoint-dir", os.path.join(scratch, "ck"), "--out", out])
    assert spark.read.parquet(out).count() > 0
