"""Report lines: numbering across partitions and the bytes written."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from canopy.operators.report import number_rows, render_line, report_lines, write_report


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 997).select(F.format_string("k%04d", (F.col("id") * 7919) % 997).alias("k")).repartition(13)
    got = number_rows(df, ["k"]).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, 998))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_render_line_is_unquoted_and_null_is_empty(spark):
    df = spark.createDataFrame([("A, PARC", 3), ('say "x"', None)], "park string, count bigint")
    assert [r[0] for r in df.select(render_line(["park", "count"])).collect()] == ["A, PARC,3", 'say "x",']


def test_written_report_reads_back_in_order(spark, scratch):
    names = [f"P{i:03d}, PARC" for i in range(250)]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(reversed(names))], "park string, count bigint").repartition(7)
    out = os.path.join(scratch, "report")
    write_report(report_lines(df, ["park", "count"], ["park"]), out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    text = b"".join(open(p, "rb").read() for p in parts).decode("utf-8")
    lines = text.split("\n")
    assert lines[-1] == "" and len(lines) == 251
    assert [l.rsplit(",", 1)[0] for l in lines[:-1]] == names
    # Writing again replaces the earlier output.
    write_report(report_lines(df.limit(3), ["park", "count"], ["park"]), out)
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text.decode().count("\n") == 3
