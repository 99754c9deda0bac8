"""Reading delivered CSV files: modes, quoting, encodings, byte-order marks, pinned types."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.operators import keyed
from canopy.plans.deliveries import data_lines, parse_lines
from canopy.sources import delivered

SCHEMA = "id string, k string, z string"
# A dirty file: quoted comma, NULL and empty keys, a one-space key, a marker, a blank
# line, a repeated header, a short row and a long row. The key in row 4 is one space.
DIRTY = 'id,k,z\n1,"A, B",x\n2,,x\n3,"",x\n4, ,x\n5,NA,x\n\nid,k,z\n6,short\n7,long,x,y\n'


def _files(spark, folder, contents: dict[str, tuple[bytes, str]]):
    rows = []
    for name, (data, enc) in contents.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
        rows.append((os.path.join(folder, name), enc, name))
    return spark.createDataFrame(rows, "path string, encoding string, file_name string")


def _read(spark, files, mode="PERMISSIVE"):
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(SCHEMA)
    return delivered.read_delivered_csv(spark, files, mode=mode, schema=schema)


@pytest.fixture()
def dirty(spark, scratch):
    return _files(spark, scratch, {"dirty.csv": (DIRTY.encode(), "UTF-8")})


def test_permissive_keeps_repeated_header_and_pads(spark, dirty):
    df = _read(spark, dirty)
    assert keyed.count_records(df).first()[0] == 8
    assert keyed.count_present(df, "k").first()[0] == 6
    assert keyed.count_present(df, "k", null_values=["NA"]).first()[0] == 5
    short = df.where(F.col("id") == "6").first()
    assert short["k"] == "short" and short["z"] is None
    assert df.where(F.col("id") == "3").first()["k"] is None


def test_drop_malformed_checks_all_fields_whatever_is_selected(spark, dirty):
    df = _read(spark, dirty, "DROPMALFORMED")
    assert df.count() == 6
    assert df.select("k").count() == 6
    assert keyed.count_present(df, "k").first()[0] == 4


def test_fail_fast_raises_even_for_a_count(spark, dirty):
    with pytest.raises(Exception):
        _read(spark, dirty, "FAILFAST").count()


def test_line_scan_then_parse(spark, scratch, dirty):
    lines = delivered.read_delivered_lines(spark, dirty)
    parsed = parse_lines(data_lines(lines))
    assert parsed.count() == 7
    values = parsed.select(F.col("campaign_year").alias("k"))
    assert keyed.count_present(values, "k").first()[0] == 5


def test_escaped_quotes_multiline_and_latin1(spark, scratch):
    files = _files(
        spark,
        scratch,
        {
            "q.csv": ('id,k,z\n1,"say ""hi"", ok",x\n2,"two\nlines",y\n'.encode(), "UTF-8"),
            "l.csv": ("id,k,z\n3,ÎLE É,z\n".encode("iso-8859-1"), "ISO-8859-1"),
            "b.csv": ("﻿id,k,z\n4,bom,z\n".encode(), "UTF-8"),
        },
    )
    got = {r["id"]: r["k"] for r in _read(spark, files).collect()}
    assert got == {"1": 'say "hi", ok', "2": "two\nlines", "3": "ÎLE É", "4": "bom"}
    names = {r["file_name"] for r in _read(spark, files).collect()}
    assert names == {"q.csv", "l.csv", "b.csv"}


def test_header_only_file(spark, scratch):
    files = _files(spark, scratch, {"h.csv": (b"id,k,z\n", "UTF-8")})
    df = _read(spark, files)
    assert keyed.count_records(df).first()[0] == 0
    assert keyed.distinct_keys(df, "k").count() == 0


def test_pinned_types_keep_leading_zeros(spark, scratch):
    files = _files(spark, scratch, {"t.csv": (b"id,k,z\n007,007,1.5\n12,x,-2\n", "UTF-8")})
    df = _read(spark, files)
    types = delivered.pinned_types(df, ["id", "k", "z"], pinned=["k"])
    assert types == {"id": "bigint", "k": "string", "z": "double"}
    out = delivered.apply_types(df, types)
    assert [(r["id"], r["k"], r["z"]) for r in out.orderBy("id").collect()] == [(7, "007", 1.5), (12, "x", -2.0)]


def test_line_numbers_across_blocks(spark, scratch):
    # Small split size: one file is read as several blocks by several tasks.
    lines = ["h,k"] + [f"{i},{'É' if i % 3 else ''}\r" if i % 5 else "" for i in range(1, 3000)]
    data = ("\n".join(lines) + "\n").encode("iso-8859-1")
    files = _files(spark, scratch, {"big.csv": (data, "ISO-8859-1")})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = delivered.read_delivered_lines(spark, files)
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines, start=1))


def test_files_with_other_column_orders_fail(spark, scratch):
    files = _files(
        spark,
        scratch,
        {"a.csv": (b"id,k,z\n1,a,x\n", "UTF-8"), "b.csv": (b"k,id,z\nb,2,y\n", "UTF-8")},
    )
    with pytest.raises(Exception):
        _read(spark, files).collect()


def test_same_file_name_in_two_folders_is_numbered_apart(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    os.makedirs(a)
    os.makedirs(b)
    fa = _files(spark, a, {"x.csv": (b"h\n1\n2\n", "UTF-8")})
    fb = _files(spark, b, {"x.csv": (b"h\n3\n", "UTF-8")})
    got = sorted(tuple(r) for r in delivered.read_delivered_lines(spark, fa.unionByName(fb)).collect())
    assert got == [("x.csv", 1, "h"), ("x.csv", 1, "h"), ("x.csv", 2, "1"), ("x.csv", 2, "3"), ("x.csv", 3, "2")]


def test_line_record_reader_checks_the_header(spark, scratch):
    from canopy.plans.deliveries import HEADER_FIELDS

    good = ",".join(HEADER_FIELDS) + "\n" + ",".join(str(i) for i in range(10)) + "\n"
    bad = ",".join(reversed(HEADER_FIELDS)) + "\n" + ",".join(str(i) for i in range(10)) + "\n"
    ok = _files(spark, scratch, {"g.csv": (("﻿" + good).encode(), "UTF-8")})
    assert delivered.read_delivered_records(spark, ok).count() == 1
    wrong = _files(spark, scratch, {"w.csv": (bad.encode(), "UTF-8")})
    with pytest.raises(Exception):
        delivered.read_delivered_records(spark, wrong).count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.lists(st.text(alphabet=list('ab ,"\nÉ'), max_size=5), min_size=8, max_size=12), min_size=1, max_size=12
    ),
    crlf=st.booleans(),
)
def test_line_reader_equals_csv_source_on_random_files(spark, rows, crlf):
    import csv
    import io
    import tempfile

    from canopy.plans.deliveries import HEADER_FIELDS

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(HEADER_FIELDS)
    writer.writerows(rows)
    files = _files(spark, folder, {"r.csv": (buf.getvalue().encode("utf-8"), "UTF-8")})
    for mode in ("PERMISSIVE", "DROPMALFORMED"):
        by_csv = sorted(map(tuple, delivered.read_delivered_csv(spark, files, mode=mode).collect()), key=repr)
        by_lines = sorted(map(tuple, delivered.read_delivered_records(spark, files, mode=mode).collect()), key=repr)
        assert by_csv == by_lines
