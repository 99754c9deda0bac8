"""Parsing single CSV lines with column expressions."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.functions import csvline as C

CASES = [
    ("a,b,c", False, ["a", "b", "c"]),
    ("a,,c", False, ["a", None, "c"]),
    ("", False, [None]),
    ("a,", False, ["a", None]),
    ('"x, y",z', False, ["x, y", "z"]),
    ('"say ""hi"", ok",2', False, ['say "hi", ok', "2"]),
    ('1,"tremble,', True, None),
    ('parc",F,20.5', False, ['parc"', "F", "20.5"]),
    ('"a"",b', True, None),
    ("x\r", False, ["x"]),
    ('"",a', False, [None, "a"]),
    (" , ", False, [" ", " "]),
    (",a", False, [None, "a"]),
    (",", False, [None, None]),
    (',"x",', False, [None, "x", None]),
]


@pytest.mark.parametrize("line,unclosed,values", CASES)
def test_parse_line(spark, line, unclosed, values):
    df = spark.createDataFrame([(line,)], "line string")
    text = C.strip_cr("line")
    row = df.select(C.is_unclosed(text).alias("u"), C.fields(text).alias("f")).first()
    assert row["u"] == unclosed
    if not unclosed:
        assert row["f"] == values


def test_agrees_with_python_csv_on_well_formed_lines(spark):
    rows = [["a", "b, c", 'd "e"', "", "ÉTÉ"], ["1", "", "", "x", 'q""']]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    lines = buf.getvalue().splitlines()
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r[0] for r in df.select(C.fields("line")).collect()]
    assert got == [[v or None for v in r] for r in rows]


def test_header_form_drops_bom_and_cr(spark):
    df = spark.createDataFrame([("﻿a,b\r",)], "line string")
    assert df.select(C.header_form("line")).first()[0] == "a,b"


def test_lines_of_many_or_long_fields_parse(spark):
    df = spark.createDataFrame([("," * 50_000,), ('"' + 'a""' * 50_000 + '",b',), ('"' + "a" * 200_000,)], "line string")
    got = df.select(C.is_unclosed("line"), F.size(F.when(~C.is_unclosed("line"), C.fields("line")))).collect()
    assert [tuple(r) for r in got] == [(False, 50_001), (False, 2), (True, None)]


FIELD_TEXT = st.text(alphabet=list('ab ,"É\'x1'), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=5), min_size=1, max_size=8))
def test_parser_agrees_with_python_csv_on_random_rows(spark, rows):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    lines = buf.getvalue().split("\n")[:-1]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(C.fields("line")).collect()]
    expected = [[v if v != "" else None for v in next(csv.reader([l]))] for l in lines]
    assert got == expected


def _python_fields(text):
    """(unclosed, fields): split at commas outside a field's opening quote; a quoted field
    reads "" as one quote and keeps text after its closing quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            value, j = "", i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return True, None
                value += text[j:k]
                if k + 1 < n and text[k + 1] == '"':
                    value += '"'
                    j = k + 2
                    continue
                break
            end = text.find(",", k + 1)
            end = n if end < 0 else end
            value += text[k + 1 : end]
        else:
            end = text.find(",", i)
            end = n if end < 0 else end
            value = text[i:end]
        fields.append(value or None)
        if end >= n:
            return False, fields
        i = end + 1


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=list('a,"\n '), max_size=10), min_size=1, max_size=10))
def test_unclosed_and_fields_match_a_python_scan(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = [
        (r["u"], r["f"] if not r["u"] else None)
        for r in df.orderBy("i").select(C.is_unclosed("line").alias("u"), C.fields("line").alias("f")).collect()
    ]
    assert got == [_python_fields(l) for l in lines]
