"""Delivered-line jobs against a line-by-line Python scan built on the csv module."""

from __future__ import annotations

import csv
from collections import defaultdict

import pytest

from canopy.plans import deliveries
from tests.conftest import data_dir, duck

BOM = "﻿"


def _form(line):
    line = line[:-1] if line.endswith("\r") else line
    return line[1:] if line.startswith(BOM) else line


def _parse(line):
    """(fields, unclosed) of one line: csv-module fields, and whether a field that opens a
    quote fails to close it on this line."""
    text = line[:-1] if line.endswith("\r") else line
    fields = [f if f != "" else None for f in next(csv.reader([text], strict=False))]
    i, n = 0, len(text)
    while i <= n:
        if i < n and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return fields, True
                if k + 1 < n and text[k + 1] == '"':
                    j = k + 2
                    continue
                break
            nxt = text.find(",", k + 1)
        else:
            nxt = text.find(",", i)
        if nxt < 0:
            break
        i = nxt + 1
    return fields, False


@pytest.fixture(scope="module")
def lines():
    folder = data_dir("sf0.01")
    rows = duck(folder).execute("SELECT file_name, line_no, line FROM delivery_lines ORDER BY 1, 2").fetchall()
    by_file = defaultdict(list)
    for f, n, l in rows:
        by_file[f].append((n, l))
    return by_file


def _data_lines(by_file):
    for f, ls in by_file.items():
        header = _form(dict(ls)[1])
        for n, l in ls:
            if _form(l) != header and _form(l) != "":
                yield f, n, l


def test_parse_and_quarantine_match_python_scan(spark, lines):
    folder = data_dir("sf0.01")
    expected, bad = {}, {}
    for f, n, l in _data_lines(lines):
        fields, unclosed = _parse(l)
        if unclosed:
            expected[(f, n)] = (None,) * 10 + (True,)
            bad[(f, n)] = "unclosed_quote"
        else:
            malformed = len(fields) != 10
            expected[(f, n)] = tuple((fields + [None] * 10)[:10]) + (malformed,)
            if malformed:
                bad[(f, n)] = "too_few_fields" if len(fields) < 10 else "too_many_fields"
    got = {(r[0], r[1]): tuple(r[2:]) for r in deliveries.parse_delivery_lines(spark, folder).collect()}
    assert got == expected
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in deliveries.quarantine_malformed_lines(spark, folder).collect()}
    assert q == bad


def test_multiline_records_match_python_scan(spark, lines):
    folder = data_dir("sf0.01")
    expected = {}
    for f, ls in lines.items():
        open_quote, start, parts = False, None, []
        for n, l in ls:
            text = l[:-1] if l.endswith("\r") else l
            if not open_quote:
                start, parts = n, []
            parts.append(text)
            open_quote = (open_quote + text.count('"')) % 2 == 1
            if not open_quote and n != start:
                row = next(csv.reader(["\n".join(parts)]))
                expected[(f, start)] = (n, row[6] if len(row) > 6 else None)
    got = {(r[0], r[1]): (r[2], r[3]) for r in deliveries.multiline_records(spark, folder).collect()}
    assert got == expected and len(got) > 0


def test_file_profile_adds_up(spark, lines):
    folder = data_dir("sf0.01")
    for r in deliveries.delivery_file_profile(spark, folder).collect():
        ls = lines.get(r["file_name"], [])
        assert r["lines"] == len(ls)
        assert r["blank"] == sum(1 for _, l in ls if _form(l) == "" and not l.startswith(BOM))
        header = _form(dict(ls)[1]) if ls else None
        assert r["headers"] == sum(1 for _, l in ls if _form(l) == header)
        assert r["has_bom"] == (bool(ls) and dict(ls)[1].startswith(BOM))
        assert r["records"] == r["lines"] - r["blank"] - r["headers"] - r["malformed"]


def test_redelivery_changes_match_python_scan(spark):
    folder = data_dir("sf0.1")
    con = duck(folder)
    by_file = defaultdict(list)
    for f, n, l in con.execute("SELECT file_name, line_no, line FROM delivery_lines ORDER BY 1, 2").fetchall():
        by_file[f].append((n, l))

    def last_records(name):
        out = {}
        for f, n, l in _data_lines({name: by_file.get(name, [])}):
            fields, unclosed = _parse(l)
            if not unclosed and len(fields) == 10:
                out[fields[0]] = tuple(fields[1:])
        return out

    expected = {}
    for new, old in con.execute("SELECT file_name, replaces FROM deliveries WHERE replaces IS NOT NULL").fetchall():
        a, b = last_records(new), last_records(old)
        for tree in set(a) | set(b):
            change = "added" if tree not in b else "removed" if tree not in a else "same" if a[tree] == b[tree] else "changed"
            expected[(new, old, tree)] = change
    got = {(r[0], r[1], r[2]): r[3] for r in deliveries.redelivery_changes(spark, folder).collect()}
    assert got == expected and len(got) > 0
