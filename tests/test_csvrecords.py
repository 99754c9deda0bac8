"""Record rebuilding across segment boundaries equals a line-by-line Python scan."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canopy.operators.csvrecords import assemble_records


def _left_open(text: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted field, character by character."""
    at_start, i = not inside, 0
    while i < len(text):
        if inside:
            if text[i] == '"':
                if text[i + 1: i + 2] == '"':
                    i += 1
                else:
                    inside = False
        elif text[i] == '"' and at_start:
            inside = True
        at_start = not inside and text[i] == ","
        i += 1
    return inside


def _python_scan(rows):
    out, by_file = [], {}
    for f, n, l in rows:
        by_file.setdefault(f, []).append((n, l))
    for f, ls in by_file.items():
        open_quote, parts, first = False, [], None
        for n, l in sorted(ls):
            text = l[:-1] if l.endswith("\r") else l
            if not open_quote:
                first, parts = n, []
            parts.append(text)
            open_quote = _left_open(text, open_quote)
            if not open_quote:
                out.append((f, first, n, len(parts), "\n".join(parts)))
        if open_quote:
            out.append((f, first, sorted(ls)[-1][0], len(parts), "\n".join(parts)))
    return sorted(out)


@pytest.mark.parametrize("segment", [1, 2, 3, 7, 1000])
def test_assemble_matches_python_scan(spark, segment):
    rng = random.Random(segment)
    pieces = ['a,b', 'x,"open', 'close",y', '"q""q",z', '', 'p\r', '"multi', 'still', 'end"', 'OAK 12" PARC,1', '"",x', '"a"b"c,d']
    rows = []
    for f in ("f1", "f2", "big"):
        for n in range(1, (60 if f == "big" else 12) + 1):
            rows.append((f, n, rng.choice(pieces)))
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in assemble_records(df, segment_lines=segment).collect())
    assert got == _python_scan(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.lists(st.lists(st.text(alphabet=list('a,"\r'), max_size=6), min_size=1, max_size=25), min_size=1, max_size=3),
    segment=st.integers(1, 9),
)
def test_assemble_matches_python_scan_on_random_files(spark, files, segment):
    rows = [(f"f{i}", n + 1, line) for i, lines in enumerate(files) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in assemble_records(df, segment_lines=segment).collect())
    assert got == _python_scan(rows)


def test_a_bare_quote_joins_no_records(spark):
    rows = [("f", 1, "tree,park"), ("f", 2, '1,OAK 12" PARC'), ("f", 3, "2,B"), ("f", 4, "3,C")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert sorted(r.n_lines for r in assemble_records(df).collect()) == [1, 1, 1, 1]
