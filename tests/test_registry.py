"""Spelling variants, folded counts, near-identical name clusters and nearby-park suggestions."""

from __future__ import annotations

import pytest

import datetime
import os
import re
import unicodedata
from collections import defaultdict

from canopy.functions.keys import fold_text, folded_name
from canopy.plans import registry
from tests.conftest import data_dir, duck


def _fold(s):
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return re.sub(r"\s+", " ", s.casefold()).strip()


def test_fold_text():
    assert fold_text("  Grand-Héron,\tparc  du ") == "grand-heron, parc du"
    assert fold_text("ÉRABLE") == fold_text("érable") == "erable"
    assert fold_text("Straße") == "strasse"
    assert fold_text("ﬁ") == "fi"


def test_folded_name_column_matches_python(spark):
    names = ["ÉRABLE, PARC", "erable,  parc", None, " ", "Ｆｕｌｌ"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(folded_name("n")).collect()] == [None if n is None else _fold(n) for n in names]


def _spellings(folder):
    return dict(
        duck(folder)
        .execute("SELECT park_name, count(*) FROM injections WHERE park_name <> '' GROUP BY 1")
        .fetchall()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_park_name_variants_brute_force(spark, scale):
    folder = data_dir(scale)
    groups = defaultdict(list)
    for name, n in _spellings(folder).items():
        groups[_fold(name)].append((name, n))
    expected = {(f, s, n) for f, g in groups.items() if len(g) >= 2 for s, n in g}
    got = {tuple(r) for r in registry.park_name_variants(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folded_park_counts_brute_force(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    per = defaultdict(lambda: [0, 0])
    for name, n in con.execute(
        "SELECT park_name, count(*) FROM injections WHERE campaign_year = 2016 AND park_name <> '' GROUP BY 1"
    ).fetchall():
        f = _fold(name)
        if f:
            per[f][0] += n
            per[f][1] += 1
    reg = defaultdict(list)
    for pid, name in con.execute("SELECT park_id, park_name FROM parks").fetchall():
        reg[_fold(name)].append(pid)
    expected = {(f, r, s, reg[f][0] if len(reg[f]) == 1 else None) for f, (r, s) in per.items()}
    got = {tuple(r) for r in registry.folded_park_counts(spark, folder).collect()}
    assert got == expected


def _edit1(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1 :] == s for i in range(len(t)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_park_name_clusters_brute_force(spark, scale):
    folder = data_dir(scale)
    nodes = sorted({_fold(n) for n in _spellings(folder)} - {""})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if _edit1(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in nodes}
    got = {r["folded"]: r["cluster"] for r in registry.park_name_clusters(spark, folder).collect()}
    assert got == expected


def test_infer_missing_park_names_on_constructed_rows(spark, scratch):
    # Invented records: named trees of two parks, and unnamed park-site trees near each.
    t = datetime.datetime(2016, 6, 1)
    rows = []

    def rec(i, site, park, x, y, borough="B01"):
        rows.append((i, 2016, borough, site, "1", None, park, "F", 30.0, 1.0, "P", x, y, t, t, "f.csv", i))

    for i in range(5):
        rec(i, "park", "OAK, PARC", 1000.0 + i, 1000.0)
    for i in range(5, 8):
        rec(i, "park", "ELM, PARC", 5000.0 + i, 5000.0)
    rec(20, "park", None, 1010.0, 1005.0)
    rec(21, "park", "NA", 5010.0, 4990.0)
    rec(22, "park", "", 9000.0, 9000.0)
    rec(23, "street", None, 1000.0, 1000.0)
    rec(24, "park", None, 1010.0, 1005.0, borough="B02")
    schema = (
        "tree_id bigint, campaign_year int, borough_code string, site_type string, civic_no string, "
        "street string, park_name string, species string, dbh_cm double, dose_ml double, product string, "
        "x_coord double, y_coord double, injected_on timestamp, received_at timestamp, file_name string, line_no bigint"
    )
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "injections.parquet"))
    got = {r["tree_id"]: (r["suggested_park"], r["support"]) for r in registry.infer_missing_park_names(spark, scratch).collect()}
    assert got == {20: ("OAK, PARC", 5), 21: ("ELM, PARC", 3)}


def test_infer_missing_park_names_held_out_accuracy(spark, scratch):
    """Hide the park name of one park-site record in ten and check the suggestions."""
    from pyspark.sql import functions as F

    from canopy.functions.keys import folded_name as fold_col
    from canopy.sources.tables import injections

    rows = injections(spark, data_dir("sf0.01"))
    held = (
        (F.col("site_type") == "park")
        & F.col("park_name").isNotNull()
        & (F.col("park_name") != "")
        & (F.xxhash64("file_name", "line_no") % 10 == 0)
    )
    truth = rows.where(held).select("file_name", "line_no", fold_col("park_name").alias("truth")).distinct()
    rows.withColumn("park_name", F.when(held, F.lit(None)).otherwise(F.col("park_name"))).write.parquet(
        os.path.join(scratch, "injections.parquet")
    )
    got = registry.infer_missing_park_names(spark, scratch).select(
        "file_name", "line_no", fold_col("suggested_park").alias("guess")
    )
    scored = truth.join(got, ["file_name", "line_no"], "left")
    n = scored.count()
    answered = scored.where(F.col("guess").isNotNull()).count()
    right = scored.where(F.col("guess") == F.col("truth")).count()
    assert n > 100
    assert answered / n > 0.8
    assert right / answered > 0.8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folded_top_parks_brute_force(spark, scale):
    folder = data_dir(scale)
    per = defaultdict(lambda: [0, 0])
    for name, n in duck(folder).execute(
        "SELECT park_name, count(*) FROM injections WHERE campaign_year = 2016 AND park_name <> '' GROUP BY 1"
    ).fetchall():
        f = _fold(name)
        if f:
            per[f][0] += n
            per[f][1] += 1
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    expected = [(f, r, s, i + 1) for i, (f, (r, s)) in enumerate(ranked)]
    assert [tuple(r) for r in registry.folded_top_parks(spark, folder).collect()] == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unmatched_folded_park_names_brute_force(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    registered = {_fold(n) for (n,) in con.execute("SELECT park_name FROM parks").fetchall()}
    rows = con.execute(
        "SELECT park_name, count(*), count(DISTINCT campaign_year) FROM injections WHERE park_name <> '' GROUP BY 1"
    ).fetchall()
    expected = sorted((n, _fold(n), c, y) for n, c, y in rows if _fold(n) not in registered)
    assert [tuple(r) for r in registry.unmatched_folded_park_names(spark, folder).collect()] == expected
