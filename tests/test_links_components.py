"""One-edit links and connected components against brute-force computations."""

from __future__ import annotations

import random

from canopy.operators.components import connected_components
from canopy.operators.editlinks import one_edit_links


def _edit1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1 :] == s for i in range(len(t)))


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    alphabet = "abé "
    nodes = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(120)})
    df = spark.createDataFrame([(n,) for n in nodes], "s string")
    links = one_edit_links(df, "s")
    comps = connected_components(df.withColumnRenamed("s", "node"), links)
    got = {r["node"]: r["component"] for r in comps.collect()}
    assert got == _components(nodes, _edit1)


def test_links_join_only_one_edit_pairs(spark):
    nodes = ["parc", "park", "parcs", "prac", "bark", "x"]
    df = spark.createDataFrame([(n,) for n in nodes], "s string")
    for r in one_edit_links(df, "s").collect():
        assert _edit1(r["src"], r["dst"])


def test_long_chain_converges(spark):
    # A path a0 - a1 - ... - a39 where each name is one edit from the next.
    nodes = ["x" * i for i in range(1, 41)]
    df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edges = spark.createDataFrame([(nodes[i], nodes[i + 1]) for i in range(39)], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df, edges).collect()}
    assert set(got.values()) == {"x"}
