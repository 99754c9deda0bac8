"""The quality classifier's held-out accuracy and the neighbour search's recall."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import classifier, neighbours
from tests.llm.corpora import corpus, table, words


def junk(rng):
    """Made-up low quality: shouting, marks after every word, or one word over and over."""
    text = words(rng, rng.randint(5, 120))
    return rng.choice([" ".join(text).upper() + "!!", "### ".join(text), " ".join([text[0]] * 60)])


def test_classifier_tells_junk_it_has_not_seen(spark):
    rng = random.Random(1)
    rows = [(i, junk(rng) if i % 3 == 0 else " ".join(words(rng, rng.randint(5, 200))), "en", "web", 0) for i in range(900)]
    docs = table(spark, rows, clashing=True)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(900)] + [(1, None), (None, 1)], "doc_id long, quality int")
    network = classifier.fit(docs, labels)
    scored = classifier.score_documents(docs, network)
    assert scored.columns == [*[c for c in docs.columns if c != "score"], "score"]
    held = scored.where(classifier.fold("doc_id") == 0).select((F.col("score") >= 0.3).cast("int").alias("p"), (F.col("doc_id") % 3 != 0).cast("int").alias("y")).collect()
    assert len(held) > 100 and np.mean([r.p == r.y for r in held]) > 0.95
    odd = classifier.score_documents(table(spark, corpus()), network).collect()
    assert len(odd) == len(corpus()) and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in odd if not r.text}) == 1


@pytest.mark.parametrize("length", [19_000, 30_000])
def test_one_long_text_leaves_room_for_the_others(spark, monkeypatch, length):
    rng = random.Random(6)
    keys = spark.range(200).where(classifier.fold("id") != 0).orderBy(F.xxhash64("id"))
    first = keys.first().id
    rows = [(i, "x" * length if i == first else " ".join(words(rng, 10)), "en", "web", 0) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    monkeypatch.setattr(classifier, "train", lambda texts, labels: (texts, labels))
    texts, drawn = classifier.fit(table(spark, rows), labels, most_bytes=20_000)
    assert len(texts) >= keys.count() - 1 and set(drawn) == {0, 1} and sum(map(len, texts)) <= 20_000


def test_classifier_without_both_labels_scores_their_share(spark):
    docs = table(spark, corpus())
    for labels, expected in (([], 0.5), ([(i, 1) for i in range(100)], 1.0)):
        network = classifier.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(r.score == pytest.approx(expected, abs=0.01) for r in classifier.score_documents(docs, network).collect())
    assert classifier.score_documents(table(spark, []), network).count() == 0


def test_chunks_cover_every_byte():
    for n in (0, 1, 15, 16, 17, 24, 25, 1000):
        text = bytes(i % 255 + 1 for i in range(n))
        parts = classifier.chunks(text)
        joined = parts[0].tobytes() + b"".join(p[classifier.STEP:].tobytes() for p in parts[1:])
        assert joined.rstrip(b"\0") == text


def test_neighbours_are_exact_in_score_and_mostly_complete(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # a vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [None] + [1.0] * 15), (5004, [float("nan")] * 16), (5005, [float("inf")] * 16), (5006, [1.0]), (None, [9.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, shard_size=1000).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(by_query) == list(range(0, 3000, 20))
    hits = 0
    for query, got in by_query.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != query][:10]
        assert len(got) == 10 and got == sorted(got, key=lambda g: (-g[1], g[0]))
        assert all(abs(scores[v] - s) < 1e-9 for v, s in got)
        hits += len({v for v, _ in got} & set(best))
    assert hits >= 0.9 * 10 * len(by_query)


def test_fewer_vectors_than_neighbours(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 0, k=20).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found)] == [(1, 2, 1.0), (2, 1, 0.5)]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(df.limit(1), F.lit(True)).count() == 0


def test_vectors_of_every_length_are_searched_among_their_own(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=(4, 4, 4, 7, 1)[i % 5]) for i in range(600)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.lit(True), k=3, shard_size=100).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, v in vectors.items():
        alike = [i for i, w in vectors.items() if i != query and len(w) == len(v)]
        hits += len(set(got[query]) & set(sorted(alike, key=lambda i: (-(vectors[i] @ v), i))[:3]))
        assert len(got[query]) == 3 and set(got[query]) <= set(alike)
    assert hits >= 0.95 * 3 * len(vectors)


def test_a_repeated_id_asks_once_with_its_least_vector(spark):
    df = spark.createDataFrame([(0, [5.0, 0.0]), (0, [0.0, 2.0]), (0, [0.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    for order in (df, df.orderBy(F.desc("embedding"))):
        found = neighbours.nearest_neighbours(order, F.col("vec_id") == 0).collect()
        assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 2.0), (2, 1, 0.0)]
