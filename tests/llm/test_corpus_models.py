"""Resampling, tokenizer alignment and toxicity against plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canopy.llm import alignment, classifier, resampling, toxicity
from canopy.llm.shared import written
from canopy.llm.tokens import tokenizer_path
from tests.llm.corpora import corpus, order, table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CLASHING = ("_row", "weight", "rank", "n_features", "better", "n_links", "n_a", "copies", "block", "_align_key")


def runs(text):
    found = WORD.findall((text or "").encode().lower())
    return len(found), [b" ".join(found[i: i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_features_are_checksums_of_word_runs():
    rng = random.Random(2)
    texts = [None, "", "A b", "Hi, ünï 漢字 " + "z" * 200 + " y", "q" * 63 + " " + "q" * 64 + " " + "q" * 65 + " " + "é" * 5000 + " a"]
    texts += [" ".join("".join(rng.choice("abcdé-Z9") for _ in range(rng.randint(1, 90))) for _ in range(rng.randint(0, 50))) for _ in range(80)]
    found, offsets = resampling.features(pa.array(texts))
    for i, text in enumerate(texts):
        got = [int(b) for run in found for b in run[offsets[i]: offsets[i + 1]] if b < resampling.BUCKETS]
        assert got == [zlib.crc32(run) % resampling.BUCKETS for run in runs(text)[1]]


def drawn(rows, target, percent, least):
    """``(doc_id, n_features, weight, score, rank)`` of every row."""
    texts = [(r[0], *runs(r[1])) for r in rows]
    s = Counter(zlib.crc32(f) % 10000 for _, _, found in texts for f in found)
    t = Counter(zlib.crc32(f) % 10000 for text in target for f in runs(text)[1])
    every, wanted = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (every + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b in range(10000)]
    out = []
    for key, words, found in texts:
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f) % 10000] for f in found)
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    able = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = rank + 1
    return sorted((tuple(r[:5]) for r in out), key=order)


@pytest.mark.parametrize("clashing", [False, True])
@pytest.mark.parametrize("percent", [0, 30, 100])
def test_resampling_draws_the_highest_scores(spark, clashing, percent):
    rows, target = corpus(), ["old stone walls and cold water", None, "", "light runs by"]
    docs = table(spark, rows, clashing)
    docs = docs.withColumns({c: F.lit("x") for c in CLASHING}) if clashing else docs
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, few=3, block=7)
    assert set(found.columns) >= set(docs.columns) - {"text", "n_words", "_row"}
    got = sorted(map(tuple, found.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=order)
    assert got == drawn(rows, target, percent, 20)


def test_resampling_of_empty_tables(spark):
    empty = table(spark, corpus()[:1]).where("false")
    assert resampling.resample(empty, empty).count() == 0
    assert resampling.resample(table(spark, corpus()), empty).where("rank is not null").count() > 0


def test_the_last_drawn_row_is_found_among_ties(spark):
    rows = written(spark.range(5000, numPartitions=6).select(
        (F.col("id") * 7919 % 12).alias("score"), F.when(F.col("id") % 9 > 0, F.col("id") * 31 % 40).alias("key"), F.col("id").alias("row"),
    ), "rows")
    ranked = sorted(map(tuple, rows.collect()), key=lambda r: (-r[0], r[1] is None, r[1], r[2]))
    for count in (1, 2, 777, 2500, 5000):
        found = resampling.last_drawn(rows, count, block=100, few=2)
        assert (found.score, found.key, found.row) == ranked[count - 1]


def aligned(rows):
    """The measures of every row, by walking over both token lists."""
    pair = alignment.tokenizer_pair(*paths())
    letters, per = alignment.byte_letters(), []
    for key, text in rows:
        (a, _), (b, _) = pair.encode([text or ""])
        a, b = a.tolist(), b.tolist()
        first = [bytes(letters[c] for c in pair.first.id_to_token(i)) for i in a]
        second = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(pair.second.id_to_piece, b)]
        if not text or not b"".join(first) == b"".join(second) == f" {text}".encode():
            per.append((key, [], [], [], []))
            continue
        places = []
        for tokens in (first, second):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            places.append(list(zip([0, *ends], ends)))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(places[0]) for j, (u, v) in enumerate(places[1]) if u < e and v > s]
        groups, at = [], 0
        for end in sorted({e for _, e in places[0]} & {e for _, e in places[1]}):
            groups.append("|".join(
                ",".join(str(i) for i, (s, e) in zip(ids, spans) if s >= at and e <= end) for ids, spans in zip((a, b), places)
            ))
            at = end
        per.append((key, a, b, groups, links))
    counts = Counter(p for r in per for p in set(r[4]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return sorted((
        (key, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for key, a, b, groups, links in per
    ), key=order)


def paths():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.mark.parametrize("clashing", [False, True])
def test_aligned_tokens_equal_a_walk_over_both_lists(spark, clashing):
    odd = ["a  b\n c\t\x00d <s> </s> <unk> <|endoftext|>", "looks like a ▁ space", "漢字 🙂 é é", " ", "\n\n  x", "y" * 3000]
    rows = [r for r in corpus() if len(r[1] or "") < 5000] + [(900 + i, t, "en", "web", len(t)) for i, t in enumerate(odd)]
    rows += [(i, "the same text again", "en", "web", 19) for i in range(1000, 1030)]
    docs = table(spark, rows, clashing)
    docs = docs.withColumns({c: F.lit("x") for c in CLASHING}) if clashing else docs
    found = alignment.align_documents(docs, *paths(), most_bytes=4000)
    measures = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, measures.collect()), key=order) == aligned([r[:2] for r in rows])


def test_texts_align_alike_word_by_word():
    """Made-up texts of all kinds of white space, marks and scripts, with a memory that fills up often."""
    rng, pair = random.Random(3), alignment.tokenizer_pair(*paths())
    aligner = alignment.WordAligner(pair, most_bytes=300)
    assert aligner.by_word
    letters = [" "] * 8 + list("ab'sZ1.,\n\t\r") + ["\u00a0", "\u3000", "\u2003", "\x1c", "\x85", "▁", "é", "漢", "🙂", "<s>", "<|endoftext|>", "the"]
    for n in range(150):
        texts = ["".join(rng.choices(letters[: 12 + n % 3 * 9], k=rng.randint(0, 50))) for _ in range(20)]
        (counts, groups, pairs), whole = aligner.align(texts), alignment.align(pair, texts)
        assert counts.tolist() == whole[0].tolist() and groups == whole[1] and pairs.tolist() == whole[2].tolist()


def test_each_word_is_tokenised_once(monkeypatch):
    aligner, encoded = alignment.WordAligner(alignment.tokenizer_pair(*paths())), []
    encode = aligner.pair.encode
    monkeypatch.setattr(aligner.pair, "encode", lambda texts: encoded.extend(texts) or encode(texts))
    words = [f"word{i}" for i in range(50)]
    for _ in range(3):
        aligner.align([" ".join(words[i:] + words[:i]) for i in range(50)])
    assert sorted(encoded) == sorted(words)


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_documents(table(spark, corpus()[:1]).where("false"), *paths()).count() == 0


def test_the_machine_adds_up_all_pairs():
    rng = np.random.default_rng(1)
    machine = toxicity.Machine(
        rng.normal(size=toxicity.PLACES), rng.normal(size=(toxicity.PLACES, toxicity.FACTORS)), 0.3,
    )
    terms, starts = toxicity.text_terms(pa.array(["one two Three, two", "", None, "x"]))
    assert np.diff(starts).tolist() == [6, 0, 0, 2]
    odds, _ = machine.sums(terms, starts)
    for i, value in enumerate(odds):
        own = terms[starts[i]: starts[i + 1]]
        pairs = sum(machine.factors[p] @ machine.factors[q] for k, p in enumerate(own) for q in own[:k])
        assert value == pytest.approx(0.3 + machine.weights[own].sum() + pairs)


def test_toxicity_learns_what_only_pairs_tell():
    """Either marker alone is harmless; both together are toxic. No linear model can tell."""
    rng = random.Random(4)
    texts, labels = [], []
    for _ in range(1600):
        marks = rng.choice([(), ("gloomp",), ("zarfolk",), ("gloomp", "zarfolk")])
        own = [f"{rng.choice('abcdefgh')}{rng.randrange(30)}" for _ in range(12)] + list(marks)
        rng.shuffle(own)
        texts.append(" ".join(own).encode())
        labels.append(float(len(marks) == 2))
    machine = toxicity.train(texts[:1200], np.array(labels[:1200], np.float32), epochs=40, factor_rate=0.1)
    right = (machine.score(texts[1200:]) >= 0.5) == np.array(labels[1200:], bool)
    assert right.mean() > 0.97


def test_toxicity_of_odd_texts_and_labels(spark):
    docs = table(spark, corpus())
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).distinct()
    machine = toxicity.fit(docs, labels, classifier.fold("doc_id", 4) != 2)
    scored = classifier.score_documents(docs, machine).select("text", "score").collect()
    assert len(scored) == len(corpus()) and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if not r.text}) == 1
    for share, rows in ((0.5, labels.where("false")), (1.0, labels.where("toxic = 1"))):
        scores = {r.score for r in classifier.score_documents(docs, toxicity.fit(docs, rows, F.lit(True))).collect()}
        assert len(scores) == 1 and abs(scores.pop() - share) < 0.01
    assert classifier.score_documents(docs.where("false"), machine).count() == 0
