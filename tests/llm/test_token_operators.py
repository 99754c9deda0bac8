"""Token files, packing and token totals as exact round trips; mixing against an iterative share-out."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canopy.llm import mixing, packing, token_totals, tokenfiles
from canopy.llm.tokens import WordTokenizer, tokenizer_path
from tests.llm.corpora import corpus, order, table


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_are_encoded_as_in_their_texts(encode):
    odd = ["Don't <|endoftext|>x STOP's", "é́ Ünï²,code ΑΣ. ΑΣ x \x1cz\x85q", "'sup ''s 're're", "a_b, ab_, ﬁ. İstanbul! 12th½.", None, ""]
    texts = odd + [r[1] for r in corpus()]
    encoder = WordTokenizer(tokenizer_path(), most_words=50)
    for _ in range(2):  # the second time, known words were forgotten
        ids, offsets = encoder.encode(pa.array(texts), end=7)
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [encode(t) + [7] for t in texts]


def test_token_files_give_back_every_document(spark, scratch, encode):
    rows = corpus()
    manifest = tokenfiles.write_token_files(table(spark, rows, clashing=True), f"file://{scratch}/out", tokenizer_path(), end=1)
    found = sorted(tokenfiles.read_token_files(manifest).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    at = 0
    for got, row in zip(found, ordered, strict=True):
        ids = encode(row[1]) + [1]
        assert (got.key, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (row[0], at, ids)
        at += len(ids)
    path = manifest.orderBy("file").first().path
    everything = {k: v.tolist() for k, v in tokenfiles.read_documents(path)}
    some = list(everything)[1:4]
    assert {k: v.tolist() for k, v in tokenfiles.read_documents(path, some)} == {k: everything[k] for k in some}


def test_a_damaged_frame_is_noticed(scratch):
    path = f"{scratch}/one.zst"
    with open(path, "wb") as file:
        writer = tokenfiles.TokenFileWriter(file)
        writer.add(5, np.arange(1000))
        writer.add(6, np.arange(3))
        writer.finish()
    with open(path, "r+b") as file:
        file.seek(40)
        file.write(b"\xff\xff\xff")
    assert [k for k, _ in tokenfiles.read_documents(path, [6])] == [6]
    with pytest.raises(Exception):
        list(tokenfiles.read_documents(path, [5]))
    with open(path, "wb") as file:
        file.write(b"not such a file at all")
    with pytest.raises(ValueError):
        list(tokenfiles.read_documents(path))


def test_packing_keeps_every_id_and_leaves_no_gaps(spark, encode):
    rows = [r for r in corpus() if r[0] is not None and r[0] != 9]
    rows = list({r[0]: r for r in rows}.values())
    pieces = packing.pack_documents(table(spark, rows, clashing=True), tokenizer_path(), length=256, open_windows=4, keep_ids=True).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(texts.setdefault(p.doc_id, [])) and p.length == len(ids) and p.ids_crc32 == crc32(p.ids)
        texts[p.doc_id] += ids
    assert texts == {r[0]: encode(r[1]) + [2] for r in rows}
    assert all(p.doc_tokens == len(texts[p.doc_id]) for p in pieces)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256 and sum(n < 256 for n in sequences.values()) == 1


def share_out(sizes, weights=(5, 2, 1), most=3.0):
    """Share by weight, take what is above the limits and share it again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, capped, rest = {}, set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        total = sum(weight[s] for s in free)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / total for s in names}
        above = [s for s in free if target[s] > most * sizes[s] + 1e-9]
        if not above:
            return target
        capped |= set(above)
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 90, None: 4000, "Z": 0}, {"a": 7}, {"a": 0, "b": 0}, {"b": 1, "a": 10**9}])
def test_targets_equal_an_iterative_share_out(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(share_out(sizes))


def test_mixing_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "word " * (i % 37), "en", ["a", "b", "c", None][i * i % 4], 0) for i in range(2000)]
    docs = table(spark, rows, clashing=True)
    mixed = mixing.mix_sources(docs, mixing.word_count("text"))
    taken = mixed.groupBy("source").agg(
        F.sum(F.col("mix_size") * F.col("mix_copies")).alias("taken"), F.first("mix_target").alias("target"), F.max("mix_copies").alias("most")
    ).collect()
    assert all(abs(r.taken - r.target) < 0.02 * r.target and r.most <= 3 for r in taken)
    again = mixing.mix_sources(docs.repartition(5), mixing.word_count("text"))
    assert mixed.select("doc_id", "mix_copies").exceptAll(again.select("doc_id", "mix_copies")).isEmpty()
    assert mixing.repeat_documents(mixed).count() == mixed.agg(F.sum("mix_copies")).first()[0]
    odd = mixing.mix_sources(table(spark, corpus()), mixing.word_count("text"))
    assert odd.count() == len(corpus()) and odd.where("text is null").first().mix_size == 0


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark, scratch, encode):
    rows = corpus()
    versions = {"v1": tokenizer_path()}
    old, new = rows[5], rows[6]
    insert = table(spark, rows, clashing=True).withColumn("change", F.lit("insert"))
    second = (
        table(spark, [old]).withColumn("change", F.lit("update_preimage"))
        .unionByName(table(spark, [(*new[:2], *old[2:])]).withColumn("change", F.lit("update_postimage")))
        .unionByName(table(spark, [rows[0]]).withColumn("change", F.lit("delete")))
    )
    path = f"{scratch}/totals"
    assert token_totals.token_totals(spark, path).count() == 0
    done = [token_totals.commit_changes(spark, path, n, c, versions) for n, c in ((1, insert), (2, second), (1, insert), (3, insert.limit(0)), (3, insert))]
    assert done == [True, True, False, True, False]
    expected = {}
    for r in [*rows[1:5], (*new[:2], *old[2:]), *rows[6:]]:
        total = expected.setdefault((r[3], r[2], "v1"), [0, 0])
        total[0] += 1
        total[1] += len(encode(r[1]))
    assert {tuple(r)[:3]: list(tuple(r)[3:]) for r in token_totals.token_totals(spark, path).collect()} == expected
    with pytest.raises(Exception, match="unknown change"):
        token_totals.signed_counts(insert.withColumn("change", F.lit("upsert")), versions).collect()


def test_two_attempts_of_one_batch_count_once(spark, scratch):
    docs = table(spark, corpus()).withColumn("change", F.lit("insert"))
    path, other = f"{scratch}/totals", f"{scratch}/other"
    token_totals.commit_changes(spark, path, 1, docs, {"v1": tokenizer_path()})
    token_totals.commit_changes(spark, other, 1, docs, {"v1": tokenizer_path()})
    once = sorted(map(tuple, token_totals.token_totals(spark, path).collect()), key=order)
    spark.read.parquet(other).coalesce(1).write.mode("append").parquet(path)
    assert sorted(map(tuple, token_totals.token_totals(spark, path).collect()), key=order) == once


def test_empty_tables_give_empty_results(spark, scratch):
    docs = table(spark, [])
    manifest = tokenfiles.write_token_files(docs, f"file://{scratch}/out", tokenizer_path())
    assert manifest.count() == tokenfiles.read_token_files(manifest).count() == 0
    assert packing.pack_documents(docs, tokenizer_path()).count() == 0
    assert mixing.mix_sources(docs, mixing.word_count("text")).count() == 0
