"""Near duplicates, repeated passages, fingerprints and licence scans against plain Python."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from canopy.llm import fingerprints, jaccard, licences, spans
from canopy.llm.hashing import Words
from tests.llm.corpora import corpus, order, table


def shingles(text, size=5):
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i: i + size]) for i in range(max(1, len(found) - size + 1))) if found else frozenset()


def groups(rows, percent=75):
    """``(doc_id, n_shingles, component_id, n_links)`` by comparing all pairs."""
    sets = [shingles(r[1]) for r in rows]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    out = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        keys = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((row[0], len(sets[i]), min(keys) if keys else None, len(near[i])))
    return sorted(out, key=order)


def test_word_hashes_follow_the_words():
    texts = pa.array([r[1] for r in corpus()] + ["x" * 3_000_000 + " y"])
    words = Words(texts, lower=True)
    expected = [(t or "").encode().lower().split() for t in texts.to_pylist()]
    assert np.diff(words.offsets).tolist() == [len(w) for w in expected]
    names = {}
    for word, value in zip((w for ws in expected for w in ws), words.hashes.tolist()):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    assert [len(s) for s in words.shingle_sets()] == [len(shingles(t)) for t in texts.to_pylist()]


@pytest.mark.parametrize("clashing", [False, True])
def test_near_duplicates_equal_all_pairs(spark, clashing):
    rows = corpus()
    found = jaccard.similar_documents(table(spark, rows, clashing)).collect()
    assert sorted(map(tuple, found), key=order) == groups(rows)


def test_near_duplicates_of_a_large_group_in_several_blocks(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(90):
        text = base.copy()
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        rows.append((i, " ".join(text), "en", "web", 0))
    monkeypatch.setattr(jaccard, "_BLOCK", 20)
    found = jaccard.similar_documents(table(spark, rows)).collect()
    assert sorted(map(tuple, found), key=order) == groups(rows)


def test_links_need_exactly_the_stated_similarity():
    sets = [np.arange(a, b, dtype=np.uint64) for a, b in ((0, 7), (1, 8), (0, 8), (100, 103))]
    linked = jaccard.link_sets(sets, 75)  # 6 of 8, 7 of 8, 7 of 8
    assert linked[:3, :3].sum() == 6 and not linked[3].any()
    assert not jaccard.link_sets(sets, 76)[0, 1]


def test_many_small_clusters_of_a_large_family_are_compared_quickly():
    rng = np.random.default_rng(5)
    everywhere = rng.integers(1 << 63, size=4, dtype=np.uint64)
    sets = []
    for _ in range(1000):  # two near copies each, which share little with all others
        own = rng.integers(1 << 63, size=400, dtype=np.uint64)
        sets += [np.unique(np.concatenate([everywhere, own[:380]])), np.unique(np.concatenate([everywhere, own[20:]]))]
    began = time.process_time()
    linked = jaccard.link_sets(sets, 75)
    assert time.process_time() - began < 15
    assert [np.flatnonzero(row).tolist() for row in linked] == [[i ^ 1] for i in range(2000)]


def cut(rows, window):
    texts = [(r[1] or "").encode().split() for r in rows]
    count = Counter(tuple(t[i: i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for row, text in zip(rows, texts):
        gone = {j for i in range(len(text) - window + 1) if count[tuple(text[i: i + window])] > 1 for j in range(i, i + window)}
        out.append((row[0], b" ".join(w for i, w in enumerate(text) if i not in gone).decode(), len(text), len(gone)))
    return sorted(out, key=order)


@pytest.mark.parametrize("window,longest,clashing", [(35, 1 << 18, True), (35, 4, False), (5, 16, False)])
def test_repeated_passages_equal_all_windows(spark, window, longest, clashing):
    rows = corpus()
    found = spans.remove_repeats(table(spark, rows, clashing), window, longest=longest)
    assert sorted(map(tuple, found.select("doc_id", "kept_text", "n_words", "n_removed").collect()), key=order) == cut(rows, window)


def test_repeats_are_found_next_to_a_long_run_of_settled_segments(spark):
    rng = random.Random(12)
    texts = [2 * " ".join(f"w{rng.getrandbits(60)} " for _ in range(150)) for _ in range(40)]
    for _ in range(300):
        shared = " ".join(f"w{rng.getrandbits(60)}" for _ in range(36))
        texts += [f"{rng.getrandbits(60)} {shared} {rng.getrandbits(60)}" for _ in range(2)]
    rows = [(i, t, "en", "web", 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "5")
    try:
        found = spans.remove_repeats(table(spark, rows), 35, longest=4).select("doc_id", "kept_text", "n_words", "n_removed").collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, found), key=order) == cut(rows, 35)


def test_passages_around_a_common_footer_are_not_taken_for_repeats():
    rng = random.Random(11)
    footer = " ".join(f"footer{i}" for i in range(30))
    texts = [" ".join(f"w{rng.getrandbits(60)}" for _ in range(20)) for _ in range(40_000)]
    texts = pa.array([f"{a} {footer} {b}" for a, b in zip(texts[::2], texts[1::2])])
    found = pa.Table.from_batches([spans.segments(texts, np.arange(len(texts)), 35)]).sort_by("anchor")
    assert spans.match_block(found).num_rows == 0


def test_fingerprints_estimate_similarity_and_keep_the_order(spark):
    rows = corpus()
    found = fingerprints.compare_with_edits(table(spark, rows, clashing=True)).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    expected = {}
    for row, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = row[1] or "", after[1] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        likes = [len(a & b) / len(a | b) if a | b else 1 for a, b in ((shingles(text), shingles(edited)), (shingles(text), shingles(following)))]
        expected[row[0], len(text), hashlib.sha256(edited.encode()).hexdigest()] = likes
    assert len(found) == len(rows)
    for r in found:
        near_edited, near_next = expected[r.doc_id, r.n_chars, r.edited_sha256]
        assert abs(r.near_edited - near_edited) < 0.2 and abs(r.near_next - near_next) < 0.2
    prints = {}
    for r in found:
        prints.setdefault((r.doc_id, r.n_chars), set()).add(r.fingerprint)
    assert all(len(p) == 1 for k, p in prints.items() if k[0] not in (9, None))


def test_licence_notices_are_found_over_lines_and_with_changes(spark):
    texts = [
        "Intro.\nThis work is licensed under the GNU\n General Public License, version 3.\nEnd", "All rights reserved",
        "all RIGHTS -- reserved! Licensed under CC BY-NC 4.0", "License to kill", None, "", "Licensed under the Apache License, Version 2",
    ]
    docs = table(spark, [(i, t, "en", "web", 0) for i, t in enumerate(texts)], clashing=True)
    found = {r.doc_id: [(n.licence, n.first_word) for n in r.notices] for r in licences.scan_licences(docs).collect()}
    assert found == {0: [("GPL-3.0", 1)], 1: [("reserved", 0)], 2: [("reserved", 0), ("CC-BY-NC-4.0", 3)], 3: [], 4: [], 5: [], 6: [("Apache-2.0", 0)]}


def test_common_licence_texts_are_named(spark):
    gnu = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either"
    texts = {
        "BSD text": "Redistribution and use in source and binary forms, with or without\n modification, are permitted provided that the following conditions are met:",
        "BSD-3-Clause text": "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Unlicense text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "GPL header": gnu.format("This program", "General Public"),
        "LGPL header": gnu.format("This library", "Lesser General Public"),
        "LGPL program header": gnu.format("This program", "Lesser General Public"),
        "AGPL header": gnu.format("This program", "Affero General Public"),
        "CC-BY-SA-4.0 text": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "GPL-2.0-or-later tag": "// SPDX-License-Identifier: GPL-2.0-or-later",
    }
    docs = table(spark, [(i, f"Some file. {t} More of it.", "en", "web", 0) for i, t in enumerate(texts.values())])
    found = {r.doc_id: [n.licence for n in r.notices] for r in licences.scan_licences(docs).collect()}
    assert found == {i: [name] for i, name in enumerate(texts)}


def test_every_template_is_found_as_itself():
    found = licences.Scanner(licences.TEMPLATES, 0.8).find(pa.array(list(licences.TEMPLATES.values())))
    assert [[n[:2] for n in f] for f in found] == [[(name, 1.0)] for name in licences.TEMPLATES]


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    for result in (
        jaccard.similar_documents(docs), spans.remove_repeats(docs), fingerprints.compare_with_edits(docs), licences.scan_licences(docs),
    ):
        assert result.count() == 0
