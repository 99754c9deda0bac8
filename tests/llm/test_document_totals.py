"""Token totals of a changing collection against a replay of its changes one by one."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from canopy.llm import jobs
from canopy.llm.document_totals import apply_changes, document_totals
from canopy.llm.tokens import WordTokenizer, tokenizer_path
from canopy.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = (
    "change_id long, batch_no int, doc_id long, action string, source string, lang string, tokenizer_version string, text string"
)
FILES = {v: tokenizer_path(name) for v, name in jobs.TOKENIZER_VERSIONS.items()}


def replayed(rows):
    """The totals by plain Python: each change in turn, whole texts by the library."""
    library = {v: Tokenizer.from_file(path) for v, path in FILES.items()}
    documents = {}
    for r in sorted(rows, key=lambda r: r.change_id):
        documents.pop(r.doc_id, None)
        if r.action != "delete":
            size = len(library[r.tokenizer_version].encode(r.text or "", add_special_tokens=False).ids) if r.tokenizer_version else 0
            documents[r.doc_id] = (r.source, r.lang, r.tokenizer_version), size
    totals = {}
    for group, size in documents.values():
        count, tokens = totals.get(group, (0, 0))
        totals[group] = count + 1, tokens + size
    return totals


def as_dict(totals):
    rows = totals.collect()
    found = {(r.source, r.lang, r.tokenizer_version): (r.documents, r.tokens) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_equal_a_replay(spark, scale):
    changes = read_table(spark, data_dir(scale), "document_changes").collect()
    assert as_dict(jobs.changed_document_totals(spark, data_dir(scale))) == replayed(changes) != {}


def test_repeated_batches_and_odd_changes(spark, scratch):
    # Made up for the test: documents that come twice, go twice, come back, move, and lack values.
    rows = [
        (1, 1, 1, "insert", "a", "en", "t1", "one two"), (2, 1, 2, "insert", "a", "en", "t2", "one two three"),
        (3, 1, 2, "insert", "a", "en", "t2", "again and again"), (4, 1, None, "insert", None, None, "t1", None),
        (5, 1, 3, "insert", "b", None, None, "no version"), (6, 1, 4, "insert", "b", "en", "t1", ""), (7, 1, 4, "delete", None, None, None, None),
        (8, 2, 1, "revise", "c", "fr", "t2", "moved elsewhere"), (9, 2, 2, "delete", None, None, None, None),
        (10, 2, 2, "delete", None, None, None, None), (11, 2, None, "revise", None, "en", "t1", "word"), (12, 2, 9, "delete", None, None, None, None),
        (13, 3, 2, "revise", "a", "en", "t1", "back again"), (14, 3, 1, "delete", None, None, None, None),
    ]
    changes = spark.createDataFrame(rows, SCHEMA)
    folder = os.path.join(scratch, "totals")
    assert document_totals(spark, folder).isEmpty()
    for batch in (1, 1, 2, 2, 3, 3):
        apply_changes(spark, folder, batch, changes.where(f"batch_no = {batch}"), FILES)
        assert as_dict(document_totals(spark, folder)) == replayed(changes.where(f"batch_no <= {batch}").collect())
    apply_changes(spark, folder, 4, changes.limit(0), FILES)
    assert as_dict(document_totals(spark, folder)) == replayed(changes.collect())
    with pytest.raises(Exception, match="unknown action: rename"):
        apply_changes(spark, folder, 5, spark.createDataFrame([(20, 5, 1, "rename", "a", "en", "t1", "x")], SCHEMA), FILES)


def test_any_tokenizer_file_gives_the_ids_of_the_library():
    texts = ["Hello World, it's  2027!", "", None, "Où est l'été?\n\n<|x|> 漢字 🙂", " leading and trailing ", "don't"]
    for name, by_word in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        words, library = WordTokenizer(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        assert words.by_word == by_word
        ids, offsets = words.encode(pa.array(texts), end=1)
        expected = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
