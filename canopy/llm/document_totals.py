"""Token totals of a collection that changes: documents come, are revised, move and go.

The changes name documents by what they are from now on, not by what they were. A folder keeps the
group and token count that each document had after each batch, so a batch takes away what its
documents counted before and adds what they count now. No text is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.tokens import WordTokenizer, batches_of_text
from canopy.streaming.common import read_table_or_empty, write_batch

_GROUP = ["source", "lang", "tokenizer_version"]
_GROUP_TYPES = "source string, lang string, tokenizer_version string"
_STATE = f"doc_id long, {_GROUP_TYPES}, tokens long, exists boolean, batch long"
_TOTALS = f"{_GROUP_TYPES}, documents long, tokens long, batch long"


def counted_changes(changes: DataFrame, tokenizers: Mapping[str, str]) -> DataFrame:
    """The changes with the number of tokens in place of the text, counted with the tokenizer file
    of each row's version. Null texts and rows without a version have none; a version without a
    file fails the job."""
    names = ["change_id", "doc_id", "action", *_GROUP]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batches_of_text(batch):
                versions = np.array(part.column("tokenizer_version").to_pylist(), object)
                tokens = np.zeros(len(versions), np.int64)
                for version in {v for v in versions if v is not None}:
                    rows = np.flatnonzero(versions == version)
                    texts = part.column("text").take(pa.array(rows))
                    tokens[rows] = np.diff(WordTokenizer.shared(tokenizers[version]).encode(texts)[1])
                yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(tokens)], [*names, "tokens"])

    rows = changes.select(F.col("change_id").cast("long"), F.col("doc_id").cast("long"), "action", *_GROUP, "text")
    return rows.mapInArrow(count, f"change_id long, doc_id long, action string, {_GROUP_TYPES}, tokens long")


def apply_changes(spark: SparkSession, folder: str, batch: int, changes: DataFrame, tokenizers: Mapping[str, str]) -> None:
    """Bring a batch of ``insert``, ``revise`` and ``delete`` changes into the totals in ``folder``.

    A document's last change in the batch, by ``change_id``, decides. Inserting a document that
    exists revises it, revising one that is gone brings it back, and deleting it twice is deleting
    it once. Batches come in order; the latest can be applied again, after a failure or by mistake,
    and gives the same totals. An unknown action fails the job.
    """
    action = F.col("action")
    exists = F.when(action.isin("insert", "revise"), True).when(action == "delete", False).otherwise(
        F.raise_error(F.concat(F.lit("unknown action: "), F.coalesce(action, F.lit("null"))))
    )
    state = F.struct(*_GROUP, "tokens", exists.alias("exists"))
    now = counted_changes(changes, tokenizers).groupBy("doc_id").agg(F.max_by(state, "change_id").alias("now"))
    documents = f"{folder}/documents"
    write_batch(now.select("doc_id", "now.*", F.lit(batch).cast("long").alias("batch")), documents, ["batch"])

    known = read_table_or_empty(spark, documents, _STATE).where(F.col("batch") <= batch)
    after = known.where(F.col("batch") == batch)
    touched = after.select(F.col("doc_id").alias("_id"))
    before = (
        known.where(F.col("batch") < batch).join(touched, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .groupBy("doc_id").agg(F.max_by(F.struct(*_GROUP, "tokens", "exists"), "batch").alias("was")).select("was.*")
    )
    signed = after.select(*_GROUP, "tokens", "exists", F.lit(1).alias("sign")).unionByName(before.withColumn("sign", F.lit(-1)))
    deltas = signed.where("exists").groupBy(*_GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    write_batch(deltas.withColumn("batch", F.lit(batch).cast("long")), f"{folder}/totals", ["batch"])


def document_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, lang, tokenizer_version, documents, tokens)`` after all batches; groups whose
    documents are all gone are left out."""
    return (
        read_table_or_empty(spark, f"{folder}/totals", _TOTALS).groupBy(*_GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
    )
