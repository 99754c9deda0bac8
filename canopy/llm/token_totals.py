"""Token totals by source, language and tokenizer version, kept up to date from changes.

A change feed names what happened to each document: ``insert``, ``delete``, or an update as its
two images, ``update_preimage`` and ``update_postimage``. Each row adds or takes away the tokens of
the text it carries, so a batch comes down to a few signed sums and earlier documents are never
read again.

A table of totals is a folder with one small file for each committed batch. Committing a batch
again changes nothing, whether its first attempt succeeded, failed or runs at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.tokens import WordTokenizer, batches_of_text

ADDS = ("insert", "update_postimage")
TAKES = ("delete", "update_preimage")
_KEYS = ["source", "lang", "tokenizer"]
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long"
_ROWS = f"{_DELTA}, batch long, attempt string"


def signed_counts(changes: DataFrame, tokenizers: dict[str, str], text: str = "text") -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)``: what a batch of changes adds to each total.

    ``tokenizers`` maps version names to tokenizer files; every version counts every text. Tasks
    sum up their own rows first. Null sources and languages are groups of their own, a null text
    has no tokens. An unknown kind of change fails the job.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for part in batches_of_text(batch):
                sizes = {
                    name: np.diff(WordTokenizer.shared(path).encode(part.column("text"))[1])
                    for name, path in tokenizers.items()
                }
                groups = zip(*(part.column(c).to_pylist() for c in ("source", "lang", "sign")))
                for i, (source, lang, sign) in enumerate(groups):
                    for name, lengths in sizes.items():
                        total = sums.setdefault((source, lang, name), np.zeros(2, np.int64))
                        total += (sign, sign * lengths[i])
        columns = list(zip(*((*key, *map(int, total)) for key, total in sums.items()))) or [[]] * 5
        types = [pa.string()] * 3 + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_KEYS, "documents", "tokens"])

    sign = (
        F.when(F.col("change").isin(*ADDS), 1).when(F.col("change").isin(*TAKES), -1)
        .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    )
    rows = changes.select("source", "lang", sign.alias("sign"), F.col(text).alias("text"))
    return rows.mapInArrow(count, _DELTA).groupBy(*_KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )


def _committed(spark: SparkSession, table: str) -> DataFrame:
    """The rows of one attempt of each batch."""
    try:
        rows = spark.read.schema(_ROWS).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _ROWS)
    first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(first, ["batch", "attempt"], "left_semi")


def commit_changes(
    spark: SparkSession, table: str, batch: int, changes: DataFrame, tokenizers: dict[str, str], text: str = "text"
) -> bool:
    """Add a batch of changes to the totals in the folder ``table``; ``False`` if the batch is
    there already.

    The batch appears with the renaming of a single file, so readers see all of it or nothing.
    If two attempts end at once, both files stay and one of them counts.
    """
    if not _committed(spark, table).where(F.col("batch") == batch).isEmpty():
        return False
    nothing = spark.createDataFrame([(None, None, None, 0, 0)], _DELTA)  # marks a batch without changes
    named = signed_counts(changes, tokenizers, text).unionByName(nothing).withColumns(
        {"batch": F.lit(batch).cast("long"), "attempt": F.lit(uuid.uuid4().hex)}
    )
    named.coalesce(1).write.mode("append").parquet(table)
    return True


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches; groups whose
    documents are all gone are left out."""
    return (
        _committed(spark, table).groupBy(*_KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
