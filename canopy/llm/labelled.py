"""Folds of documents, and bounded samples of labelled documents to train a model on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int = 5) -> Column:
    """A document's fold: crc32 of its key as text, modulo ``folds``. Null is fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int = 4000, most_bytes: int = 24 << 20,
    key: str = "doc_id", text: str = "text",
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of a bounded sample of the documents that ``labels`` names.

    At most ``most`` documents, an even draw by a hash of the key, half of each label where
    there are enough; whole texts, as many of the draw as fit into ``most_bytes`` together. A
    text that does not fit is passed over, and one that would take more than a 64th of the room
    waits until the others are in. Labels that are null do not count, and a key with several
    labels takes the least.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("label"))
    drawn = known.where("label = 0").orderBy(F.xxhash64(key), key).limit(most // 2).unionByName(
        known.where("label = 1").orderBy(F.xxhash64(key), key).limit(most // 2)
    )
    sample = (
        docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
        .join(F.broadcast(drawn), key)
        .select("text", "label", F.xxhash64(key).alias("draw"), F.octet_length("text").alias("size"))
    )
    rows, total = [], 0
    waits = F.when(F.col("size") > most_bytes // 64, F.col("size")).otherwise(0)
    for row in sample.where(F.col("size") <= most_bytes).orderBy(waits, "draw", "text").toLocalIterator():
        if total + row.size <= most_bytes:
            total += row.size
            rows.append(row)
        elif row.size > most_bytes // 64:
            break  # those that follow are as long or longer
    return [r.text.encode() for r in rows], np.array([r.label for r in rows], np.float32)
