"""Document fingerprints: one-permutation MinHash in packed low-order bits.

A text's word shingles are hashed once. The top bits of a hash choose one of 256 bins and each
bin keeps its least hash. An empty bin copies a filled one, found by a random walk of its own
(optimal densification), so two sets agree in a bin with the probability of their Jaccard
similarity. Only four bits of each bin are stored, one hexadecimal digit; the estimate corrects
for the one chance in sixteen that different values share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.hashing import Words, mix
from canopy.llm.shared import partitions
from canopy.llm.tokens import batches_of_text

BINS, BITS, SHINGLE = 256, 4, 5
_CHANCE = 1 / (1 << BITS)
_WALKS = (mix(np.arange(BINS * 64, dtype=np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


def _densify(bins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Give each empty bin the value of the first filled bin on its walk."""
    source = np.where(filled, np.arange(BINS), -1)
    for step in _WALKS:
        open_rows, open_bins = np.nonzero(source < 0)
        if not len(open_rows):
            break
        hit = filled[open_rows, step[open_bins]]
        source[open_rows[hit], open_bins[hit]] = step[open_bins[hit]]
    else:  # a walk that met no filled bin takes the next one in order
        for row, bin_ in zip(*np.nonzero(source < 0)):
            order = np.flatnonzero(filled[row])
            source[row, bin_] = order[np.searchsorted(order, bin_) % len(order)]
    return np.take_along_axis(bins, source, axis=1)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 4-bit values per text; all -1 for a text without words.

    Letters A-Z count as a-z. A text of fewer than five words has one shingle, all of it.
    """
    words = Words(texts, lower=True)
    grams = words.windows(SHINGLE)
    out = np.full((len(words), BINS), -1, np.int8)
    bins = np.zeros((len(words), BINS), np.uint64)
    filled = np.zeros((len(words), BINS), bool)
    lengths = np.diff(words.offsets)
    for row, (start, length) in enumerate(zip(words.offsets, lengths)):
        if length >= SHINGLE:
            hashes = np.sort(grams[start: start + length - SHINGLE + 1])[::-1]
        elif length:
            hashes = words.whole(start, start + length)
        else:
            continue
        places = (hashes >> np.uint64(56)).astype(np.int64)
        bins[row, places] = hashes  # the least hash of a bin comes last and stays
        filled[row, places] = True
    some = np.flatnonzero(lengths > 0)
    # Each bin draws its bits anew, so bins that copied one value do not err together.
    own = _densify(bins[some], filled[some]) + np.arange(BINS, dtype=np.uint64)
    out[some] = mix(own) & np.uint64((1 << BITS) - 1)
    return out


def to_text(values: np.ndarray) -> list[str]:
    """Fingerprints as strings of 256 hexadecimal digits; empty for a text without words."""
    packed = ((values[:, ::2] << 4) | values[:, 1::2]).astype(np.uint8)
    return [p.tobytes().hex() if v[0] >= 0 else "" for p, v in zip(packed, values)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of each pair of rows, 0 to 1. Two texts without words
    are alike (1), one without words is unlike any other (0)."""
    same = (a == b).mean(axis=1)
    return np.where((a[:, 0] < 0) | (b[:, 0] < 0), same, np.clip((same - _CHANCE) / (1 - _CHANCE), 0, 1))


def in_order_with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, text, is_next)`` in partitions that each hold one range of keys, sorted. The
    last row of a partition has ``is_next`` set and repeats the first of the next range (after
    the last range: of the first), so every document has its successor beside it.

    Equal keys are ordered by text, null keys come first. Bounds of ranges are keys of the
    table, one per partition.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(text).alias("text"))
    count = partitions(spark)
    found = keyed.select(
        F.min("key").alias("least"),
        F.percentile_approx("key", [i / count for i in range(count)], 100 * count).alias("bounds"),
    ).first()
    bounds = sorted({found.least, *found.bounds}) if found.least is not None else [0]
    listed = F.array(*[F.lit(b).cast("long") for b in bounds])
    own = F.size(F.filter(listed, lambda b: b <= F.col("key"))) - 1
    before = F.pmod(own - 1, F.lit(len(bounds)))
    once = F.array(F.struct(own.alias("range"), F.lit(False).alias("is_next")))
    twice = F.array_append(once, F.struct(before.alias("range"), F.lit(True).alias("is_next")))
    return (
        keyed.select("key", "text", F.inline(F.when(F.array_contains(listed, F.col("key")), twice).otherwise(once)))
        .repartitionById(len(bounds), F.col("range").cast("int"))
        .sortWithinPartitions("is_next", "key", "text")
        .select("key", "text", "is_next")
    )


def edited_with_next(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Documents follow each other by key, the first after the
    last, null keys first and equal keys by text. A null text is empty. No rows for no input.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in batches_of_text(batch):
                rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks()
                held = rows.slice(rows.num_rows - 1).to_batches()[0]
                own = rows.num_rows - 1 - sum(rows.column("is_next").to_pylist()[:-1])
                if own <= 0:
                    continue
                texts = [x or "" for x in rows.column("text").to_pylist()[: own + 1]]
                edited = [edited_with_next(a, b) for a, b in zip(texts, texts[1:])]
                prints = fingerprints(pa.array(texts, pa.large_string()))
                changed = fingerprints(pa.array(edited, pa.large_string()))
                keys = [None if k == -(1 << 63) else k for k in rows.column("key").to_pylist()[:own]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys, pa.int64()),
                    "n_chars": pa.array([len(x) for x in texts[:own]], pa.int64()),
                    "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                    "fingerprint": to_text(prints[:own]),
                    "edited_fingerprint": to_text(changed),
                    "near_edited": likeness(prints[:own], changed),
                    "near_next": likeness(prints[:own], prints[1: own + 1]),
                })

    return in_order_with_next(docs, key, text).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
