"""Draw the documents of a corpus that look most like a target collection.

Texts are compared by hashed features: all runs of one to three words. A feature that is more
common in the target than in the corpus gains, a rarer one loses, and the gains of a document's
features add up to its weight, the logarithm of how much likelier the target is to write it. With
Gumbel noise added, the documents that score highest are a draw without replacement in proportion
to their weights.

The highest scores are found without sorting the corpus. Each round takes the median of every
block of rows still in question and, from these, the median weighted by the blocks' sizes. At least
a quarter of the rows lie on either side of it, and the side that can't hold the last drawn row is
out. Only what is drawn gets sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from canopy.llm.hashing import word_places
from canopy.llm.shared import written
from canopy.llm.tokens import batches_of_text
from canopy.operators.report import number_rows

BUCKETS = 10_000
LONGEST = 3  # words in the longest feature
_NEAR = 64  # lengths with a table of their own


def _look(tables: np.ndarray, sums: np.ndarray, *rows: np.ndarray) -> np.ndarray:
    out = tables[(*rows, 0, sums & 255)]
    for k in (1, 2, 3):
        out = out ^ tables[(*rows, k, (sums >> np.uint32(8 * k)) & 255)]
    return out


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What 0 to 63 further bytes, and 64, 128, 256... of them, make of each byte of a checksum;
    and the checksum of each byte with 0 to 63 bytes behind it."""
    single = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
    step = single ^ single[0]  # a checksum is linear but for a constant
    places = np.arange(256, dtype=np.uint32)
    near = np.empty((_NEAR, 4, 256), np.uint32)
    near[0] = places << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(1, _NEAR):
        near[n] = (near[n - 1] >> 8) ^ step[near[n - 1] & 255]
    far = [(near[-1] >> 8) ^ step[near[-1] & 255]]
    for _ in range(30):
        far.append(_look(far[-1], far[-1]))
    return near, np.array(far), _look(near, np.broadcast_to(single, (_NEAR, 256)), np.arange(_NEAR)[:, None])


_AFTER, _FAR, _BYTE = _tables()


def _moved(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums as they enter that of a longer text, with ``lengths`` bytes behind them."""
    out = _look(_AFTER, sums, lengths & (_NEAR - 1))
    high, k = lengths // _NEAR, 0
    while high.any():
        rows = np.flatnonzero(high & 1)
        out[rows] = _look(_FAR[k], out[rows])
        high, k = high >> 1, k + 1
    return out


def _word_sums(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, from a table for each byte and its distance to the word's end."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    behind = np.repeat(first + lengths - 1, lengths) - np.arange(int(lengths.sum()))
    letters = raw[np.arange(len(behind)) + np.repeat(starts - first, lengths)]
    sums = np.bitwise_xor.reduceat(_BYTE[np.minimum(behind, _NEAR - 1), letters], first)
    for i in np.flatnonzero(lengths > _NEAR):
        sums[i] = zlib.crc32(raw[starts[i]: ends[i]])
    return sums


def features(texts: pa.Array, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all runs of 1, 2... ``longest`` words, one array each, by the word they begin
    with, and where each text's words begin, the total last.

    Words are runs of ASCII letters and digits and of other than ASCII characters, A-Z in lower
    case. A bucket is the CRC-32 of the words joined by single spaces, modulo ``buckets``. Runs
    that would leave their text have bucket ``buckets``.
    """
    raw, starts, ends, offsets = word_places(texts, lower=True, plain=True)
    if not len(starts):
        return [np.zeros(0, np.int64)] * longest, offsets
    lengths, word = ends - starts, _word_sums(raw, starts, ends)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(starts))  # words to the text's end
    space, one = np.uint32(zlib.crc32(b" ")), np.ones(len(starts), np.int64)
    found, sums = [(word % buckets).astype(np.int64)], word
    for size in range(2, longest + 1):
        sums = _moved(sums[:-1], one[: len(sums) - 1]) ^ space
        sums = _moved(sums, lengths[size - 1:]) ^ word[size - 1:]
        run = np.full(len(starts), buckets)
        run[: len(sums)] = sums % buckets
        run[left < size] = buckets
        found.append(run)
    return found, offsets


def feature_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one sum a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for part in batches_of_text(batch):
                for run in features(part.column("text"), buckets, longest)[0]:
                    total += np.bincount(run, minlength=buckets + 1)
        seen = np.flatnonzero(total[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    sums = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from both collections' counts, smoothed by one."""
    size, wanted, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (size + buckets) / ((s + 1.0) * (wanted + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def weigh_documents(docs: DataFrame, gain: np.ndarray, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """``docs`` without its text, with ``n_words``, ``n_features`` and ``weight``, the sum of the
    gains of all features of the whole text."""
    kept = docs.drop("n_words", "n_features", "weight")
    position, buckets = kept.columns.index(text), len(gain)
    padded = np.append(gain, 0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            renamed = pa.RecordBatch.from_arrays(batch.columns, [f"c{i}" for i in range(batch.num_columns)])
            for part in batches_of_text(renamed, f"c{position}"):
                runs, offsets = features(part.column(position), buckets, longest)
                sums = np.zeros((2, len(runs[0]) + 1), np.int64)
                np.cumsum(sum(run < buckets for run in runs), out=sums[0, 1:])
                np.cumsum(sum(padded[run] for run in runs), out=sums[1, 1:])
                n_features, weight = np.diff(sums[:, offsets])
                columns = [c for i, c in enumerate(part.columns) if i != position]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(offsets)), pa.array(n_features), pa.array(weight)],
                    [*[n for i, n in enumerate(batch.schema.names) if i != position], "n_words", "n_features", "weight"],
                )

    added = [StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]
    return kept.mapInArrow(weigh, StructType([f for f in kept.schema.fields if f.name != text] + added))


def noise(key: Column, seed: int = 42) -> Column:
    """Gumbel noise in thousandths, drawn by a hash of the seed and the key."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _place(score, key, row) -> Column:
    """Sorts the highest score first, then the least key, null last, then the least row."""
    return F.struct((-score).alias("s"), key.isNull().alias("n"), key.alias("k"), row.alias("r"))


def last_drawn(rows: DataFrame, count: int, block: int = 1 << 16, few: int = 4096) -> Row:
    """The ``count``-th row of ``(score, key, row)``, the highest score first; ties go to the
    least key, then the least row.

    ``block`` rows at most share a median, and ``few`` rows at most are sorted to end the search.
    """
    kind = rows.schema["key"].dataType
    schema = f"better boolean, n long, score long, key {kind.simpleString()}, row long"
    order = _place(F.col("score"), F.col("key"), F.col("row"))

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}

        def middle(better: bool) -> pa.RecordBatch:
            table = pa.Table.from_batches(held[better])
            held[better] = []
            table = table.sort_by([("score", "descending"), ("key", "ascending"), ("row", "ascending")])
            one = table.slice((table.num_rows - 1) // 2, 1).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays(
                [pa.array([better]), pa.array([table.num_rows]), *(one.column(c) for c in ("score", "key", "row"))],
                ["better", "n", "score", "key", "row"],
            )

        for batch in batches:
            for better in (True, False):
                some = batch.filter(pc.equal(batch.column("better"), better))
                if some.num_rows:
                    held[better].append(some)
                if sum(b.num_rows for b in held[better]) >= block:
                    yield middle(better)
        for better in (True, False):
            if held[better]:
                yield middle(better)

    rest, wanted, pivot, stored = rows, count, None, None
    while True:
        better = F.lit(True)
        if pivot is not None:
            at = _place(F.lit(pivot.score).cast("long"), F.lit(pivot.key).cast(kind), F.lit(pivot.row).cast("long"))
            better = order < at
            rest = rest.where(order != at)
        found = rest.select(better.alias("better"), "score", "key", "row").mapInArrow(medians, schema).collect()
        ahead = sum(m.n for m in found if m.better)
        if pivot is not None and wanted == ahead + 1:
            return pivot
        side = wanted <= ahead
        if pivot is not None:
            rest = rest.where(better if side else ~better)
            wanted -= 0 if side else ahead + 1
        left = sorted(
            (m for m in found if m.better == side), key=lambda m: (-m.score, m.key is None, m.key, m.row)
        )
        size = sum(m.n for m in left)
        if size <= few:
            return rest.orderBy(order).limit(wanted).collect()[-1]
        if stored is None or 4 * size <= stored:  # later rounds read only what is left
            if stored is not None:
                rest = written(rest, "resampling-rest")
            stored = size
        before = 0
        for pivot in left:
            before += pivot.n
            if 2 * before >= size:
                break


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    key: str = "doc_id", text: str = "text", buckets: int = BUCKETS, longest: int = LONGEST,
    block: int = 1 << 16, few: int = 4096,
) -> DataFrame:
    """``docs`` without its text, with ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, those
    with the highest scores; ``rank`` numbers them from 1 and is null for all others. Join by
    ``key`` to get their texts. A null or empty text has no features and weight 0, and is never
    drawn unless ``least_words`` is 0. Rows that repeat are rows of their own; a null key comes last among
    equal scores. Without a target every text is measured against an empty one. Columns that
    already have one of these names, ``n_words`` or ``_row`` are replaced.
    """
    docs = docs.drop("n_words", "n_features", "weight", "score", "rank", "_row")
    gain = gains(feature_counts(docs, text, buckets, longest), feature_counts(target, text, buckets, longest))
    weighed = weigh_documents(docs, gain, text, longest)
    scored = written(
        weighed.withColumn("score", F.col("weight") + noise(F.col(key), seed)).withColumn("_row", F.monotonically_increasing_id()),
        "scored-documents",
    )
    able = F.col("n_words") >= least_words
    count = scored.where(able).count() * percent // 100
    shown = [c for c in scored.columns if c not in ("n_words", "_row")]
    if not count:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    rows = scored.where(able).select("score", F.col(key).alias("key"), F.col("_row").alias("row"))
    last = last_drawn(rows, count, block, few)
    order = _place(F.col("score"), F.col(key), F.col("_row"))
    kind = scored.schema[key].dataType
    drawn = able & (order <= _place(F.lit(last.score).cast("long"), F.lit(last.key).cast(kind), F.lit(last.row).cast("long")))
    ranked = number_rows(scored.where(drawn), [F.desc("score"), F.asc_nulls_last(key), F.asc("_row")], "rank")
    return ranked.select(*shown, "rank").unionByName(scored.where(~drawn).select(*shown, F.lit(None).cast("long").alias("rank")))
