"""Remove passages that repeat anywhere in a corpus, by matching windows of words.

The corpus is indexed in blocks. Every window of ``window`` words has an anchor, the 12-word phrase in it with the least
hash, and a block holds all segments (neighbouring windows with one anchor) whose anchors fall to
it. Equal windows have equal anchors, so a text is compared only with the blocks that can hold
a match for it, in a single pass over the corpus.

In its block a segment is matched against all others with its anchor; what matches is a factor,
taken as long as it goes. Factors that touch across the boundaries of segments are joined to
spans. As whole windows are compared, also those across a boundary, spans are exact: a word is in
one if, and only if, a window over it occurs elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from canopy.llm.hashing import Words, mix
from canopy.llm.shared import continues, goes_on, lean, partitions, sorted_runs, written
from canopy.llm.tokens import batches_of_text

_PHRASE = 12
_LONGEST = 1 << 18  # segments with one anchor that are matched in one task


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, the first position of the least of the next ``width`` values."""
    count = len(values) - width + 1
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = best[: len(best) - step], best[step:]
        best = np.where(values[b] < values[a], b, a)
        reach += step
    return best[:count]


def segments(texts: pa.Array, names: np.ndarray, window: int) -> pa.RecordBatch:
    """``(anchor, text_id, start, windows)``: each text's windows, cut where the anchor changes.
    ``windows`` has the eight bytes of hash of each window from ``start`` on."""
    words = Words(texts)
    hashes = words.windows(window)
    inside = np.zeros(len(hashes) + 1, bool)
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        inside[start: max(start, end - window + 1)] = True
    places = np.flatnonzero(inside)
    fields = ["anchor", "text_id", "start", "windows"]
    if not len(places):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())], fields)
    phrases = words.windows(min(_PHRASE, window))
    anchors = _least(phrases, window - min(_PHRASE, window) + 1)[places]
    text = np.searchsorted(words.offsets, places, "right") - 1
    cuts = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
    ends = np.append(cuts, len(places)).astype(np.int32) * 8
    data = hashes[places].astype("<u8")
    packed = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([
        pa.array(phrases[anchors[cuts]].view(np.int64)), pa.array(names[text[cuts]]),
        pa.array(places[cuts] - words.offsets[text[cuts]]), packed,
    ], fields)


def settle(found: pa.RecordBatch) -> pa.RecordBatch:
    """Spare a block the segments that are alike within one batch: each of them repeats, whatever
    other batches hold, and one is enough to stand for them in the block.

    The others come back with ``start`` as ``-1 - start``, the number of their windows in place
    of the windows, and their text in place of the anchor, which spreads them over all blocks.
    """
    anchor, text, start = (found.column(c).to_numpy() for c in ("anchor", "text_id", "start"))
    if not len(anchor):
        return found
    packed = found.column("windows")
    bounds = np.frombuffer(packed.buffers()[1], np.int32)[: len(packed) + 1] // 8
    lengths = np.diff(bounds)
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    values = mix(np.frombuffer(packed.buffers()[2], "<u8") + mix(place.astype(np.uint64)))
    content = np.add.reduceat(values, bounds[:-1])  # equal windows have equal anchors
    _, first, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    alike = np.flatnonzero(times[which] > 1)
    if not len(alike):
        return found
    counts = pa.Array.from_buffers(
        pa.binary(), len(alike),
        [None, pa.py_buffer(np.arange(len(alike) + 1, dtype=np.int32) * 4), pa.py_buffer(lengths[alike].astype("<u4"))],
    )
    kept = found.take(pa.array(np.sort(first)))
    columns = [pa.array(mix(text[alike].view(np.uint64)).view(np.int64)), pa.array(text[alike]), pa.array(-1 - start[alike]), counts]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]) for a, b in zip(kept.columns, columns)], found.schema.names)


def settled(table: pa.Table) -> pa.RecordBatch:
    """The factors that :func:`settle` found."""
    first = -1 - table.column("start").to_numpy()
    counts = np.frombuffer(b"".join(table.column("windows").to_pylist()), "<u4").astype(np.int64)
    return _factors(table.column("text_id").to_numpy(), first, first + counts - 1)


def match_block(table: pa.Table) -> pa.RecordBatch:
    """Factors ``(text_id, first, last, key)`` of the segments of whole runs of one anchor: the
    windows from ``first`` to ``last`` occur elsewhere.

    Segments of a run too long for one task come back as single windows, to be matched by
    ``key``.
    """
    table = table.combine_chunks()
    anchor, text, start = (table.column(c).to_numpy() for c in ("anchor", "text_id", "start"))
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1])
    new[0] = not continues(table)
    run = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
    size = np.bincount(run, new)
    long = np.zeros(len(size), bool)
    long[0], long[-1] = continues(table), goes_on(table) or (continues(table) and len(size) == 1)
    use = np.flatnonzero(new & ((size[run] > 1) | long[run]))
    packed = table.column("windows").combine_chunks().take(pa.array(use)) if len(use) else None
    if packed is None:
        return _factors(*[np.zeros(0, np.int64)] * 3)
    packed = pa.concat_arrays(packed.chunks) if isinstance(packed, pa.ChunkedArray) else packed
    bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset: packed.offset + len(packed) + 1] // 8
    windows = np.frombuffer(packed.buffers()[2], "<u8")[bounds[0]: bounds[-1]]
    lengths = np.diff(bounds)
    row = np.repeat(use, lengths)
    place = start[row] + np.arange(len(row)) - np.repeat(bounds[:-1] - bounds[0], lengths)
    apart = long[run[row]]
    closed = np.flatnonzero(~apart)
    # Runs ascend, and a stable sort keeps them so among equal hashes.
    closed = closed[np.argsort(windows[closed], kind="stable")]
    equal = np.flatnonzero((windows[closed[1:]] == windows[closed[:-1]]) & (run[row[closed[1:]]] == run[row[closed[:-1]]]))
    repeats = np.zeros(len(row), bool)
    repeats[closed[equal]] = repeats[closed[equal + 1]] = True
    found = np.flatnonzero(repeats)
    ends = np.flatnonzero(np.concatenate([
        (row[found][1:] != row[found][:-1]) | (place[found][1:] != place[found][:-1] + 1), [True] * bool(len(found)),
    ]))
    firsts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[: len(ends)]
    open_ = np.flatnonzero(apart)
    keys = windows[open_].view(np.int64)
    return _factors(
        np.concatenate([text[row[found[firsts]]], text[row[open_]]]),
        np.concatenate([place[found[firsts]], place[open_]]),
        np.concatenate([place[found[ends]], place[open_]]), keys,
    )


def _factors(text, first, last, keys=()) -> pa.RecordBatch:
    known = np.concatenate([np.zeros(len(text) - len(keys), np.int64), np.asarray(keys, np.int64)])
    missing = np.arange(len(text)) < len(text) - len(keys)
    return pa.RecordBatch.from_arrays(
        [pa.array(text), pa.array(first), pa.array(last), pa.array(known, mask=missing)], ["text_id", "first", "last", "key"]
    )


def repeated_windows(texts: DataFrame, window: int = 35, longest: int = _LONGEST) -> DataFrame:
    """``(text_id, first, last)`` from ``(text_id, text)``: ranges of window starts whose words
    occur elsewhere in the corpus or the text. Rows with one ``text_id`` count once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for part in batches_of_text(batch, most_bytes=2 << 20):
                names = part.column("text_id").to_pylist()
                new = []
                for name in names:
                    new.append(name not in known)
                    known.add(name)
                part = part.filter(pa.array(new))
                yield settle(segments(part.column("text"), part.column("text_id").to_numpy(), window))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, ["anchor"], longest):
            known = pc.less(table.column("start"), 0)
            yield settled(table.filter(known))
            if continues(table) and known[0].as_py():  # the row that was matched before goes with the settled ones
                table = table.replace_schema_metadata({k: v for k, v in table.schema.metadata.items() if k != b"continues"})
            table = table.filter(pc.invert(known))
            if table.num_rows:
                yield match_block(table)

    factors = written(
        texts.select("text_id", "text").mapInArrow(lean(index), "anchor long, text_id long, start long, windows binary")
        .repartition(partitions(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor", "text_id", "start")
        .mapInArrow(lean(match), "text_id long, first long, last long, key long"),
        "factors",
    )
    single = factors.where("key is not null").distinct()
    again = single.groupBy("key").count().where("count > 1").select("key")
    return factors.where("key is null").drop("key").unionByName(single.join(again, "key", "left_semi").drop("key"))


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text", longest: int = _LONGEST) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if any ``window`` words over it, in its text, also start anywhere else: in
    another document, a copy of this one, or elsewhere in this one. All occurrences go.
    ``kept_text`` has the kept words joined by single spaces. A null text has no words. Columns
    that already have one of these names, or begin with ``_repeat``, are replaced.
    """
    added = ["kept_text", "n_words", "n_removed"]
    docs = docs.drop(*added, *[c for c in docs.columns if c.startswith("_repeat")])
    named = docs.withColumn("_repeat_id", F.xxhash64(F.col(text)))
    texts = named.select(F.col("_repeat_id").alias("text_id"), F.col(text).alias("text"))
    spans = (
        repeated_windows(texts, window, longest)
        .groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    copied = texts.groupBy("text_id").count().where("count > 1").withColumn("copied", F.lit(True))
    marks = written(spans.join(copied, "text_id", "full"), "repeated-spans")
    # At most a thousand texts can each be in more than a thousandth of the rows. Their rows are known
    # by a broadcast and spread over all tasks; the others meet their spans by the text's hash.
    common = marks.where(F.col("count") * 1000 > docs.count()).select(F.col("text_id").alias("_repeat_id"), F.lit(True).alias("_repeat_common"))
    spread = F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c in docs.columns if c != text])
    dealt = named.join(F.broadcast(common), "_repeat_id", "left").withColumn(
        "_repeat_id", F.when(F.col("_repeat_common"), spread).otherwise(F.col("_repeat_id"))
    )
    marked = dealt.join(
        marks.select(F.col("text_id").alias("_repeat_id"), F.col("spans").alias("_repeat_spans"), F.col("copied").alias("_repeat_copied")),
        "_repeat_id", "left",
    ).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_repeat_spans",
        F.coalesce("_repeat_common", "_repeat_copied").alias("_repeat_copied"),
    )
    position = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [f"c{i}" for i in range(batch.num_columns)]
            for part in batches_of_text(pa.RecordBatch.from_arrays(batch.columns, names), names[position]):
                kept, counts, removed = [], [], []
                for value, spans, copied in zip(*(part.column(i).to_pylist() for i in (position, -2, -1))):
                    words = (value or "").encode().split()
                    count = len(words)
                    if copied and count >= window:
                        words = []
                    elif spans:
                        cover = np.zeros(count + 1, np.int64)
                        np.add.at(cover, [s["first"] for s in spans], 1)
                        np.add.at(cover, [s["last"] + window for s in spans], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                    kept.append(b" ".join(words).decode())
                    counts.append(count)
                    removed.append(count - len(words))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    [*batch.schema.names[:-2], *added],
                )

    types = [StringType(), LongType(), LongType()]
    return marked.mapInArrow(lean(cut), StructType([*docs.schema.fields, *map(StructField, added, types)]))
