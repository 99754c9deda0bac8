"""Pack documents into training sequences of one length with bounded-space best fit.

A task keeps a fixed number of open windows. A document goes whole into the window that it
leaves fullest; when it fits in none, its head fills the fullest window, which is emitted, and
the rest goes on. What is still open at the end of a task is joined there, and the one part-full
window that each task may leave is joined with those of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.shared import sorted_runs, written
from canopy.llm.tokens import WordTokenizer, batches_of_text

_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
_MERGE = 256  # part-full windows joined in one task


class Packer:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)``; ``emit(pieces)`` gets each full window."""

    def __init__(self, emit, length: int = 4096, open_windows: int = 32):
        self.emit, self.length, self.most = emit, length, open_windows
        self.windows: list[tuple[int, list]] = []  # free space and pieces

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.length:
            self.emit([(doc_id, start, ids[: self.length], doc_tokens)])
            start, ids = start + self.length, ids[self.length:]
        while len(ids):
            fits = [(free, i) for i, (free, _) in enumerate(self.windows) if free >= len(ids)]
            if fits:
                free, i = min(fits)
            elif len(self.windows) < self.most:
                free, i = self.length, len(self.windows)
                self.windows.append((free, []))
            else:
                free, i = min((free, i) for i, (free, _) in enumerate(self.windows))
            head = ids[:free]
            pieces = self.windows[i][1]
            pieces.append((doc_id, start, head, doc_tokens))
            if len(head) == free:
                self.emit(pieces)
                self.windows.pop(i)
            else:
                self.windows[i] = (free - len(head), pieces)
            start, ids = start + len(head), ids[len(head):]

    def finish(self) -> list:
        """Join the open windows; returns the pieces of the last, part-full one."""
        left = [piece for _, pieces in self.windows for piece in pieces]
        self.windows, self.most = [], 1
        for piece in left:
            self.add(*piece)
        return self.windows[0][1] if self.windows else []


class _Rows:
    """Rows of emitted windows; sequences are numbered from ``first``."""

    def __init__(self, first: int, keep_ids: bool):
        self.next, self.keep_ids, self.rows = first, keep_ids, []

    def emit(self, pieces: list, keep_ids: bool = False, sequence: int | None = None) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            data = ids.astype("<u4").tobytes()
            kept = data if keep_ids or self.keep_ids else None
            number = self.next if sequence is None else sequence
            self.rows.append((doc_id, start, len(ids), crc32(data), total, number, at, kept))
            at += len(ids)
        self.next += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(_PIECE)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end: int | None = 2,
    length: int = 4096,
    open_windows: int = 32,
    keep_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence; with ``keep_ids`` also
    ``ids``.

    Every id of every text, each followed by the ``end`` id, lies in one piece. Sequences are
    full but for one in 256 tasks. A null text is empty, so it has the ``end`` id only; keys may
    be null or repeat. An empty input gives no rows. Packed pieces are written to the shared
    folder before the last windows are joined, so a repeated task cannot move a document.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = WordTokenizer.shared(tokenizer)
        out = _Rows(TaskContext.get().partitionId() << 32, keep_ids)
        packer = Packer(out.emit, length, open_windows)
        for batch in batches:
            for part in batches_of_text(batch):
                ids, offsets = encoder.encode(part.column("text"), end)
                for k, a, b in zip(part.column("key").to_pylist(), offsets[:-1], offsets[1:]):
                    packer.add(k, 0, ids[a:b], int(b - a))
                yield out.batch()
        out.emit(packer.finish(), keep_ids=True, sequence=-1 - TaskContext.get().partitionId())
        yield out.batch()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, ["group"]):
            rows = table.to_pylist()
            at = 0
            while at < len(rows):
                group = rows[at]["group"]
                out = _Rows((1 << 62) + (group << 32), keep_ids)
                packer = Packer(out.emit, length, 1)
                while at < len(rows) and rows[at]["group"] == group:
                    r = rows[at]
                    packer.add(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])
                    at += 1
                out.emit(packer.finish())
                yield out.batch()

    packed = written(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(pack, PIECES), "packed"
    )
    left = packed.where("sequence_id < 0").withColumn("group", F.expr(f"(-1 - sequence_id) div {_MERGE}"))
    merged = (
        left.repartition("group").sortWithinPartitions("group", F.desc("sequence_id"), "offset").mapInArrow(merge, PIECES)
    )
    result = packed.where("sequence_id >= 0").unionByName(merged)
    return result if keep_ids else result.drop("ids")
