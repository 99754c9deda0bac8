"""Token ids in seekable binary files.

A file holds one zstandard frame per document, in ascending key order. Each frame is the
document's ids as little-endian unsigned 32-bit integers. Two skippable frames end the file:
the documents' keys, and a seek table in zstandard's seekable format with every frame's
compressed size, size and checksum. Any zstandard tool decompresses the whole file to one run
of ids; :func:`read_documents` fetches only the frames asked for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.shared import partitions, written
from canopy.llm.tokens import WordTokenizer, batches_of_text

_SEEK_TABLE = 0x184D2A5E  # skippable frame of the seek table
_KEYS = 0x184D2A50  # skippable frame of the documents' keys
_FOOTER = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


def _checksum(data: bytes) -> int:
    """Least 4 bytes of XXH64, as the seekable format asks for."""
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file to an open stream, document by document."""

    def __init__(self, stream, level: int = 1):
        import zstandard

        self.stream, self.frames, self.keys = stream, [], []
        self.compress = zstandard.ZstdCompressor(level=level).compress

    def add(self, key: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        frame = self.compress(data)
        self.stream.write(frame)
        self.frames.append((len(frame), len(data), _checksum(data)))
        self.keys.append(key)

    def finish(self) -> None:
        known = np.array([k is not None for k in self.keys], np.uint8)
        keys = self.compress(np.array([k or 0 for k in self.keys], "<i8").tobytes() + known.tobytes())
        self.stream.write(struct.pack("<II", _KEYS, len(keys)) + keys)
        table = np.array(self.frames, "<u4").reshape(-1, 3).tobytes()
        footer = struct.pack("<IBI", len(self.frames), _HAS_CHECKSUMS, _FOOTER)
        self.stream.write(struct.pack("<II", _SEEK_TABLE, len(table) + 9) + table + footer)


def read_documents(path: str, keys: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(key, ids)`` of the documents with these ``keys`` (default: all), in file order.

    Reads the end of the file, then only the frames asked for. Raises ``ValueError`` where
    the file is not one of these or a frame fails its checksum.
    """
    import zstandard

    system, name = fs.FileSystem.from_uri(path)
    expand = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(name) as file:
        size = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9)) if size >= 17 else (0, 0, 0)
        if magic != _FOOTER or not flags & _HAS_CHECKSUMS:
            raise ValueError(f"no seek table with checksums at the end of {path}")
        table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        starts = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        at = int(starts[-1])
        magic, length = struct.unpack("<II", file.read_at(8, at))
        if magic != _KEYS:
            raise ValueError(f"no keys in {path}")
        listed = expand(file.read_at(length, at + 8))
        own = np.frombuffer(listed[: 8 * count], "<i8")
        known = np.frombuffer(listed[8 * count:], np.uint8).astype(bool)
        wanted = np.arange(count)
        if keys is not None:
            wanted = wanted[np.isin(own, np.fromiter(keys, np.int64)) & known]
        for i in wanted:
            data = expand(file.read_at(int(table[i, 0]), int(starts[i]))) if table[i, 1] else b""
            if _checksum(data) != table[i, 2]:
                raise ValueError(f"checksum of document {own[i]} in {path} does not match")
            yield (int(own[i]) if known[i] else None), np.frombuffer(data, "<u4")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end: int | None = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text and write the ids to files in ``folder``, a URI that all executors
    reach. Returns the manifest: ``file`` (ascending with the keys), ``path``, ``documents``,
    ``tokens`` and ``start``, the number of ids in the files before it.

    Documents are ordered by key, null first, and equal keys by text. A null text is empty:
    it has only the ``end`` id. A task writes a file of its own name, so a repeated task
    never touches another's file; only files in the manifest count. An empty input gives an
    empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        path = f"{folder}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        encoder, stream, total = WordTokenizer.shared(tokenizer, most_words=700_000), None, 0
        for batch in batches:
            for part in batches_of_text(batch):
                if stream is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    stream = system.open_output_stream(name, compression=None)
                    writer = TokenFileWriter(stream)
                ids, offsets = encoder.encode(part.column("text"), end)
                for k, a, b in zip(part.column("key").to_pylist(), offsets[:-1], offsets[1:]):
                    writer.add(k, ids[a:b])
                total += len(ids)
        if stream is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [task.partitionId()], "path": [path], "documents": [len(writer.keys)], "tokens": [total]}
            )

    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange(partitions(docs.sparkSession), "key")
        .sortWithinPartitions("key", "text")
    )
    manifest = written(
        ordered.mapInArrow(write, "file long, path string, documents long, tokens long"), "token-manifest"
    )
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``(key, start, ids)`` of every document in the manifest's files: ``start`` counts the
    ids of all documents before it, ``ids`` are little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found):
            keys, starts, ids = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                ["key", "start", "ids"],
            )

        for batch in batches:
            for path, at in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                held, size = [], 0
                for key, ids in read_documents(path):
                    held.append((key, at, ids.tobytes()))
                    at += len(ids)
                    size += len(ids)
                    if size > 1 << 20:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    files = manifest.select("file", "path", "start")
    count = max(1, partitions(manifest.sparkSession))
    return files.repartitionById(count, F.pmod("file", F.lit(count)).cast("int")).mapInArrow(
        read, "key long, start long, ids binary"
    )
