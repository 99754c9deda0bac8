"""Exact Jaccard join of documents on word shingles, filtered by prefixes of several orders.

Two sets with a Jaccard similarity of at least ``percent`` / 100 share a token among the first
few of each, whatever total order the tokens are put in. So candidates can be required to share
such a prefix token in every one of several orders.

1. Every text becomes its set of shingle hashes. Equal sets are one node from here on.
2. The first order is applied to the whole corpus. Tokens that one task sees twice come last in
   it, so that prefixes hold rare tokens. Sets are paired by shared prefix tokens, and pairs whose
   number of shared prefix tokens rules out the similarity are dropped.
3. What is left falls into small families. A family's texts meet in one task, or in pairs of
   blocks if it is large. There the other orders are applied, their filters intersected, and the
   remaining pairs verified on the whole sets.
4. A family hands on only the links that join its groups, never all pairs.

Tables of sets grow with the corpus, so they are merged, never broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.hashing import Words, mix
from canopy.llm.shared import continues, lean, partitions, sorted_runs, written
from canopy.llm.tokens import batches_of_text
from canopy.operators.components import connected_components

ORDERS = 3  # token orders, the corpus-wide one included
_SLOT_BITS = 26  # frequent tokens are marked in a bitmap of this many bits: 8 MB at any size
_COUNTED = 8_000_000  # shingles looked through at a time for those that several texts share
_SMALL = 64  # sets sharing a token that are paired one by one; more are joined through one of them
_BLOCK = 2048  # sets of a family compared in one task
_FEW = 32  # sets of a block sharing a token that are counted pair by pair


def least_overlap(total, percent: int):
    """Least intersection of two sets whose sizes add up to ``total``."""
    return -(-percent * total // (100 + percent))


def prefix_length(size, percent: int):
    """Number of first tokens of which a similar set must share one."""
    return size - -(-percent * size // 100) + 1


def set_id(tokens: np.ndarray) -> int:
    """64-bit name of a set."""
    return int(mix(mix(tokens + np.uint64(0x51)).sum(keepdims=True) + np.uint64(len(tokens)))[0].astype(np.int64))


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _describe(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id)`` of every document, and rows with ``slot`` for tokens
    that several texts of one task share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        count = 0

        def frequent() -> pa.RecordBatch:
            joined = np.concatenate([np.zeros(0, np.uint64), *seen])
            seen.clear()
            joined.sort()
            slots = np.unique(_slots(joined[1:][joined[1:] == joined[:-1]]))
            none = pa.nulls(len(slots), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(slots)], names)

        names = ["doc_id", "n_shingles", "set_id", "slot"]
        for batch in batches:
            for part in batches_of_text(batch):
                sets = list(Words(part.column("text"), lower=True).shingle_sets(shingle))
                sizes = np.array([len(s) for s in sets], np.int64)
                ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes), ids, pa.nulls(len(sets), pa.int64())], names
                )
                seen += sets
                count += int(sizes.sum())
                if count > _COUNTED:
                    yield frequent()
                    count = 0
        yield frequent()

    return docs.mapInArrow(lean(run), "doc_id long, n_shingles long, set_id long, slot long")


def _bitmap(slots: DataFrame) -> np.ndarray:
    """One bit per slot, gathered in at most 2048 rows of 4 KB."""
    rows = (
        slots.select((F.col("slot") + 1).alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .collect()
    )
    out = np.zeros((1 << _SLOT_BITS) // 8, np.uint8)
    for row in rows:
        out[(row.bucket - 1) * 4096: row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def _prefix_pairs(docs: DataFrame, frequent: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """``(a, b)``: pairs of sets that pass the filter of the first order, and links that keep
    together the sets sharing a token that more than a few have."""
    marked = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, known = marked.value, set()
        for batch in batches:
            for part in batches_of_text(batch):
                tokens, ids, sizes = [], [], []
                for s in Words(part.column("text"), lower=True).shingle_sets(shingle):
                    name = set_id(s) if len(s) else None
                    if name is None or name in known:
                        continue
                    known.add(name)
                    slots = _slots(s)
                    often = (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                    tokens.append(np.concatenate([s[~often], s[often]])[: prefix_length(len(s), percent)])
                    ids.append(name)
                    sizes.append(len(s))
                if tokens:
                    lengths = [len(t) for t in tokens]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(tokens).view(np.int64)),
                        pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                    ], ["token", "id", "size"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, ["token"], longest=1 << 20):
            token, ids, size = (table.column(c).to_numpy() for c in ("token", "id", "size"))
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (ids[1:] != ids[:-1])
            token, ids, size = token[new], ids[new], size[new].astype(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            members = np.diff(np.append(starts, len(token)))
            first = np.repeat(starts, members)
            many = np.repeat(members > _SMALL, members)
            if continues(table):
                many[: members[0]] = True
            links = np.flatnonzero(many & (first != np.arange(len(token))))
            found = [(ids[first[links]], ids[links], np.full(len(links), -1), np.full(len(links), -1))]
            few = np.flatnonzero(~many)
            for step in range(1, min(_SMALL, int(members.max()))):
                a = few[:-step]
                b = few[step:]
                same = (token[a] == token[b]) & (
                    100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                )
                found.append((ids[a[same]], ids[b[same]], size[a[same]], size[b[same]]))
            columns = [np.concatenate(c) for c in zip(*found)]
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "size_a", "size_b"])

    entries = docs.select("text").mapInArrow(lean(prefixes), "token long, id long, size int")
    shared = (
        entries.repartition(partitions(docs.sparkSession), "token")
        .sortWithinPartitions("token", "id")
        .mapInArrow(lean(pairs), "a long, b long, size_a long, size_b long")
        .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("size_a").alias("x"), F.min("size_b").alias("y"))
    )
    # Tokens shared outside the two prefixes all lie behind the prefix of one of the sets.
    behind = F.greatest(*[F.expr(f"{c} * {percent} div 100") for c in "xy"])
    need = F.ceil((F.col("x") + F.col("y")) * percent / (100 + percent))
    return shared.where((F.col("x") < 0) | (F.col("shared") + behind + 1 >= need)).select("a", "b")


def link_sets(sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None) -> np.ndarray:
    """Which sets are similar, as a symmetric boolean matrix without the diagonal.

    Candidates share a prefix token in each order; only their whole sets are compared. With
    ``blocks``, only pairs of different blocks count.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    count, rows = len(sets), np.repeat(np.arange(len(sets)), sizes)
    joined = np.concatenate(sets)
    _, columns, times = np.unique(joined, return_inverse=True, return_counts=True)
    common = times[columns] > 1
    number = np.cumsum(times > 1) - 1

    def overlap(use: np.ndarray) -> np.ndarray:
        """Number of common tokens of each pair of different sets, of the tokens to use."""
        use = use & common
        row, column = rows[use], number[columns[use]]
        total, width = np.zeros((count, count), np.float32), max(64, (1 << 22) // count)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        _, held = np.unique(column, return_counts=True)
        few = np.repeat(held <= _FEW, held)
        # A token of few sets adds its pairs one by one; the others are multiplied as a matrix.
        a, b = row[few], column[few]
        for step in range(1, min(_FEW, len(a))):
            same = b[step:] == b[:-step]
            if not same.any():
                break
            np.add.at(total, (a[:-step][same], a[step:][same]), 1)
        total += total.T
        row = row[~few]
        column = np.repeat(np.arange(len(held) - np.count_nonzero(held <= _FEW)), held[held > _FEW])
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (low, low + width))
            has = np.zeros((count, int(column[b - 1]) - low + 1), np.float32)
            has[row[a:b], column[a:b] - low] = 1
            total += has @ has.T
        return total

    candidates = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    np.fill_diagonal(candidates, False)
    if blocks is not None:
        candidates &= blocks[:, None] != blocks[None, :]
    ends = np.cumsum(sizes)
    for order in range(1, ORDERS):
        rank = mix(joined ^ np.uint64(order * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        prefix = np.zeros(len(joined), bool)
        for end, size in zip(ends, sizes):
            first = prefix_length(int(size), percent)
            prefix[end - size + np.argpartition(rank[end - size: end], first - 1)[:first]] = True
        candidates &= overlap(prefix) > 0
    if not candidates.any():
        return candidates
    return candidates & (overlap(np.ones(len(joined), bool)) >= least_overlap(np.add.outer(sizes, sizes), percent))


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row connected with it."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            root[start], todo = start, [start]
            while todo:
                near = np.flatnonzero(links[todo.pop()] & (root < 0))
                root[near] = start
                todo += near.tolist()
    return root


def _family_links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(set_id, root, links)`` from rows ``(family, low, high, block, set_id, copies, text)``:
    a set connected with each similar set, and the number of documents similar to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_runs(batches, ["family", "low", "high"]):
            keys = np.stack([table.column(c).to_numpy() for c in ("family", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            out = [[], [], []]
            for at, to in zip([0, *cuts], [*cuts, table.num_rows]):
                group = table.slice(at, to - at)
                ids, copies, blocks = (group.column(c).to_numpy() for c in ("set_id", "copies", "block"))
                sets, rows = [], []
                for part in group.select(["text"]).combine_chunks().to_batches():
                    for small in batches_of_text(part):
                        sets += Words(small.column("text"), lower=True).shingle_sets(shingle)
                # Keys may repeat with other texts; those are not the sets asked for.
                rows = [i for i, s in enumerate(sets) if len(s) and set_id(s) == ids[i]]
                rows = [i for k, i in enumerate(rows) if not k or ids[i] != ids[rows[k - 1]]]
                if len(rows) < 2:
                    continue
                low, high = keys[1:, at]
                similar = link_sets([sets[i] for i in rows], percent, blocks[rows] if low != high else None)
                degree = similar @ copies[rows]
                some = np.flatnonzero(degree)
                out[0].append(ids[rows][some])
                out[1].append(ids[rows][_roots(similar)[some]])
                out[2].append(degree[some])
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in out], ["set_id", "root", "links"]
                )

    return members.mapInArrow(lean(run), "set_id long, root long, links long")


def similar_documents(
    docs: DataFrame, percent: int = 75, shingle: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Texts are compared by their distinct ``shingle``-word sequences, letters A-Z lower-cased; a
    shorter text has its whole sequence. ``component_id`` is the least key that can be reached
    over links of at least ``percent`` / 100 similarity, ``n_links`` the number of other
    documents linked directly. A text without words, or null, is linked with nothing. Rows with
    equal keys are documents of their own; null keys count only where a component has no other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    described = written(_describe(docs, shingle), "shingle-sets")
    named = described.where("slot is null").drop("slot")
    frequent = _bitmap(described.where("slot is not null").select("slot").distinct())
    pairs = written(_prefix_pairs(docs, frequent, shingle, percent), "candidate-pairs")

    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    families = connected_components(nodes, pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    sets = named.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"))
    members = (
        families.join(sizes.hint("merge"), "component")
        .join(sets.hint("merge"), F.col("node") == F.col("set_id"))
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .select("doc", "set_id", "copies", "block", "blocks", F.col("component").alias("family"))
    )
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (
        docs.join(members.hint("merge"), F.col("key").eqNullSafe(F.col("doc")))
        .select("family", "block", "set_id", "copies", "text", others)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
        .repartition(partitions(spark), "family", "low", "high")
        .sortWithinPartitions("family", "low", "high", "set_id")
    )
    links = written(_family_links(placed, shingle, percent), "similar-sets")

    ends = links.select(F.col("set_id").alias("node")).unionByName(links.select(F.col("root").alias("node")))
    groups = connected_components(ends, links.select(F.col("set_id").alias("src"), F.col("root").alias("dst")))
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    grouped = (
        sets.join(groups.withColumnRenamed("node", "set_id").hint("merge"), "set_id", "left")
        .join(degrees.hint("merge"), "set_id", "left")
        .select("set_id", "doc", "copies", "links", F.coalesce("component", "set_id").alias("component"))
    )
    least = grouped.groupBy("component").agg(F.min("doc").alias("component_id"))
    classes = written(grouped.join(least.hint("merge"), "component").select("set_id", "component_id", "copies", "links"), "classes")
    return named.join(classes.hint("merge"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.when(F.col("set_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
