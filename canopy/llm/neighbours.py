"""Approximate nearest neighbours by inner product, over a directed graph in each shard.

Vectors are dealt to shards by a hash of their id. A shard's vectors are linked to a few others
each: a greedy search proposes neighbours, and pruning keeps one only where no kept neighbour is
much closer to it, so that edges point in different directions. Queries visit every shard in
blocks and follow the graph with a beam; scores of what they find are computed anew in double
precision.

Inner products are turned into distances by one more component that gives all vectors of a shard
the same length; queries have zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEGREE, MOST_DEGREE = 32, 48  # edges kept by pruning, and edges at which a vector is pruned again
RELAXED = 1.2  # a neighbour goes if a kept one is this many times closer to it
BEAM = 96
_BATCH = 512


class Graph:
    """Neighbourhood graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        lengths = np.linalg.norm(vectors, axis=1)
        longest = max(float(lengths.max()), 1e-300)
        last = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
        self.base = np.column_stack([vectors / longest, last]).astype(np.float32)
        self.edges = np.full((len(vectors), MOST_DEGREE), -1, np.int64)
        self.degree = np.zeros(len(vectors), np.int64)
        order = np.random.default_rng(seed).permutation(len(vectors))
        self.entries = order[:16]
        at = min(len(order), 2 * _BATCH)
        self._connect(order[:at], np.broadcast_to(order[:at], (at, at)))
        while at < len(order):
            new = order[at: at + min(_BATCH, at)]
            self._connect(new, self.search(self.base[new], BEAM // 2 + DEGREE)[0])
            at += len(new)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``(rows, similarities)`` of the ``beam`` best found for each query; -1 fills up."""
        count, every = len(queries), np.arange(len(queries))[:, None]
        ids = np.full((count, beam), -1)
        near = np.full((count, beam), -np.inf, np.float32)
        first = self.entries[:beam]
        ids[:, : len(first)] = first
        near[:, : len(first)] = queries @ self.base[first].T
        seen = np.zeros((count, len(self.base)), bool)
        seen[:, first] = True
        done = ids < 0
        while True:
            ahead = np.where(done, -np.inf, near)
            best = ahead.argmax(axis=1)
            active = np.flatnonzero(ahead[every[:, 0], best] > -np.inf)
            if not len(active):
                return ids, near
            best = best[active]
            done[active, best] = True
            next_ = self.edges[ids[active, best]]
            new = (next_ >= 0) & ~seen[active[:, None], next_]
            rows, places = np.nonzero(new)
            seen[active[rows], next_[rows, places]] = True
            found = np.einsum("qd,qnd->qn", queries[active], self.base[next_])
            found[~new] = -np.inf
            joined = np.concatenate([near[active], found], axis=1)
            keep = np.argpartition(-joined, beam - 1, axis=1)[:, :beam]
            rows = np.arange(len(active))[:, None]
            near[active] = joined[rows, keep]
            ids[active] = np.concatenate([ids[active], next_], axis=1)[rows, keep]
            done[active] = np.concatenate([done[active], ~new], axis=1)[rows, keep]

    def _prune(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """At most ``DEGREE`` of each row's candidates, in different directions; -1 fills up."""
        kept = np.full((len(rows), DEGREE), -1)
        for at in range(0, len(rows), _BATCH):
            own, some = rows[at: at + _BATCH], candidates[at: at + _BATCH]
            every = np.arange(len(own))
            far = 2 - 2 * np.einsum("qd,qnd->qn", self.base[own], self.base[some])
            far[(some < 0) | (some == own[:, None])] = np.inf
            if some.shape[1] > 128:  # the nearest are enough to choose from
                few = np.argpartition(far, 127, axis=1)[:, :128]
                some, far = some[every[:, None], few], far[every[:, None], few]
            vectors = self.base[some]
            for place in range(DEGREE):
                best = far.argmin(axis=1)
                live = far[every, best] < np.inf
                if not live.any():
                    break
                kept[at + every[live], place] = some[every, best][live]
                apart = 2 - 2 * np.einsum("qd,qnd->qn", vectors[every, best], vectors)
                far[RELAXED**2 * apart <= far] = np.inf
                far[every, best] = np.inf
        return kept

    def _connect(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        """Give ``rows`` their edges, and each new neighbour an edge back."""
        kept = self._prune(rows, candidates)
        self.edges[rows, :DEGREE] = kept
        self.degree[rows] = (kept >= 0).sum(axis=1)
        to, back = kept.ravel(), np.repeat(rows, DEGREE)
        back, to = back[to >= 0], to[to >= 0]
        missing = (self.edges[to] != back[:, None]).all(axis=1)
        back, to = back[missing], to[missing]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        heads, starts, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(starts, counts) + self.degree[to]
        fits = np.repeat(self.degree[heads] + counts <= MOST_DEGREE, counts)
        self.edges[to[fits], place[fits]] = back[fits]
        full = self.degree[heads] + counts > MOST_DEGREE
        self.degree[heads[~full]] += counts[~full]
        if full.any():
            crowded = heads[full]
            wide = np.full((len(crowded), MOST_DEGREE + int(counts[full].max())), -1)
            wide[:, :MOST_DEGREE] = self.edges[crowded]
            row = np.searchsorted(crowded, to[~fits])
            wide[row, place[~fits]] = back[~fits]
            again = self._prune(crowded, wide)
            self.edges[crowded] = -1
            self.edges[crowded, :DEGREE] = again
            self.degree[crowded] = (again >= 0).sum(axis=1)


class Shard:
    """Vectors of one shard; equal vectors are one node with its least ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0  # -0.0 equals 0.0
        _, first, node = np.unique(
            vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(),
            return_index=True, return_inverse=True,
        )
        self.vectors, self.k = vectors[first], k
        order = np.argsort(node, kind="stable")
        starts = np.searchsorted(node[order], np.arange(len(first) + 1))
        self.ids = [ids[order[a: min(b, a + k + 1)]] for a, b in zip(starts[:-1], starts[1:])]
        self.graph = Graph(self.vectors)

    def nearest(self, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(query_id, vec_id, score)``: the ``k`` best found for each query but itself."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        unit = np.column_stack([queries / lengths, np.zeros(len(queries))]).astype(np.float32)
        found, _ = self.graph.search(unit, max(BEAM, 2 * self.k))
        scores = (self.vectors[found] * queries[:, None, :]).sum(axis=2)
        scores[found < 0] = -np.inf
        for query, nodes, values in zip(ids, found, scores):
            taken = []
            for i in np.argsort(-values, kind="stable"):
                if nodes[i] < 0 or len(taken) > self.k and values[i] < taken[self.k][0]:
                    break
                taken += [(values[i], v) for v in self.ids[nodes[i]] if v != query]
            for score, v in sorted(taken, key=lambda t: (-t[0], t[1]))[: self.k]:
                yield int(query), int(v), float(score)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, shard_size: int = 8192, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``queries`` selects, the ``k``
    other rows with the largest inner product that were found, ties to the smaller id.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    without an id. Vectors of different lengths have no inner product, so each length is searched by
    itself. A shard holds about ``shard_size`` vectors, so memory stays bounded while shards grow in
    number. An id that several rows share asks once, with the least of its vectors, and never finds
    itself.
    """
    vector_, id_ = F.col(vector).cast("array<double>").alias("vector"), F.col(key).cast("long").alias("id")
    valid = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(id_, vector_, queries.alias("asks"))
    # One row for each length that occurs: the shards it takes and the first of them.
    lengths, shards = [], 0
    for size, count in sorted(valid.groupBy(F.size("vector")).count().collect()):
        lengths.append((size, shards, -(-count // shard_size)))
        shards += lengths[-1][2]
    layout = vectors.sparkSession.createDataFrame(lengths, "size int, first int, shards int")
    valid = valid.join(F.broadcast(layout), F.size("vector") == F.col("size"))
    own = F.col("first") + F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    stored = valid.select(own.alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asking = valid.where("asks").groupBy("id").agg(F.min(F.struct("vector", "first", "shards")).alias("q")).select(
        F.explode(F.expr("sequence(q.first, q.first + q.shards - 1)")).alias("shard"), F.lit(True).alias("asks"), "id", "q.vector"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, rows = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("id").to_numpy()
            values = batch.column("vector").flatten().to_numpy().reshape(len(own), -1)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            ids.append(own[~asks])
            rows.append(values[~asks])
            if not asks.any():
                continue
            if shard is None:
                joined = np.concatenate(ids)
                if not len(joined):
                    return
                shard = Shard(joined, np.concatenate(rows), k)
            own, values = own[asks], values[asks]
            for at in range(0, len(own), _BATCH):
                found = list(shard.nearest(own[at: at + _BATCH], values[at: at + _BATCH]))
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"],
                )

    found = (
        stored.unionByName(asking)
        .repartitionById(max(1, shards), "shard")
        .sortWithinPartitions("asks", "id")
        .select("asks", "id", "vector")
        .mapInArrow(run, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
