"""Text quality classifier: a small byte-level convolutional network in numpy.

The bytes of a text are cut into overlapping chunks of 16, a new one every 8 bytes, to the end
of the text. Learned filters score every chunk, each filter keeps its strongest response over
the whole text, and a logistic layer joins these into one probability.

A chunk enters the filters as its bytes' learned codes, so a filter is a table of one weight for
each place and byte value, and scoring a chunk adds up sixteen rows of that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from canopy.llm.labelled import fold, labelled_sample
from canopy.llm.shared import lean
from canopy.llm.tokens import batches_of_text

CHUNK, STEP, FILTERS = 16, 8, 24


def chunks(text: bytes) -> np.ndarray:
    """``(n, 16)`` byte values: overlapping chunks covering the whole text, at least one.
    The end is filled up with zero bytes."""
    count = max(1, -(-(len(text) - CHUNK) // STEP) + 1)
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class Network:
    """``table[place, byte, filter]``, filter biases, and the logistic layer."""

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def responses(self, parts: np.ndarray) -> np.ndarray:
        """Every filter's response to every chunk."""
        total = self.table[0][parts[:, 0]]
        for place in range(1, CHUNK):
            total += self.table[place][parts[:, place]]
        return total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        pooled = np.empty((len(texts), FILTERS), np.float32)
        for i, text in enumerate(texts):
            parts, best = chunks(text), np.full(FILTERS, -np.inf, np.float32)
            for at in range(0, len(parts), 4096):
                np.maximum(best, self.responses(parts[at: at + 4096]).max(axis=0), out=best)
            pooled[i] = best
        active = np.maximum(pooled + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(active @ self.out + self.out_bias, -30, 30).astype(np.float64)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam on balanced logistic loss over whole texts.

    Without texts of both labels there is nothing to tell apart: the score is then the share of
    label 1 for every text, one half without any text.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (CHUNK, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0,
    )
    share = float(np.mean(labels)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        net.out[:] = 0
        net.out_bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return net
    parts = [chunks(t) for t in texts]
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (net.table, net.bias, net.out, np.zeros(1, np.float32))]
    step, size, places = 0, 32, np.arange(CHUNK)[:, None]
    for epoch in range(epochs):
        order = rng.permutation(len(parts))
        for at in range(0, len(order), size):
            rows = order[at: at + size]
            lengths = [len(parts[i]) for i in rows]
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            joined = np.concatenate([parts[i] for i in rows])
            found = net.responses(joined)
            best = np.stack([found[a: a + n].argmax(axis=0) + a for a, n in zip(starts, lengths)])
            pooled = np.take_along_axis(found, best, axis=0) + net.bias
            active = np.maximum(pooled, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ net.out + net.out_bias, -30, 30)))
            error = ((chance - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.out * (pooled > 0)
            table = np.zeros_like(net.table)
            for f in range(FILTERS):  # only each text's strongest chunk of a filter learns
                np.add.at(table[:, :, f], (places, joined[best[:, f]].T), back[:, f])
            gradients = (table, back.sum(axis=0), active.T @ error, np.array([error.sum()], np.float32))
            step += 1
            now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, (grad, (mean, square)) in enumerate(zip(gradients, moments)):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                change = now * mean / (np.sqrt(square) + 1e-8)
                if k == 0:
                    net.table -= change
                elif k == 1:
                    net.bias -= change
                elif k == 2:
                    net.out -= change
                else:
                    net.out_bias -= float(change[0])
    return net


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4000, most_bytes: int = 24 << 20,
    key: str = "doc_id", text: str = "text",
) -> Network:
    """Train on a bounded sample of the labelled documents outside fold 0: see
    :func:`~canopy.llm.labelled.labelled_sample`."""
    return train(*labelled_sample(docs, labels.where(fold(key) != 0), label, most, most_bytes, key, text))


def score_documents(docs: DataFrame, network: Network, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: the probability that the text has label 1. A null
    text is scored like an empty one. A column of that name is replaced."""
    kept = docs.drop(score)
    position = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [f"c{i}" for i in range(batch.num_columns)]
            renamed = pa.RecordBatch.from_arrays(batch.columns, names)
            for part in batches_of_text(renamed, names[position]):
                texts = [(t or "").encode() for t in part.column(position).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(network.score(texts), pa.float64())], [*batch.schema.names, score]
                )

    return kept.mapInArrow(lean(run), StructType([*kept.schema.fields, StructField(score, DoubleType())]))
