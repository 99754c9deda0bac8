"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first four bytes, which inflected forms share,
each hashed to one of 2**18 places. Every term has a weight and a vector of eight factors. The weights
add up as in a linear model; for each pair of terms in a text the product of their vectors is added,
so two terms that are harmless alone can count together. The sum over all pairs takes one pass
over the terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from canopy.llm.hashing import Words, mix, word_places
from canopy.llm.labelled import labelled_sample

PLACES, FACTORS, STEM = 1 << 18, 8, 4


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(terms, starts)``: the distinct hashed terms of each text, and where each text's begin,
    with the total last. Words are in lower case and free of punctuation."""
    raw, starts, ends, offsets = word_places(texts, lower=True, plain=True)
    stems = np.zeros(len(starts), np.uint64)
    padded = np.append(raw, np.zeros(STEM, np.uint8))
    for k in range(STEM):
        stems = stems << np.uint64(8) | padded[starts + k] * (starts + k < ends).astype(np.uint64)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    words = Words(texts, lower=True, plain=True).hashes
    both = np.concatenate([words, mix(stems + np.uint64(1))]) % np.uint64(PLACES)
    found = np.unique(np.concatenate([text, text]) * np.uint64(PLACES) + both)
    return (found % np.uint64(PLACES)).astype(np.int64), np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) * np.uint64(PLACES))


@dataclass
class Machine:
    """``weights[term]``, ``factors[term]`` and the constant."""

    weights: np.ndarray
    factors: np.ndarray
    constant: float

    def sums(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-odds, and the sum of its terms' factors."""
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        count, vectors = len(starts) - 1, self.factors[terms]
        total = np.stack([np.bincount(text, vectors[:, f], count) for f in range(FACTORS)], axis=1)
        alone = np.bincount(text, (vectors * vectors).sum(axis=1), count)
        pairs = ((total * total).sum(axis=1) - alone) / 2
        return self.constant + np.bincount(text, self.weights[terms], count) + pairs, total

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return _chance(self.sums(*text_terms(pa.array(texts, pa.large_binary())))[0])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(
    texts: list[bytes], labels: np.ndarray, epochs: int = 10, rate: float = 0.5, factor_rate: float = 0.01,
    decay: float = 1e-3, fewest: int = 10, seed: int = 7,
) -> Machine:
    """Fit the machine with AdaGrad on logistic loss over whole texts.

    Terms that fewer than ``fewest`` texts have are left out. Factors learn more slowly than
    weights, as there are many more pairs than terms. Without texts of both labels every text
    scores the share of label 1, one half without any text.
    """
    machine = Machine(np.zeros(PLACES, np.float32), np.zeros((PLACES, FACTORS), np.float32), 0.0)
    share = float(np.mean(labels)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        machine.constant = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return machine
    terms, starts = text_terms(pa.array(texts, pa.large_binary()))
    shared = np.bincount(terms, minlength=PLACES) >= fewest
    kept = np.concatenate([[0], np.cumsum(shared[terms])])
    terms, starts = terms[shared[terms]], kept[starts]
    rng = np.random.default_rng(seed)
    machine.factors[shared] = rng.normal(0, 0.01, (int(shared.sum()), FACTORS))
    seen = [np.full(PLACES, 0.1, np.float32), np.full((PLACES, FACTORS), 0.1, np.float32), 0.1]
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 64):
            rows = order[at: at + 64]
            sizes = starts[rows + 1] - starts[rows]
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            some = terms[np.arange(cuts[-1]) + np.repeat(starts[rows] - cuts[:-1], sizes)]
            odds, total = machine.sums(some, cuts)
            error = (_chance(odds) - labels[rows]) / len(rows)
            each = np.repeat(error, sizes)
            used, which = np.unique(some, return_inverse=True)
            slope = each[:, None] * (np.repeat(total, sizes, axis=0) - machine.factors[some])
            steps = (
                np.bincount(which, each, len(used)) + decay * machine.weights[used],
                np.stack([np.bincount(which, slope[:, f], len(used)) for f in range(FACTORS)], axis=1) + decay * machine.factors[used],
            )
            for values, squares, step, pace in zip((machine.weights, machine.factors), seen, steps, (rate, factor_rate)):
                squares[used] += step * step
                values[used] -= pace * step / np.sqrt(squares[used])
            seen[2] += error.sum() ** 2
            machine.constant -= rate * error.sum() / np.sqrt(seen[2])
    return machine


def fit(
    docs: DataFrame, labels: DataFrame, learn_from: Column, label: str = "toxic", most: int = 4000,
    most_bytes: int = 24 << 20, key: str = "doc_id", text: str = "text",
) -> Machine:
    """Train on a bounded sample of the labels for which ``learn_from`` holds, half of them toxic
    where there are enough: see :func:`~canopy.llm.labelled.labelled_sample`."""
    return train(*labelled_sample(docs, labels.where(learn_from), label, most, most_bytes, key, text))
