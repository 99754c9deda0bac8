"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

Tokenizers whose pieces never span white space give a word the same ids in every text.
:class:`WordTokenizer` relies on that: it encodes each distinct word once and looks up the
rest, which is many times faster on large batches. With any other tokenizer it encodes whole texts.
"""

from __future__ import annotations

import gc
import os
import re
from collections import defaultdict
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BPE = "word_bpe_49k.json"
# Words of ASCII characters and Latin letters, and the pieces this tokenizer's split pattern cuts
# them into once they are lower-cased.
_LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
# Encoded both ways when a file is opened, to see whether words keep their ids in a text.
_SAMPLE = "The end of the World's 1234th day: don't stop_here, it's 3.14 or x2!  Où est l'été à Montréal?\n\n(ÀÉÎ) naïve cafés --- über\tweiß"


def tokenizer_path(name: str = WORD_BPE) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes columns of texts with a tokenizer file, no special tokens added. The memory of known
    words is bounded: beyond ``most_words`` it starts afresh. ``by_word`` tells whether words can be
    looked up, which takes a lower-casing word BPE; other tokenizers get whole texts."""

    _open: dict[str, "WordTokenizer"] = {}

    def __init__(self, path: str, most_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self._forget()
        self.by_word = self._splits_alike()

    def _splits_alike(self) -> bool:
        """Whether the words of the sample, encoded one by one, make up the ids of the whole."""
        if self.tokenizer.pre_tokenizer is None:
            return False
        # The model sees other letters as the characters that stand for their bytes.
        letters = [chr(c) for c in range(0xDF, 0x100) if _PIECES.fullmatch(chr(c)) and chr(c) != "÷"]
        self.shown = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        sample = pa.array([_SAMPLE])
        return np.array_equal(self._encode_words(sample)[0], self._encode_texts(sample)[0])

    @classmethod
    def shared(cls, path: str, most_words: int = 400_000) -> "WordTokenizer":
        """The process's tokenizer for this file, so tasks share its known words."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        cls._open[path].most_words = most_words
        return cls._open[path]

    def _forget(self) -> None:
        self.known: dict[bytes, int] = defaultdict(count().__next__)  # numbers new words as they come
        self.pieces: dict[str, list[int]] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def _learn(self, words: list[bytes]) -> None:
        ids: list[list[int]] = []
        rest: dict[int, str] = {}
        known, tokenize = self.pieces, self.tokenizer.model.tokenize
        for raw in words:
            word = raw.decode()
            found: list[int] = []
            if _LATIN.fullmatch(word) and "<|" not in word:
                for piece in _PIECES.findall(word.lower()):
                    own = known.get(piece)
                    if own is None:
                        own = known[piece] = [t.id for t in tokenize(piece.translate(self.shown))]
                    found += own
            else:  # other scripts, and what may hold a special token
                rest[len(ids)] = word
            ids.append(found)
        texts = iter(rest.items())
        while some := [*islice(texts, 2000)]:  # encodings are large while they last
            places, values = zip(*some)
            for place, found in zip(places, self.tokenizer.encode_batch_fast(values, add_special_tokens=False)):
                ids[place] = found.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of all texts as uint32 and where each text's begin,
        with the total at the end. ``end`` is appended to every text. Null counts as empty."""
        gc.disable()  # many small lists live for a moment; looking for cycles among them is wasted
        try:
            ids, offsets = self._encode_words(column) if self.by_word else self._encode_texts(column)
        finally:
            gc.enable()
        if end is not None:
            ids = np.insert(ids, offsets[1:], np.uint32(end))
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets

    def _encode_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [x or "" for x in column.to_pylist()]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [(x or "").encode().split() for x in column.to_pylist()]
        if len(self.known) > self.most_words:
            self._forget()
        before = len(self.known)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        del texts
        if len(self.known) > before:
            self._learn([*islice(reversed(self.known), len(self.known) - before)][::-1])
        lengths = self.starts[words + 1] - self.starts[words]
        after = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.starts[words] - after[:-1], lengths)
        places += np.arange(after[-1])
        ids = self.ids[places].astype(np.uint32)
        return ids, after[np.concatenate([[0], np.cumsum(counts)])]


def batches_of_text(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 2 << 20):
    """Cut a batch so that each part holds about ``most_bytes`` of text, at least one row."""
    sizes = np.array(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to
