"""Align the tokens of two tokenizers over a corpus, byte by byte.

The first tokenizer is a byte-level BPE file of the ``tokenizers`` library, the second a
SentencePiece model. Both encode every text with one space before it. Where a token of each ends at
the same byte, the text falls into groups that both spell alike; tokens whose bytes overlap are
linked. Over all documents, the links tell which token of one vocabulary stands for which of
the other.

Copies of a text are tokenised once: texts are shuffled whole, and each distinct one counts as
often as documents hold it. No token of either tokenizer reaches over the space between two words, so
a word is cut alike in every text: each is aligned once, and texts are put together from their words.
Tokenizers of other kinds align whole texts. Texts are worked on in blocks of some megabytes. A block sends each
of its id pairs once to be counted, and gets the counts of the corpus back for its own texts, so
neither all links nor the table of all pairs has to pass through one task.
"""

from __future__ import annotations

import gc
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.shared import lean, written
from canopy.llm.tokens import batches_of_text

_PART = 1 << 20  # bytes of text that are aligned at a time
_CUT = b"\xff"  # between words and texts; no UTF-8 text holds this byte
# First bytes of characters that are no white space. Those that some white space begins with are left out.
_SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# Aligned both ways when tokenizers are opened, to see whether words keep their tokens in a text.
_SAMPLE = "The end of  the World's 1234th day: don't\n stop_here, it's 3.14 !\t Où est l'été\u00a0à Montréal ?\r\n\n  漢字 — x2 🙂 "
_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, the others for the characters from U+0100 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes of every token, and token ids as text."""

    def __init__(self, entries: list[bytes]):
        self.size = len(entries)
        self.lengths = np.fromiter(map(len, entries), np.int64, len(entries))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens, joined."""
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.data[np.arange(int(lengths.sum())) + np.repeat(self.starts[ids] - before, lengths)]


class TokenizerPair:
    """Two tokenizers and their vocabularies."""

    def __init__(self, first: str, second: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        letters, names = byte_letters(), self.first.get_vocab()
        entries = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            entries[i] = bytes(letters[c] for c in name)
        self.a = Vocabulary(entries)
        self.b = Vocabulary([self._piece(i) for i in range(self.second.get_piece_size())])
        separated = [f"{i}{end}" for size, ends in ((self.a.size, ",|"), (self.b.size, ",;")) for end in ends for i in range(size)]
        table = np.array(separated, dtype="S")
        self.shown = table.view(np.uint8).reshape(len(table), -1)

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """``(ids, number of ids of each text)`` by both tokenizers; an empty text has none."""
        found = self.first.encode_batch_fast([f" {t}" if t else "" for t in texts], add_special_tokens=False)
        a = [e.ids for e in found]
        del found
        return tuple(
            (np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64, len(ids)))
            for ids in (a, self.second.encode(texts, num_threads=1))
        )


    def split_at_spaces(self) -> bool:
        """Whether no token of either reaches from a word over the space after it, in any text."""
        from tokenizers.pre_tokenizers import ByteLevel

        split, added = self.first.pre_tokenizer, self.first.get_added_tokens_decoder().values()
        pieces = range(self.second.get_piece_size())
        return (
            isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
            and self.first.normalizer is None and all(t.special for t in added)
            and not any("▁" in self.second.id_to_piece(i).lstrip("▁") for i in pieces)
            # Ranks of merges are whole numbers. Other models weigh whole texts, where rounding may decide.
            and all(self.second.get_score(i).is_integer() for i in pieces)
        )


@cache
def tokenizer_pair(first: str, second: str) -> TokenizerPair:
    """The process's tokenizers for these files."""
    return TokenizerPair(first, second)


def _within(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive spans of ``counts`` values."""
    sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def align(pair: TokenizerPair, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """How both tokenizers cut each text: a row each of its numbers of first and second tokens, groups
    and links; its groups as written; and the id pair (``a * size of b + b``) of every link."""
    (a, n_a), (b, n_b) = pair.encode(texts)
    raw = np.frombuffer("".join(f" {t}" if t else "" for t in texts).encode(), np.uint8)
    sizes = np.array([len(t.encode()) + 1 if t else 0 for t in texts], np.int64)
    good = sizes > 0
    for ids, counts, words in ((a, n_a, pair.a), (b, n_b, pair.b)):
        good &= _within(counts, words.lengths[ids]) == sizes
    for ids, counts, words in ((a, n_a, pair.a), (b, n_b, pair.b)):
        wrong = words.spell(ids[np.repeat(good, counts)]) != raw[np.repeat(good, sizes)]
        good[good] = _within(sizes[good], wrong) == 0
    a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
    n_a, n_b = n_a * good, n_b * good
    a_ends, b_ends = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    a_starts, b_starts = a_ends - pair.a.lengths[a], b_ends - pair.b.lengths[b]
    a_cut, b_cut = np.isin(a_ends, b_ends, kind="table"), np.isin(b_ends, a_ends, kind="table")

    first = np.searchsorted(b_ends, a_starts, "right")
    links = np.searchsorted(b_starts, a_ends, "left") - first
    other = np.arange(int(links.sum())) + np.repeat(first - np.cumsum(links) + links, links)
    pairs = np.repeat(a, links) * pair.b.size + b[other]

    # All tokens in the order a group lists them, each with the separator that follows it.
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    a_before, b_before = np.append(np.flatnonzero(a_cut) + 1, 0), np.concatenate([[0], np.flatnonzero(b_cut) + 1])
    listed = np.empty(len(a) + len(b), np.int64)
    listed[np.arange(len(a)) + b_before[a_group]] = a + a_cut * pair.a.size
    listed[np.arange(len(b)) + a_before[b_group]] = b + b_cut * pair.b.size + 2 * pair.a.size
    letters = pair.shown[listed]
    ends = np.cumsum(_within(n_a + n_b, np.count_nonzero(letters, axis=1)))
    letters = letters.ravel()
    shown = letters[letters != 0].tobytes()
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    groups = [shown[s: max(s, e - 1)] for s, e in zip(starts.tolist(), ends.tolist())]
    return np.array([n_a, n_b, _within(n_a, a_cut), _within(n_a, links)]), groups, pairs


def split_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, each with a byte FF at its end, and how many each text has. Texts are cut
    at single spaces that a character other than white space follows; other white space stays in words."""
    raw = np.frombuffer(bytearray(_CUT + _CUT.join(t.encode() for t in texts) + _CUT), np.uint8)
    ends = np.flatnonzero(raw == _CUT[0])[1:]
    spaces = np.flatnonzero(raw == 0x20)
    before = raw[spaces - 1]
    spaces = spaces[(before != 0x20) & (before != _CUT[0]) & _SOLID[raw[spaces + 1]]]
    raw[spaces] = _CUT[0]
    starts = (np.flatnonzero(raw == _CUT[0]) + 1).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(raw)])
    return words.dictionary_encode(), np.diff(np.searchsorted(spaces, ends), prepend=0) + 1


class WordAligner:
    """Aligns texts as :func:`align` does, but each word only once, if the tokenizers allow it. The
    memory of known words is bounded: beyond ``most_bytes`` of them it drops those that did not recur."""

    def __init__(self, pair: TokenizerPair, most_bytes: int = 4 << 20):
        self.pair, self.most_bytes = pair, most_bytes
        self._start()
        self.by_word = pair.split_at_spaces() and self._aligns_alike()

    def _aligns_alike(self) -> bool:
        """Whether the words of the sample, aligned one by one, make up the whole."""
        (counts, groups, pairs), whole = self._align_words([_SAMPLE]), align(self.pair, [_SAMPLE])
        return np.array_equal(counts, whole[0]) and groups == whole[1] and np.array_equal(pairs, whole[2])

    def _start(self) -> None:
        self.known: dict[bytes, int] = defaultdict(count().__next__)  # numbers new words as they come
        self.size = 0
        self.seen = np.zeros(0, np.int64)  # how many batches of texts held each word
        self.counts = np.zeros((4, 0), np.int64)
        self.groups: list[bytes] = []
        self.starts = np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _add(self, words: list[bytes], counts: np.ndarray, groups: list[bytes], pairs: np.ndarray) -> None:
        self.size += sum(map(len, words))
        self.seen = np.concatenate([self.seen, np.zeros(len(words), np.int64)])
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(counts[3]) - counts[3]])
        self.counts = np.concatenate([self.counts, counts], axis=1)
        self.groups += groups
        self.pairs = np.concatenate([self.pairs, pairs])

    def _links(self, words: np.ndarray) -> np.ndarray:
        """The id pairs that these words link, one word after the other."""
        links = self.counts[3][words]
        return self.pairs[np.arange(int(links.sum())) + np.repeat(self.starts[words] - np.cumsum(links) + links, links)]

    def _forget(self) -> None:
        """Keep the words that recurred, or none if they fill more than half of the memory."""
        kept, words = np.flatnonzero(self.seen > 1), [*self.known]
        words = [words[i] for i in kept]
        held = self.counts[:, kept], [self.groups[i] for i in kept], self._links(kept)
        self._start()
        if 2 * sum(map(len, words)) <= self.most_bytes:
            for word in words:
                self.known[word]
            self._add(words, *held)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """The same as :func:`align` for these texts."""
        gc.disable()  # many small lists live for a moment; looking for cycles among them is wasted
        try:
            return self._align_words(texts) if self.by_word else align(self.pair, texts)
        finally:
            gc.enable()

    def _align_words(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        if self.size > self.most_bytes:
            self._forget()
        found, n_words = split_words(texts)
        before, distinct = len(self.known), found.dictionary.to_pylist()
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        new = [distinct[i] for i in np.flatnonzero(places >= before)]
        if new:
            self._add(new, *align(self.pair, [w[:-1].decode() for w in new]))
        self.seen[places] += 1
        words = places[found.indices.to_numpy()]
        # A text that holds a word without tokens has none itself.
        good = _within(n_words, self.counts[0][words] == 0) == 0
        words, n_words = words[np.repeat(good, n_words)], n_words * good
        each = map(self.groups.__getitem__, words.tolist())
        groups = [b";".join(islice(each, n)) for n in n_words.tolist()]
        return np.array([_within(n_words, c[words]) for c in self.counts]), groups, self._links(words)


@cache
def word_aligner(first: str, second: str) -> WordAligner:
    """The process's aligner for these tokenizer files, so tasks share its known words."""
    return WordAligner(tokenizer_pair(first, second))


_BLOCKS = (
    "block long, text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "copies long, places binary, times binary, place int, pair long, documents long"
)


def aligned_blocks(texts: DataFrame, first: str, second: str, most_bytes: int = 8 << 20) -> DataFrame:
    """Aligned texts and the id pairs of each block, from ``(text, copies)`` with distinct texts.

    A row of a text has its measures and, for each pair it holds, the pair's place in the block and
    how often the text links it. A row of a pair has its place and how many documents of the block
    hold it.
    """
    names = [c.split()[0] for c in _BLOCKS.split(", ")]
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _BLOCKS.split(", ")])

    def rows(count: int, columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[n], schema.field(n).type) if n in columns else pa.nulls(count, schema.field(n).type) for n in names],
            schema=schema,
        )

    def finish(block: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        pairs, which = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
        documents = np.zeros(len(pairs), np.int64)
        np.add.at(documents, which, np.concatenate([np.repeat(h[1], h[4]) for h in held]))
        at = 0
        for measures, copies, found, times, counts in held:
            places = which[at: at + len(found)].astype("<u4")
            at += len(found)
            cuts = np.concatenate([[0], np.cumsum(counts)])
            yield rows(len(copies), {
                **measures, "block": np.full(len(copies), block), "copies": copies,
                "places": [places[s:e].tobytes() for s, e in zip(cuts, cuts[1:])],
                "times": [times[s:e].tobytes() for s, e in zip(cuts, cuts[1:])],
            })
        for s in range(0, len(pairs), 50_000):
            some = slice(s, s + 50_000)
            yield rows(len(pairs[some]), {
                "block": np.full(len(pairs[some]), block), "place": np.arange(s, s + len(pairs[some])),
                "pair": pairs[some], "documents": documents[some],
            })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(first, second)
        span = aligner.pair.a.size * aligner.pair.b.size
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in batches_of_text(batch, most_bytes=_PART):
                measured, groups, pairs = aligner.align(part.column("text").to_pylist())
                text = np.repeat(np.arange(part.num_rows), measured[3])
                found, times = np.unique(text * span + pairs, return_counts=True)
                counts = np.bincount(found // span, minlength=part.num_rows)
                measures = dict(zip(("n_a", "n_b", "n_groups", "n_links"), measured), text_key=part.column("text_key"))
                measures["groups_sha256"] = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                held.append((measures, part.column("copies").to_numpy(), found % span, times.astype("<u4"), counts))
                size += pc.sum(pc.binary_length(part.column("text"))).as_py()
                if size >= most_bytes:
                    yield from finish(block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield from finish(block, held)

    return texts.select("text", "text_key", "copies").mapInArrow(lean(run), _BLOCKS)


def pair_counts(blocks: DataFrame, size: int) -> DataFrame:
    """``(pair, count, best)``: how many documents link an id pair, and whether no other pair of
    its first id is linked in more. ``size`` is that of the second vocabulary."""
    counts = blocks.where("pair is not null").groupBy("pair").agg(F.sum("documents").alias("count"))
    same = Window.partitionBy(F.expr(f"pair div {size}"))  # at most ``size`` rows
    return counts.withColumn("best", F.col("count") == F.max("count").over(same))


def _measure(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The measures of a block's texts that need the counts of the whole corpus."""
    count, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
    places = counts.column("place").to_numpy()
    count[places] = counts.column("count").to_numpy()
    best[places] = counts.column("best").to_numpy()
    found = [[], []]
    for at, times in zip(texts.column("places").to_pylist(), texts.column("times").to_pylist()):
        at, times = np.frombuffer(at, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
        found[0].append(int(best[at] @ times))
        found[1].append(int(count[at] @ times))
    kept = texts.select(["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return kept.append_column("n_best", pa.array(found[0], pa.int64())).append_column("count_sum", pa.array(found[1], pa.int64()))


def align_documents(docs: DataFrame, first: str, second: str, text: str = "text", most_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` without its text, with the measures of how two tokenizers cut it.

    ``n_a`` and ``n_b`` count the text's tokens, ``n_groups`` the stretches that end at the same byte
    for both, and ``n_links`` the pairs of overlapping tokens. ``count_sum`` adds up, over the
    links, how many documents of the corpus link that id pair; ``n_best`` counts the links whose
    pair is the most common one of its first id, ties included. ``groups_sha256`` is the hash of the
    groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer doesn't give back byte for byte, has no tokens:
    its measures are 0 and its hash is empty. Rows that repeat each count as a document. Columns
    that already have one of these names, or begin with ``_align``, are replaced.
    """
    added = [*_MEASURES, "groups_sha256"]
    docs = docs.drop(*added, *[c for c in docs.columns if c.startswith("_align")])
    key = F.when(F.col(text) != "", F.unhex(F.md5(F.col(text).cast("binary"))))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    named = written(docs.select(*kept, key.alias("_align_key")), "aligned-keys")
    texts = docs.where(F.col(text) != "").groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    texts = texts.withColumn("text_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    blocks = written(aligned_blocks(texts, first, second, most_bytes), "aligned-blocks")
    counts = pair_counts(blocks, tokenizer_pair(first, second).b.size)
    answers = blocks.where("pair is not null").select(F.col("block").alias("of"), "place", "pair").join(counts, "pair").drop("pair")
    measured = written(
        blocks.where("pair is null").drop("place", "pair", "documents").groupBy("block")
        .cogroup(answers.groupBy("of"))
        .applyInArrow(_measure, "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                                "groups_sha256 string, n_best long, count_sum long"),
        "aligned-texts",
    ).withColumnRenamed("text_key", "_align_key")

    # At most a thousand texts can each be in more than a thousandth of the documents.
    common = F.broadcast(measured.where(F.col("copies") * 1000 > named.count()).select("_align_key", *added))
    measured = measured.select("_align_key", *added)
    rest = named.where("_align_key is not null").join(common.select("_align_key"), "_align_key", "left_anti")
    shown = [*kept, *added]
    zeros = [F.lit(0).cast("long").alias(c) for c in _MEASURES]
    return (
        named.join(common, "_align_key").select(*shown)
        .unionByName(rest.join(measured, "_align_key").select(*shown))
        .unionByName(named.where("_align_key is null").select(*kept, *zeros, F.lit("").alias("groups_sha256")))
    )
