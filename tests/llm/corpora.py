"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that clash with names the operators use for themselves.
CLASHING = (
    "key", "id", "set_id", "text_id", "ids", "slot", "score", "size", "target", "kept_text", "n_words", "mix_size",
    "mix_copies", "copies", "start", "token", "sign", "change", "is_next", "range", "group", "component", "node", "_repeat_id",
)


def words(rng: random.Random, count: int) -> list[str]:
    return [rng.choice("The river Bank, of slow light and cold water runs by old stone walls ünder".split()) + rng.choice(["", "", "s", "ed", "1"]) for _ in range(count)]


def corpus(seed: int = 5) -> list[tuple]:
    """Copies, near copies, shared passages, and odd rows: null, empty, blank and short texts,
    one long text, repeated rows and keys, and a null key."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    texts: list[str | None] = []
    for n in range(40):
        own = words(rng, rng.randint(1, 160))
        if n % 5 == 0:
            at = rng.randrange(len(own))
            own[at:at] = passage
        texts.append(rng.choice([" ", "\n", " \t "]).join(own))
    for n in range(12):  # near copies of a few texts, from hardly changed to quite different
        near = texts[n % 3 + 1].split() + words(rng, 30)
        for _ in range(n):
            near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [texts[4], texts[4].upper(), None, "", " \n\t ", "one two", "One  Two", "one", "spin " * 90, "a b \x1cć É"]
    texts.append(" ".join(words(rng, 9000)))
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["web", "web", "books", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[8], (9, "another text under a key that repeats", "en", "web", 37), (None, texts[2], "en", "web", 1)]


def table(spark, rows, clashing: bool = False):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({c: F.lit("x") for c in CLASHING}) if clashing else df


def order(row):
    return tuple((v is not None, v) if not isinstance(v, float) else (True, v) for v in row)
