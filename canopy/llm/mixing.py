"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.shared import written

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0, source: str = "source"
) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn. The total size is
    shared by weight; no target exceeds ``max_repeats`` times its source's size, and what is
    above is shared again by weight among the others. That fixed point is found in one pass:
    with sources sorted by the level (target per weight) at which they reach their limit,
    the first ``k`` are at their limit, where ``k`` is the least number for which the level
    of the rest stays below all of their limits. Windows run over one row per source.
    """
    totals = sizes.groupBy(F.col(source).alias("source")).agg(F.sum("size").cast("long").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights)))
    limited = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = limited.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        / F.sum("weight").over(onward),
    ).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    shared = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("limit"), F.coalesce(shared["level"] * F.col("weight"), F.col("limit"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3.0,
    seeds: int = 16,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """The columns of ``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and
    ``mix_copies``.

    A source's repetition rate is its target over its size. Each document is taken
    floor(rate) times, plus once more with the fraction's probability, drawn from a seeded
    hash of its key, so reruns agree and no executor loss changes the draw. Of ``seeds``
    seeds, each source uses the one that brings its total nearest to the target: a few long
    documents can turn a single draw far off. Documents with equal keys share a draw. Null sources form a source of their own; a source without
    words has rate 0. Other columns of ``docs`` keep their names and values; columns that
    already have one of the four names are replaced.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    # Written tables have a known size, so Spark broadcasts them only while they are small.
    targets = written(
        source_targets(docs.select(F.col(source), size.alias("size")), weights, max_repeats, source).select(
            F.col("source").alias("_mix_source"), F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
        ),
        "mix-targets",
    )
    rate = F.coalesce(F.try_divide(F.col("mix_target"), F.col("mix_source_size")), F.lit(0.0))

    def copies(seed: Column) -> Column:
        draw = F.pmod(F.xxhash64(seed, F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")

    sized = docs.withColumn("mix_size", size)
    rated = sized.join(targets, sized[source].eqNullSafe(F.col("_mix_source")))
    taken = [F.sum(F.col("mix_size") * copies(F.lit(s))) for s in range(seeds)]
    best = rated.groupBy(F.col("_mix_source").alias("_seed_source")).agg(
        F.array_min(F.array(*[
            F.struct(F.abs(total - F.first("mix_target")).alias("off"), F.lit(s).alias("seed"))
            for s, total in enumerate(taken)
        ]))["seed"].alias("_mix_seed")
    )
    return (
        rated.join(written(best, "mix-seeds"), F.col("_mix_source").eqNullSafe(F.col("_seed_source")))
        .withColumn("mix_copies", copies(F.col("_mix_seed")))
        .drop("_mix_source", "_seed_source", "_mix_seed")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per taken copy, without the ``mix_`` columns."""
    kept = [F.col(f"`{c}`") for c in mixed.columns if not c.startswith("mix_")]
    return mixed.where("mix_copies > 0").select(
        *kept, F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("mix_copy")
    ).drop("mix_copy")
