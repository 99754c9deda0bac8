"""Links between strings at most one edit apart (insert, delete or replace one character).

All-pairs comparison is quadratic, so links are found through deletion keys instead:

* two strings of equal length differ in at most position ``i`` exactly when deleting
  position ``i`` from both gives the same string; every string sharing the key
  ``(deleted string, i)`` is one replacement from every other, so each is linked to the
  least member of its key group (a star, never the pairs);
* a string one character shorter than another equals one of its deletions, found by an
  equi-join of deletions against the strings themselves.

The output holds at most one link per string and deletion, never all pairs of a group,
and its transitive closure equals that of the one-edit graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deletions(nodes: DataFrame, col: str = "s") -> DataFrame:
    """``(s, pos, variant)``: ``s`` with the character at ``pos`` (1-based) removed."""
    s = F.col(col)
    return nodes.select(
        s.alias("s"), F.explode(F.sequence(F.lit(1), F.length(s))).alias("pos")
    ).select(
        "s",
        "pos",
        F.concat(F.expr("substring(s, 1, pos - 1)"), F.expr("substring(s, pos + 1)")).alias("variant"),
    )


def one_edit_links(nodes: DataFrame, col: str = "s") -> DataFrame:
    """Links ``(src, dst)`` whose transitive closure joins every pair one edit apart.

    ``nodes`` holds distinct, non-empty strings in ``col``.
    """
    distinct_nodes = nodes.select(F.col(col).alias("s")).distinct()
    dels = deletions(distinct_nodes)
    # Replacement: star each (variant, pos) group on its least member.
    heads = dels.groupBy("variant", "pos").agg(F.min("s").alias("head"))
    replace = (
        dels.join(heads, ["variant", "pos"])
        .where(F.col("s") != F.col("head"))
        .select(F.col("s").alias("src"), F.col("head").alias("dst"))
    )
    # Insertion / deletion: a deletion of a longer string equals a shorter string.
    shorter = distinct_nodes.select(F.col("s").alias("variant"))
    insert = dels.join(shorter, "variant").select(F.col("s").alias("src"), F.col("variant").alias("dst"))
    return replace.unionByName(insert).distinct()
