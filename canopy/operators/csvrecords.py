"""Rebuild CSV records from numbered physical lines.

A record continues onto the next line while a quoted field is open. Whether a line leaves one
open depends on whether it was entered inside one, so every line maps the state before it to
the state after it. Most lines, those without a quote, keep the state; the others set it or
turn it over. The state before any line is what the last line that set it left, turned over
once for every turning line since.

Over a whole file that would put the file in one task. Instead each file is cut into segments
of ``segment_lines`` consecutive lines: states run inside a segment, for both states it may be
entered in, and the state carried in comes from one row per segment. A file of any size is
thus spread over many tasks, and only the lines of records with several lines are regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.csvline import is_unclosed, strip_cr

SEGMENT_LINES = 100_000


def assemble_records(
    lines: DataFrame,
    file_col: str = "file_name",
    no_col: str = "line_no",
    text_col: str = "line",
    segment_lines: int = SEGMENT_LINES,
) -> DataFrame:
    """``(file_name, first_line_no, last_line_no, n_lines, text)``, one row per record.

    Each line loses its final ``\\r``; the lines of a record are joined with ``\\n``.
    """
    quoted = F.col("text").contains('"')
    clean = lines.select(
        F.col(file_col).alias("file_name"),
        F.col(no_col).alias("line_no"),
        strip_cr(text_col).alias("text"),
    ).select(
        "*",
        # State after the line when entered closed, and when entered inside a quoted field.
        F.when(quoted, is_unclosed("text").cast("long")).otherwise(0).alias("_c"),
        F.when(quoted, is_unclosed(F.concat(F.lit('"'), "text")).cast("long")).otherwise(1).alias("_o"),
        F.floor((F.col("line_no") - 1) / F.lit(segment_lines)).alias("_seg"),
    )
    in_seg = Window.partitionBy("file_name", "_seg").orderBy("line_no")
    upto = in_seg.rowsBetween(Window.unboundedPreceding, 0)
    by_seg = Window.partitionBy("file_name").orderBy("_seg").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file_name").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)

    def run(rows: DataFrame, window: Window) -> DataFrame:
        turned = rows.withColumn("_turns", F.sum((F.col("_c") > F.col("_o")).cast("long")).over(window))
        fixed = F.when(F.col("_c") == F.col("_o"), F.col("_c") - F.col("_turns"))
        return turned.withColumn("_set", F.last(fixed, ignorenulls=True).over(window))

    def after(entered: Column | int) -> Column:
        return F.pmod(F.coalesce(F.col("_set"), F.lit(entered) if isinstance(entered, int) else entered) + F.col("_turns"), F.lit(2))

    # Inside a segment: the state after each line, and the last line that began a record, if
    # the segment is entered closed (0) or open (1).
    local = run(clean, upto).withColumns({"_a0": after(0), "_a1": after(1)})
    local = local.withColumns({
        "_b0": F.coalesce(F.lag("_a0").over(in_seg), F.lit(0)),
        "_b1": F.coalesce(F.lag("_a1").over(in_seg), F.lit(1)),
    })
    # One row per segment: the states it leaves and the last record begun in it.
    segs = local.groupBy("file_name", "_seg").agg(
        F.max_by("_a0", "line_no").alias("_c"), F.max_by("_a1", "line_no").alias("_o"),
        F.max(F.when(F.col("_b0") == 0, F.col("line_no"))).alias("_l0"),
        F.max(F.when(F.col("_b1") == 0, F.col("line_no"))).alias("_l1"),
    )
    segs = run(segs, by_seg).withColumn("_left", after(0))
    segs = segs.withColumn("_in", F.coalesce(F.lag("_left").over(Window.partitionBy("file_name").orderBy("_seg")), F.lit(0)))
    segs = segs.select(
        "file_name", "_seg", "_in",
        F.max(F.when(F.col("_in") == 0, F.col("_l0")).otherwise(F.col("_l1"))).over(earlier).alias("_begun"),
    )
    placed = local.join(segs, ["file_name", "_seg"]).select(
        "file_name", "line_no", "text", "_seg", "_begun",
        F.when(F.col("_in") == 0, F.col("_b0")).otherwise(F.col("_b1")).alias("_before"),
        F.when(F.col("_in") == 0, F.col("_a0")).otherwise(F.col("_a1")).alias("_after"),
    )
    begins = F.last(F.when(F.col("_before") == 0, F.col("line_no")), ignorenulls=True).over(upto)
    numbered = placed.withColumn("first_line_no", F.coalesce(begins, "_begun"))
    alone = (F.col("_before") == 0) & (F.col("_after") == 0)
    single = numbered.where(alone).select(
        "file_name", "first_line_no", F.col("line_no").alias("last_line_no"), F.lit(1).cast("long").alias("n_lines"), "text"
    )
    several = numbered.where(~alone).groupBy("file_name", "first_line_no").agg(
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
    )
    return single.unionByName(several.select(
        "file_name", "first_line_no", "last_line_no", "n_lines",
        F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"),
    ))
