"""Text reports: unquoted delimited lines, numbered in order and written as text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_line(columns: Sequence[str | Column], sep: str = ",") -> Column:
    """Join cells as text with ``sep``; no quoting, a NULL cell renders as an empty field.

    Names may hold commas, so such a line is not valid CSV: a reader of a ``key,count``
    line splits at its last comma.
    """
    cells = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
        for c in columns
    ]
    return F.concat_ws(sep, *cells)


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "line_no") -> DataFrame:
    """Add consecutive numbers from 1 in the given order, without a single-task window.

    The rows are range-partitioned on the order and sorted within partitions, then
    checkpointed to the session's checkpoint folder, which fixes each row's partition and
    position. ``monotonically_increasing_id`` then encodes both (partition in the upper
    bits, position in the lower 33), a running sum over the per-partition counts (one row
    per partition, so safe to broadcast) gives each partition its offset, and the number is
    offset plus position. Nothing is computed twice and no task sees more than its range.
    """
    from canopy.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint()
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_id", mid).select(
        "*",
        F.shiftright("_id", 33).alias("_part"),
        (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_pos"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_id", "_part", "_pos", "_offset")
    )


def report_lines(df: DataFrame, columns: Sequence[str], order: Sequence[str], sep: str = ",") -> DataFrame:
    """``(line_no, line)``: each row rendered as an unquoted line, numbered in ``order``."""
    rendered = df.select(*order, render_line(columns, sep).alias("line"))
    numbered = number_rows(rendered, order)
    return numbered.select("line_no", "line").orderBy("line_no")


def write_report(lines: DataFrame, path: str, line_col: str = "line", order_col: str | None = "line_no") -> None:
    """Write lines as UTF-8 text, ``\\n`` after each, replacing earlier output at ``path``.

    After a global sort the part files hold consecutive ranges, so reading them in
    file-name order gives the lines in order; no single-task coalesce is needed.
    """
    out = lines.orderBy(order_col) if order_col else lines
    out.select(F.col(line_col).cast("string").alias("value")).write.mode("overwrite").text(path)
