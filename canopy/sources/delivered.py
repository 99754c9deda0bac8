"""Read contractors' delivered CSV files, each decoded with the encoding its manifest names.

Readers:

* ``read_delivered_csv`` uses Spark's CSV source, one read per encoding, with
  ``multiLine`` so quoted fields may hold line breaks (a file is then read by one task;
  delivered files are small, so parallelism comes from the number of files).
* ``read_delivered_lines`` reads the files as text blocks, decodes them and numbers the
  physical lines, for jobs that must report where a record sits in its file.
* ``read_delivered_records`` gives the CSV source's rows from those numbered lines, so a
  very large file is split over many tasks.

The files to read come as a DataFrame of ``path, encoding, file_name`` built from the
manifest; its paths are collected to plan the reads, as Spark lists input files on the
driver for any file source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.plans.deliveries import HEADER_FIELDS
from canopy.session import few_listing_tasks

STRING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HEADER_FIELDS])
MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def campaign_files(manifest: DataFrame, folder: str, year: int | None = None) -> DataFrame:
    """``(path, encoding, file_name)`` of manifest files stored directly in ``folder``."""
    m = manifest if year is None else manifest.where(F.col("campaign_year") == year)
    return m.select(
        F.concat(F.lit(folder.rstrip("/") + "/"), F.col("file_name")).alias("path"), "encoding", "file_name"
    )


def archive_files(manifest: DataFrame, root: str) -> DataFrame:
    """``(path, encoding, file_name)`` of manifest files stored as ``<root>/<year>/<file>``."""
    return manifest.select(
        F.concat_ws("/", F.lit(root.rstrip("/")), F.col("campaign_year").cast("string"), F.col("file_name")).alias(
            "path"
        ),
        "encoding",
        "file_name",
    )


def _paths_by_encoding(files: DataFrame) -> dict[str, list[str]]:
    """File paths grouped by encoding: file-level metadata, one row per file."""
    out: dict[str, list[str]] = {}
    for row in files.select("path", "encoding").collect():
        out.setdefault(row["encoding"], []).append(row["path"])
    return out


def read_delivered_csv(
    spark: SparkSession,
    files: DataFrame,
    mode: str = "PERMISSIVE",
    schema: T.StructType = STRING_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Read delivered files into ``file_name`` plus the header's columns, as strings.

    Line 1 of each file is its header and is checked against the schema's names (a
    leading byte-order mark is ignored), so a file with its columns in another order
    fails instead of being read by position; later lines are records, repeated headers
    included; blank lines are skipped; fields may be quoted with ``""`` for a quote;
    empty fields are NULL; a final ``\\r`` ends the line. ``PERMISSIVE`` pads short
    records with NULLs and cuts long ones; ``DROPMALFORMED`` drops records whose field
    count differs from the header's; ``FAILFAST`` fails on the first such record. Column
    pruning is turned off for the read so the latter two modes check every record by all
    of its fields, whichever columns a later query uses.
    """
    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    parts = []
    for encoding, paths in sorted(_paths_by_encoding(files).items()):
        reader = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("encoding", encoding)
            .option("mode", mode)
            .option("columnPruning", mode == "PERMISSIVE")
        )
        with few_listing_tasks(spark):
            df = reader.csv(paths)
        parts.append(df.select(F.col("_metadata.file_name").alias("file_name"), *schema.fieldNames()))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType())] + schema.fields))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_delivered_lines(spark: SparkSession, files: DataFrame, name: str = "file_name") -> DataFrame:
    """``(file_name, line_no, line)``: each file's decoded physical lines, numbered from 1.

    With ``name="file_path"``, ``file_name`` holds whole paths, for folders where names repeat.

    Files are read with the text source split at ``\n`` only, so a final ``\r`` stays on
    its line and large files split into blocks read by many tasks. The text source keeps
    a line's bytes as they are; cast back to binary they are decoded with the file's
    encoding. Within a block, rows keep file order, so a line's number is its position in
    its block plus the line count of the file's earlier blocks (a running sum over one row
    per block).
    """
    parts = []
    for encoding, paths in sorted(_paths_by_encoding(files).items()):
        with few_listing_tasks(spark):
            raw = spark.read.option("lineSep", "\n").text(paths)
        parts.append(
            raw.select(
                F.col(f"_metadata.{name}").alias("file_name"),
                F.col("_metadata.file_path").alias("_path"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_id"),
                F.decode(F.col("value").cast("binary"), encoding).alias("line"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    blocks = lines.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    return lines.join(blocks, ["_path", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


# A decimal number as files write it; a cast alone would also take "20.5d" and "NaN".
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def pinned_types(df: DataFrame, columns: Sequence[str], pinned: Sequence[str]) -> dict[str, str]:
    """Infer a type per column from all its non-NULL values: bigint, double or string.

    A column is bigint when every value is an optionally signed integer in 64-bit range,
    double when every value is a decimal number, else string. Pinned columns stay string.
    One aggregate over the data answers every column at once.
    """
    integer = r"^[+-]?[0-9]+$"
    probes = []
    todo = [c for c in columns if c not in pinned]
    for c in todo:
        v = F.col(c)
        is_int = v.isNull() | (v.rlike(integer) & F.expr(f"try_cast(`{c}` as bigint)").isNotNull())
        is_num = v.isNull() | (v.rlike(DECIMAL) & F.expr(f"try_cast(`{c}` as double)").isNotNull())
        probes += [F.bool_and(is_int).alias(f"{c}__int"), F.bool_and(is_num).alias(f"{c}__num")]
    types = {c: "string" for c in columns}
    if probes:
        row = df.agg(*probes).first()
        for c in todo:
            if row[f"{c}__int"] is not False:
                types[c] = "bigint"
            elif row[f"{c}__num"] is not False:
                types[c] = "double"
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert string columns to the given types exactly (values already checked)."""
    return df.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types and types[c] != "string" else F.col(c) for c in df.columns]
    )


def read_delivered_records(spark: SparkSession, files: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """The rows ``read_delivered_csv`` gives, read as numbered lines so files split.

    Each file's line 1 must be the header (else the job fails). Lines are rebuilt into
    records over file segments (quoted fields may hold line breaks), the header record is
    skipped, blank lines are skipped,
    and later records are parsed into the header's ten fields: padded with NULLs or cut in
    ``PERMISSIVE`` mode, dropped when they have another field count (or an unclosed
    quote) in ``DROPMALFORMED`` mode, and failing the job in ``FAILFAST`` mode. Unlike the
    CSV source with ``multiLine``, a large file is read by many tasks.
    """
    from canopy.functions import csvline as C
    from canopy.operators.csvrecords import assemble_records

    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    lines = read_delivered_lines(spark, files)
    # Each file's line 1 must name the header's fields in order (a byte-order mark aside).
    expected = ",".join(HEADER_FIELDS)
    lines = lines.where(
        F.when(
            (F.col("line_no") == 1) & (C.header_form("line") != F.lit(expected)),
            F.raise_error(F.concat(F.lit("unexpected header in "), F.col("file_name"))),
        ).isNull()
    )
    recs = assemble_records(lines).where((F.col("first_line_no") > 1) & (F.col("text") != ""))
    unclosed = C.is_unclosed("text")
    values = F.when(~unclosed, C.fields("text"))
    parsed = recs.select("file_name", values.alias("_f"))
    malformed = F.col("_f").isNull() | (F.size("_f") != len(HEADER_FIELDS))
    if mode == "DROPMALFORMED":
        parsed = parsed.where(~malformed)
    elif mode == "FAILFAST":
        parsed = parsed.where(
            F.when(malformed, F.raise_error(F.lit("malformed CSV record: field count differs from the header"))).isNull()
        )
    return parsed.select(
        "file_name", *[C.field_at(F.col("_f"), i).alias(c) for i, c in enumerate(HEADER_FIELDS)]
    )
