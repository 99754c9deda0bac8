"""Jobs over the raw delivered lines (``delivery_lines``) and the file manifest (``deliveries``).

Each delivered file starts with a header naming ten fields; the park is field 6 from
zero. Files may carry a byte-order mark, CRLF line ends, repeated headers, blank lines,
rows with too few or too many fields, and quoted park names holding a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import csvline as C
from canopy.operators.csvrecords import assemble_records
from canopy.session import new_folder
from canopy.sources.tables import deliveries, delivery_lines

# Header fields of a delivered file, in file order.
HEADER_FIELDS = (
    "tree_id", "campaign_year", "borough_code", "site_type", "civic_no",
    "street", "park_name", "species", "dbh_cm", "injected_on",
)
N_FIELDS = len(HEADER_FIELDS)


def with_file_header(lines: DataFrame) -> DataFrame:
    """Add ``header``: the header form of line 1 of the line's file (one row per file)."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", C.header_form("line").alias("header")
    )
    return lines.join(headers, "file_name", "left")


def strip_headers(lines: DataFrame) -> DataFrame:
    """Lines whose header form differs from their file's header; blank lines stay."""
    tagged = with_file_header(lines)
    keep = F.col("header").isNull() | (C.header_form("line") != F.col("header"))
    return tagged.where(keep).select("file_name", "line_no", "line")


def strip_repeated_headers(spark: SparkSession, source: str) -> DataFrame:
    """Every delivered line except line 1 and later copies of the file's header."""
    return strip_headers(delivery_lines(spark, source))


def is_blank(line: str = "line"):
    return C.strip_cr(line) == ""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line alone into the ten header fields, flagging malformed lines.

    Adds ``_n`` (field count) and ``_unclosed``. Malformed lines keep their first ten
    fields, padded with NULLs; an unclosed quote leaves all ten NULL.
    """
    text = C.strip_cr("line")
    parsed = lines.withColumn("_unclosed", C.is_unclosed(text)).withColumn(
        "_f", F.when(~F.col("_unclosed"), C.fields(text))
    )
    cols = [C.field_at(F.col("_f"), i).alias(name) for i, name in enumerate(HEADER_FIELDS)]
    return parsed.select(
        "*",
        *cols,
        F.coalesce(F.size("_f"), F.lit(0)).alias("_n"),
    ).withColumn("malformed", F.col("_unclosed") | (F.col("_n") != N_FIELDS))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not the file's header."""
    return strip_headers(lines).where(~is_blank())


def parse_delivery_lines(spark: SparkSession, source: str) -> DataFrame:
    """Each non-blank data line split into the ten header fields, with a malformed flag."""
    parsed = parse_lines(data_lines(delivery_lines(spark, source)))
    return parsed.select("file_name", "line_no", *HEADER_FIELDS, "malformed")


def _reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "reason",
        F.when(F.col("_unclosed"), "unclosed_quote")
        .when(F.col("_n") < N_FIELDS, "too_few_fields")
        .when(F.col("_n") > N_FIELDS, "too_many_fields"),
    )


def split_delivery_lines(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined): parsed well-formed lines, and the others with a reason."""
    parsed = _reason(parse_lines(data_lines(delivery_lines(spark, source))))
    good = parsed.where(~F.col("malformed")).select("file_name", "line_no", *HEADER_FIELDS)
    bad = parsed.where(F.col("malformed")).select("file_name", "line_no", "line", "reason")
    return good, bad


def quarantine_malformed_lines(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Set aside the delivered data lines that are not well-formed ten-field records.

    Writes the table ``<out>/quarantine``, with the reason for each line, and the parsed good
    lines to ``<out>/good`` (``out`` defaults to a new shared folder). Returns the quarantine.
    """
    out = out or new_folder(spark, "delivery-lines")
    good, bad = split_delivery_lines(spark, source)
    good.write.mode("overwrite").parquet(f"{out}/good")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{out}/quarantine")


def multiline_records(spark: SparkSession, source: str) -> DataFrame:
    """Records whose quoted field holds a line break, rebuilt from their lines."""
    recs = assemble_records(delivery_lines(spark, source))
    spanning = recs.where(F.col("n_lines") > 1)
    return spanning.select(
        "file_name",
        "first_line_no",
        "last_line_no",
        C.field_at(C.fields("text"), 6).alias("park_name"),
    ).orderBy("file_name", "first_line_no")


def delivery_file_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per delivered file: lines, blank lines, header copies, malformed lines, records, BOM."""
    tagged = with_file_header(delivery_lines(spark, source))
    blank = is_blank()
    header = F.col("header").isNotNull() & (C.header_form("line") == F.col("header"))
    parsed = parse_lines(tagged.withColumn("_blank", blank).withColumn("_header", header))
    malformed = ~F.col("_blank") & ~F.col("_header") & F.col("malformed")
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_blank")).alias("blank"),
        F.count_if(F.col("_header")).alias("headers"),
        F.count_if(malformed).alias("malformed"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(C.BOM))).alias("has_bom"),
    )
    files = deliveries(spark, source).select("file_name")
    zero = F.lit(0).cast("long")
    out = files.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("blank", zero).alias("blank"),
        F.coalesce("headers", zero).alias("headers"),
        F.coalesce("malformed", zero).alias("malformed"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
    )
    records = F.col("lines") - F.col("blank") - F.col("headers") - F.col("malformed")
    return out.select(
        "file_name", "lines", "blank", "headers", "malformed", records.alias("records"), "has_bom"
    ).orderBy("file_name")


def current_files(manifest: DataFrame) -> DataFrame:
    """Manifest rows that no other row names in ``replaces`` (the last of each chain)."""
    replaced = manifest.where(F.col("replaces").isNotNull()).select(F.col("replaces").alias("file_name"))
    return manifest.join(replaced, "file_name", "left_anti")


def current_delivery_files(spark: SparkSession, source: str) -> DataFrame:
    """The delivered files that count, after redeliveries supersede earlier files."""
    return current_files(deliveries(spark, source)).select(
        "file_name", "campaign_year", "sender", "received_at", "encoding", "line_ending", "replaces"
    ).orderBy("file_name")


def redelivery_changes(spark: SparkSession, source: str) -> DataFrame:
    """Per redelivered file and tree: added, removed, changed or same against the replaced file.

    Records are the well-formed parsed lines; a tree listed twice in one file is taken at
    its last line. Fields 1-9 are compared with NULLs equal.
    """
    pairs = deliveries(spark, source).where(F.col("replaces").isNotNull()).select("file_name", "replaces")
    involved = pairs.select("file_name").unionByName(pairs.select(F.col("replaces").alias("file_name"))).distinct()
    # Only redelivered files and the files they replace are parsed.
    lines = delivery_lines(spark, source).join(involved, "file_name", "left_semi")
    good = parse_lines(data_lines(lines)).where(~F.col("malformed")).select("file_name", "line_no", *HEADER_FIELDS)
    rest = list(HEADER_FIELDS[1:])
    last = good.groupBy("file_name", "tree_id").agg(
        F.max(F.struct("line_no", *rest)).alias("_r")
    )
    new = pairs.join(last, "file_name").select(
        F.col("file_name").alias("n_file"), F.col("replaces").alias("n_repl"),
        F.col("tree_id").alias("n_tree"), F.col("_r").alias("_new"),
    )
    old = pairs.join(last.withColumnRenamed("file_name", "replaces"), "replaces").select(
        F.col("file_name").alias("o_file"), F.col("replaces").alias("o_repl"),
        F.col("tree_id").alias("o_tree"), F.col("_r").alias("_old"),
    )
    cond = (
        (F.col("n_file") == F.col("o_file"))
        & (F.col("n_repl") == F.col("o_repl"))
        & F.col("n_tree").eqNullSafe(F.col("o_tree"))
    )
    both = new.join(old, cond, "full_outer").select(
        F.coalesce("n_file", "o_file").alias("file_name"),
        F.coalesce("n_repl", "o_repl").alias("replaces"),
        F.when(F.col("n_file").isNotNull(), F.col("n_tree")).otherwise(F.col("o_tree")).alias("tree_id"),
        "_new",
        "_old",
    )
    same = F.lit(True)
    for c in rest:
        same = same & F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}"))
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(same, "same")
        .otherwise("changed")
    )
    return both.select("file_name", "replaces", "tree_id", change.alias("change"))


def contractor_quality(spark: SparkSession, source: str, late_days: int = 30) -> DataFrame:
    """Per sender and campaign year: files, redeliveries, late files and malformed lines.

    A file is late when it arrived more than ``late_days`` days after the latest injection
    date among its well-formed records. Malformed lines are the quarantined data lines.
    Shares are over the sender's files (late, redelivered) and data lines (malformed).
    """
    from canopy.plans.ingest import parse_records, typed_records

    lines = delivery_lines(spark, source)
    parsed = _reason(parse_lines(data_lines(lines)))
    per_file_lines = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("malformed")).alias("malformed_lines")
    )
    last_injection = typed_records(parse_records(lines)).groupBy("file_name").agg(
        F.max("injected_on").alias("_last")
    )
    files = (
        deliveries(spark, source)
        .select("file_name", "sender", "campaign_year", "received_at", "replaces")
        .join(per_file_lines, "file_name", "left")
        .join(last_injection, "file_name", "left")
    )
    # Midnight UTC after the last injection day plus ``late_days``, as an instant.
    deadline = F.timestamp_seconds((F.unix_date("_last").cast("long") + F.lit(late_days + 1)) * F.lit(86_400))
    late = F.col("received_at") > deadline
    per_sender = files.groupBy("sender", "campaign_year").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("replaces").isNotNull()).alias("redeliveries"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_files"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).alias("data_lines"),
        F.coalesce(F.sum("malformed_lines"), F.lit(0)).alias("malformed_lines"),
    )
    return per_sender.select(
        "*",
        (F.col("late_files") / F.col("files")).alias("late_share"),
        (F.col("redeliveries") / F.col("files")).alias("redelivery_share"),
        F.when(F.col("data_lines") > 0, F.col("malformed_lines") / F.col("data_lines")).alias("malformed_share"),
    ).orderBy("sender", "campaign_year")


# Statements of the same results in plain SQL over the tables as views. Tests run them on
# DuckDB and compare with the DataFrame jobs.
CURRENT_DELIVERY_FILES_SQL = """
SELECT file_name, campaign_year, sender, received_at, encoding, line_ending, replaces
FROM deliveries
WHERE file_name NOT IN (SELECT replaces FROM deliveries WHERE replaces IS NOT NULL)
ORDER BY file_name"""

STRIP_REPEATED_HEADERS_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') AS form
  FROM delivery_lines),
h AS (SELECT file_name, form AS header FROM l WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.line FROM l LEFT JOIN h USING (file_name)
WHERE h.header IS NULL OR l.form <> h.header"""
