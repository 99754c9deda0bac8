"""Stream sources and the result tables shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import checkpoint_dir


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in folder ``source`` as they appear.

    ``source`` may hold one file ``<name>.parquet`` or a folder of that name with many
    files; new files are picked up in arrival order.
    """
    path = os.path.join(source, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        # A table kept as one file: watch its folder for that file name only.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    return reader.parquet(path)


def state_folder(spark: SparkSession, job: str, source: str, state: str | None = None) -> str:
    """The folder holding a job's checkpoint and result tables: ``state`` when given, else
    a folder under the shared checkpoint folder named for the job and its source, so a
    rerun over the same source resumes instead of starting over."""
    if state:
        return state
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), "streams", f"{job}-{tag}")


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Write a micro-batch's rows into its own partitions of the table at ``path``.

    Files appear when the write commits. A replayed batch overwrites what it wrote before and
    nothing else, so a crash at any point costs no rows of other batches.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows whose keys changed in a micro-batch; see :func:`latest_rows`."""
    write_batch(changes.withColumn("batch", F.lit(batch_id).cast("long")), path, ["batch"])


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: for each key its row from the latest batch that changed it."""
    changes = read_table_or_empty(spark, path, f"{schema}, batch long")
    columns = [c for c in changes.columns if c != "batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in columns])


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream over all data available now and wait until it has processed it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
