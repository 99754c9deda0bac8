"""Session settings suited to the jobs of this library, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and coalesces small
# shuffle partitions at runtime, and splits skewed join partitions; UTC keeps dates and
# weeks independent of the machine's zone. Batch jobs serve no web page.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "canopy", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block, look up input files given by path in a few tasks per core.

    By default Spark starts a task for each of up to 10,000 paths, and starting it takes far
    longer than looking up its one file.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``) or the context; jobs that must cut
    lineage or keep state write there. Raises if none is configured, because a
    machine-local fallback would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location"
        )
    sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no other run uses, for a job's own tables."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
