"""Files in the folder that all executors and the driver share, and work on sorted runs."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Fails when the session names none: a machine-local folder would not be seen by the other
    executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, no lineage to redo."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """Number of partitions that the session sizes its shuffles to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lean(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``step`` for ``mapInArrow``, which gives its memory back to the system at the end of a task.
    Python workers wait for further tasks, and would keep it beside the executor's own."""

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return run


def continues(table: pa.Table) -> bool:
    """Whether the first run of a table from :func:`sorted_runs` began in the one before."""
    return b"continues" in (table.schema.metadata or {})


def goes_on(table: pa.Table) -> bool:
    """Whether the last run of a table from :func:`sorted_runs` was too long and goes on."""
    return b"goes on" in (table.schema.metadata or {})


def sorted_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str], longest: int | None = None
) -> Iterator[pa.Table]:
    """Cut a partition sorted by ``keys`` into tables that hold whole runs of equal keys.

    A table holds many runs; only a run that crosses batches is carried over. With ``longest``,
    a run of more rows comes in several tables, each beginning with the last row of the one
    before, marked as :func:`continues` and :func:`goes_on` tell.
    """
    import numpy as np

    held: list[pa.RecordBatch] = []
    last, mark = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        first = tuple(c[0] for c in columns)
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = np.flatnonzero(change)
        if held and first != last:
            yield pa.Table.from_batches(held).replace_schema_metadata(mark)
            held, mark = [], None
        if len(cuts):
            cut = int(cuts[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).replace_schema_metadata(mark)
            held, mark = [batch.slice(cut)], None
        else:
            held.append(batch)
        if longest and sum(b.num_rows for b in held) > longest:
            yield pa.Table.from_batches(held).replace_schema_metadata({**(mark or {}), "goes on": ""})
            held, mark = [held[-1].slice(held[-1].num_rows - 1)], {"continues": ""}
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held).replace_schema_metadata(mark)
