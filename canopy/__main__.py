"""Run one job from the command line and write or show its result.

    python -m canopy top_parks --source /data/treatments --param year=2016 --param k=10 \\
        --out /data/reports/top_parks --format csv

Jobs are the functions of ``canopy.plans`` and ``canopy.streaming`` that take
``(spark, source, ...)``; ``--param name=value`` passes keyword parameters (integers are
converted). Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from canopy.plans import csv_jobs, deliveries, park_counts, records, registry, sketches
from canopy.session import build_session
from canopy.streaming import parks as stream_parks
from canopy.streaming import weekly as stream_weekly

MODULES = (park_counts, records, sketches, registry, deliveries, csv_jobs, stream_parks, stream_weekly)


def jobs() -> dict:
    """Every public function of the job modules whose first two parameters are (spark, source)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="canopy", description="Run a canopy job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--source", required=True, help="folder holding the tables as Parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    parser.add_argument("--out", help="output path; omit to print rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument(
        "--checkpoint-dir", help="shared folder for checkpoints and stream state, when the cluster names none"
    )
    args = parser.parse_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.source, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("overwrite").format(args.format).option("header", True).save(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
