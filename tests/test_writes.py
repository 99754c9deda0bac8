"""Jobs that write tables or files: reports, clean and quarantine tables, upserts."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from canopy.plans import deliveries, park_counts, records
from canopy.sources.tables import injections
from tests.conftest import data_dir


def test_park_counts_report_is_written_in_order(spark, scratch):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch, "report")
    lines = park_counts.park_counts_report_lines(spark, folder, out=out)
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*")))).decode("utf-8")
    assert text == "".join(r["line"] + "\n" for r in lines.collect())
    expected = [f"{r['park']},{r['count']}" for r in park_counts.park_record_counts(spark, folder).collect()]
    assert text.split("\n")[:-1] == expected


def test_validated_records_split_clean_and_quarantine(spark, scratch):
    folder = data_dir("sf0.01")
    clean, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    returned = records.validate_injection_records(spark, folder, scratch)
    n_clean = spark.read.parquet(clean).count()
    q = spark.read.parquet(bad)
    assert q.where(F.size("reasons") == 0).count() == 0
    distinct_lines = injections(spark, folder).select("file_name", "line_no").distinct().count()
    assert n_clean + q.count() == distinct_lines
    assert q.count() == returned.count()


def test_quarantine_tables_cover_all_data_lines(spark, scratch):
    folder = data_dir("sf0.01")
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "quarantine")
    deliveries.quarantine_malformed_lines(spark, folder, scratch)
    parsed = deliveries.parse_delivery_lines(spark, folder)
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == parsed.count()
    assert spark.read.parquet(bad).count() == parsed.where("malformed").count()


def test_merge_latest_keeps_records_without_a_year(spark, scratch):
    rows = injections(spark, data_dir("sf0.001")).limit(50).withColumn("campaign_year", F.lit(None).cast("int")).localCheckpoint()
    table = os.path.join(scratch, "current")
    later = rows.limit(1).withColumn("received_at", F.expr("received_at + interval 1000 days")).localCheckpoint()
    for updates, every in ((rows, rows), (later, rows.unionByName(later))):
        merged = records.merge_latest(spark, table, updates).collect()
        expected = records.latest_records(every).collect()
        assert expected and sorted(map(tuple, merged), key=str) == sorted(map(tuple, expected), key=str)


def test_merge_latest_upserts_by_tree_and_year(spark, scratch):
    folder = data_dir("sf0.01")
    table = os.path.join(scratch, "current")
    rows = injections(spark, folder)
    early = rows.where(F.col("received_at") < F.lit("2018-01-01").cast("timestamp"))
    late = rows.where(F.col("received_at") >= F.lit("2018-01-01").cast("timestamp"))
    records.merge_latest(spark, table, early)
    merged = records.merge_latest(spark, table, late)
    expected = records.latest_record_per_tree_year(spark, folder)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))
    # Merging the same updates again changes nothing.
    again = records.merge_latest(spark, table, late)
    assert again.count() == expected.count()


def test_merge_shares_a_large_campaign_among_tasks(spark, scratch):
    table = os.path.join(scratch, "current")
    schema = injections(spark, data_dir("sf0.001")).schema
    made = {"tree_id": "id", "campaign_year": "2016", "received_at": "timestamp_seconds(id)", "street": "sha2(string(id), 256)", "line_no": "id"}
    columns = [f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in schema]
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        merged = records.merge_latest(spark, table, spark.range(20_000).selectExpr(*columns))
        assert merged.count() == 20_000
    finally:
        for name in settings:
            spark.conf.unset(name)
    written = glob.glob(os.path.join(table, "campaign_year=2016", "buckets=1", "tree_bucket=0", "*.parquet"))
    assert len(written) > 4


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    import glob

    folder = data_dir("sf0.01")
    table = os.path.join(scratch, "current")
    rows = injections(spark, folder)
    records.merge_latest(spark, table, rows.where(F.col("campaign_year") != 2016), bucket_rows=100)
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(table, "*", "*", "*", "*.parquet"))}
    one_tree = rows.where(F.col("campaign_year") == 2015).limit(1)
    count = spark.read.parquet(table).where("campaign_year = 2015").select("buckets").first()[0]
    year, bucket = one_tree.select("campaign_year", F.pmod(F.xxhash64("tree_id"), F.lit(count))).first()
    assert count > 1
    # Another wish for the size of buckets moves no key.
    records.merge_latest(spark, table, one_tree, bucket_rows=7)
    current = spark.read.parquet(table)
    assert current.select("tree_id", "campaign_year").distinct().count() == current.count()
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(table, "*", "*", "*", "*.parquet"))}
    changed = {os.path.relpath(os.path.dirname(p), table) for p in set(after) ^ set(before)}
    changed |= {os.path.relpath(os.path.dirname(p), table) for p in after if p in before and after[p] != before[p]}
    assert changed == {f"campaign_year={year}/buckets={count}/tree_bucket={bucket}"}
