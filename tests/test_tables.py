"""Table storage operations: appends, overwrites, partition replacement, deletes, compaction."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tracklake.schemas import silver_schema
from tracklake.sources import tables


def silver_table(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "track_silver.parquet"))


def test_append_rejects_a_different_schema(spark, sf001, scratch):
    path = os.path.join(scratch, "t")
    batch = silver_table(spark, sf001).where(F.col("partition") == "20230507")
    tables.append(batch, path)
    with pytest.raises(tables.SchemaMismatchError):
        tables.append(batch.withColumn("duration_ms", F.col("duration_ms").cast("string")), path)
    with pytest.raises(tables.SchemaMismatchError):
        tables.append(batch.withColumn("extra", F.lit(1)), path)
    assert tables.read_table(spark, path, silver_schema(), partition_by=()).count() == batch.count()


def test_partition_values_read_back_as_strings(spark, sf001, scratch):
    path = os.path.join(scratch, "p")
    tables.append(silver_table(spark, sf001), path, ("partition",))
    assert dict(tables.read_table(spark, path).dtypes)["partition"] == "string"
    dirs = {d for d in os.listdir(path) if d.startswith("partition=")}
    assert dirs == {f"partition={p}" for p in tables.partitions_of(silver_table(spark, sf001))}


def test_replace_partitions_leaves_other_partitions_files_untouched(spark, sf001, scratch):
    path = os.path.join(scratch, "r")
    tables.overwrite(silver_table(spark, sf001), path, ("partition",))
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("partition=")}
    table = tables.read_table(spark, path, silver_schema())
    batch = tables.only_partitions(table, ["20230510"]).withColumn("popularity_track", F.col("popularity_track") + 1)
    tables.replace_partitions(batch, path)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("partition=")}
    assert {d for d in after if after[d] != before[d]} == {"partition=20230510"}
    with pytest.raises(tables.UnsafeWriteError):
        tables.replace_partitions(batch, os.path.join(scratch, "flat"), ())


def test_overwrite_refuses_to_read_its_own_target(spark, sf001, scratch):
    path = os.path.join(scratch, "o")
    tables.overwrite(silver_table(spark, sf001), path, ("partition",))
    with pytest.raises(tables.UnsafeWriteError):
        tables.overwrite(tables.read_table(spark, path, silver_schema()), path, ("partition",))
    assert tables.read_table(spark, path, silver_schema()).count() == silver_table(spark, sf001).count()


def test_delete_all_keeps_the_schema(spark, sf001, scratch):
    path = os.path.join(scratch, "d")
    tables.overwrite(silver_table(spark, sf001), path, ("partition",))
    tables.delete_all(spark, path, silver_schema(), ("partition",))
    empty = tables.read_table(spark, path, silver_schema())
    assert empty.count() == 0 and empty.schema == silver_schema()


def test_compaction_keeps_rows_and_cuts_files(spark, odd, scratch):
    path = os.path.join(scratch, "c")
    s = silver_table(spark, odd)
    for day in tables.partitions_of(s):
        s.where(F.col("partition") == day).repartition(6).write.mode("append").partitionBy("partition").parquet(path)
    before = rows_of_spark(tables.read_table(spark, path, silver_schema()))
    compacted = tables.compact(spark, path, silver_schema())
    assert compacted == tables.partitions_of(s)
    assert rows_of_spark(tables.read_table(spark, path, silver_schema())) == before
    for day in compacted:
        assert len(glob.glob(os.path.join(path, f"partition={day}", "*.parquet"))) <= 2
    assert tables.compact(spark, path, silver_schema(), max_files=2) == []


def test_checksum_tells_multisets_apart(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k int, v string")
    c = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    assert tables.checksum(a) == tables.checksum(b)
    assert tables.checksum(a) != tables.checksum(c)


def test_retention_drops_old_partitions_and_leaves_the_rest_untouched(spark, sf001, scratch):
    path = os.path.join(scratch, "ret")
    tables.overwrite(silver_table(spark, sf001), path, ("partition",))
    listing = lambda: {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path)
                       if d.startswith("partition=") and glob.glob(os.path.join(path, d, "*.parquet"))}
    before = listing()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS retention_test LOCATION '{os.path.join(scratch, 'db')}'")
    tables.register_table(spark, "retention_test.tracks", path, silver_schema())
    dropped = tables.delete_partitions_before(spark, "retention_test.tracks", "20230511")
    after = listing()
    assert dropped == [p for p in tables.partitions_of(silver_table(spark, sf001)) if p < "20230511"]
    assert set(after) == {d for d in before if d >= "partition=20230511"}
    assert all(after[d] == before[d] for d in after)
    spark.sql("DROP DATABASE retention_test CASCADE")


def test_table_compaction_moves_partitions_in_one_step(spark, sf001, scratch):
    silver = spark.read.parquet(os.path.join(sf001, "track_silver.parquet"))
    path = os.path.join(scratch, "by-name")
    silver.repartition(4).write.partitionBy("partition").parquet(path)
    tables.register_table(spark, "compaction_test", path, silver_schema())
    before, reader = tables.checksum(spark.table("compaction_test")), spark.table("compaction_test")
    days = tables.compact_table(spark, "compaction_test", os.path.join(scratch, "new"))
    assert days == tables.partitions_of(silver)
    # A query planned before still finds its files; a new one finds the same rows in one file a day.
    assert tables.checksum(reader) == before == tables.checksum(spark.table("compaction_test"))
    assert tables.compact_table(spark, "compaction_test", os.path.join(scratch, "newer")) == []
    spark.sql("DROP TABLE compaction_test")


def test_more_load_dates_than_open_files_lose_no_row(spark, scratch):
    from tracklake.sources.tables import OPEN_PARTITIONS, overwrite, read_table

    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    dates = OPEN_PARTITIONS + 5
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", f"cast(id % {dates} as string) as partition")
    overwrite(rows, scratch + "/t", ("partition",))
    assert sorted(map(tuple, read_table(spark, scratch + "/t").collect())) == [(n, str(n % dates)) for n in range(1000)]
    assert spark.conf.get(setting) == before


def test_reconciliation_sends_no_day_to_one_task(spark, sf001):
    from tracklake.jobs.reports import bronze_silver_reconciliation_job

    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = bronze_silver_reconciliation_job(spark, sf001)._jdf.queryExecution().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin [partition" in plan
