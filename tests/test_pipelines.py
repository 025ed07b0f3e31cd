"""The daily pipeline: ingest, promotion, reruns and failure rules."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from tracklake.functions.control import item_count
from tracklake.jobs import lake as jobs
from tracklake.jobs.landing import LANDING_RUN_AT, documents_at, landing_files
from tracklake.operators.merge import AmbiguousMergeError
from tracklake.operators.nested import flatten_tracks
from tracklake.plans.daily import daily_refresh
from tracklake.plans.promote import DUPLICATE_SOURCE_KEYS_SQL, PROMOTE_SILVER_SQL, promote_silver
from tracklake.schemas import silver_schema
from tracklake.sources.tables import read_table


def test_promote_silver_matches_merge_definition(spark, sf001):
    assert_same(jobs.promote_silver_job(spark, sf001), duck(sf001), PROMOTE_SILVER_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_duplicate_source_keys_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(jobs.duplicate_source_keys_job(spark, tables_dir), duck(tables_dir), DUPLICATE_SOURCE_KEYS_SQL)


def test_failed_upsert_changes_nothing_and_keeps_rows_pending(spark, odd):
    lake = jobs.stage_lake(spark, odd, "fails")
    before_s = rows_of_spark(jobs.read_silver(spark, lake))
    before_b = rows_of_spark(jobs.read_bronze(spark, lake))
    assert not jobs.duplicate_source_keys_job(spark, odd).isEmpty()
    with pytest.raises(AmbiguousMergeError):
        promote_silver(spark, lake, jobs.MARKER_AT)
    assert rows_of_spark(jobs.read_silver(spark, lake)) == before_s
    assert rows_of_spark(jobs.read_bronze(spark, lake)) == before_b


def test_ingest_adds_the_runs_documents_and_keeps_old_rows(spark, sf001):
    out = jobs.ingest_bronze_job(spark, sf001)
    given = spark.read.parquet(os.path.join(sf001, "playlist_bronze.parquet"))
    docs = documents_at(spark, sf001)
    assert out.where(F.col("partition") != "20230520").count() == given.count()
    new = out.where(F.col("partition") == "20230520")
    assert new.count() == docs.count()
    assert new.where(F.col("datesilver").isNotNull()).count() == 0
    assert sorted(r.file_name for r in new.collect()) == sorted(r.file_path for r in docs.collect())


def test_daily_refresh_promotes_everything_once(spark, sf001):
    lake = jobs.stage_lake(spark, sf001, "daily")
    files = landing_files(spark, sf001)
    daily_refresh(spark, lake, files, LANDING_RUN_AT)
    bronze_after = jobs.read_bronze(spark, lake)
    silver_after = jobs.read_silver(spark, lake)
    pending = bronze_after.where(F.col("datesilver").isNull())
    # Only pending rows without items (nothing to promote) may stay pending.
    assert pending.where(F.coalesce(item_count(), F.lit(0)) > 0).count() == 0
    new_day = silver_after.where(F.col("partition") == "20230520")
    assert new_day.count() == flatten_tracks(bronze_after.where(F.col("partition") == "20230520")).count()
    # Rerunning the same day leaves silver as it is.
    daily_refresh(spark, lake, files, LANDING_RUN_AT)
    assert rows_of_spark(jobs.read_silver(spark, lake)) == rows_of_spark(silver_after)


def test_create_missing_tables_builds_both(spark, sf001):
    out = jobs.create_missing_tables_job(spark, sf001)
    docs = documents_at(spark, sf001).withColumn("partition", F.lit("20230520"))
    assert rows_of_spark(out) == rows_of_spark(flatten_tracks(docs))


def test_run_date_stamps_sao_paulo_date(spark, scratch):
    from tracklake.functions.control import load_date

    assert load_date(datetime(2023, 5, 8, 2, 59, 59, tzinfo=timezone.utc)) == "20230507"
    assert load_date(datetime(2023, 5, 8, 3, 0, 0, tzinfo=timezone.utc)) == "20230508"


def test_load_append_doubles_on_rerun(spark, sf001, scratch):
    from tracklake.plans.daily import load_append

    files = landing_files(spark, sf001)
    b, s = os.path.join(scratch, "b"), os.path.join(scratch, "s")
    load_append(spark, b, s, files, LANDING_RUN_AT, "America/Sao_Paulo")
    once = read_table(spark, s, silver_schema()).count()
    load_append(spark, b, s, files, LANDING_RUN_AT, "America/Sao_Paulo")
    assert read_table(spark, s, silver_schema()).count() == 2 * once
    assert "datesilver" not in read_table(spark, b, partition_by=()).columns


def test_promotion_of_empty_playlists_writes_nothing(spark, sf001, scratch):
    from tracklake.plans.lake import Lake
    from tracklake.sources.tables import overwrite

    lake = Lake.at(os.path.join(scratch, "lake"))
    given = spark.read.parquet(os.path.join(sf001, "playlist_bronze.parquet"))
    # Made-up pending rows: real documents whose item lists were emptied.
    emptied = given.where(F.col("datesilver").isNull()).limit(3).withColumn(
        "tracks", F.struct(F.col("tracks.href").alias("href"), F.expr("slice(tracks.items, 1, 0)").alias("items"))
    )
    overwrite(emptied, lake.bronze, ("partition",))
    overwrite(spark.read.parquet(os.path.join(sf001, "track_silver.parquet")), lake.silver, ("partition",))
    before = rows_of_spark(jobs.read_silver(spark, lake))
    stats = promote_silver(spark, lake, jobs.MARKER_AT)
    assert stats["n_rows"] == 0 and stats["n_pending"] == 3
    assert rows_of_spark(jobs.read_silver(spark, lake)) == before
    assert jobs.read_bronze(spark, lake).where(F.col("datesilver").isNull()).count() == 3
