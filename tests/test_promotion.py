"""Promotions that meet new fields, late rows and interruptions lose nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tracklake.jobs import lake as jobs
from tracklake.jobs.landing import landing_files
from tracklake.operators.nested import flatten_tracks
from tracklake.plans.lake import Lake, stored_bronze_schema, stored_silver_schema
from tracklake.plans.promote import promote_batch, promote_silver
from tracklake.plans.upkeep import compact_silver
from tracklake.sources.schema_evolution import document_texts, inferred_schema, schema_by_items
from tracklake.sources.tables import append, overwrite, read_table


class Stopped(Exception):
    """Stands for a crash."""


def stop_at(stage: str):
    def notify(reached: str) -> None:
        if reached == stage:
            raise Stopped(stage)
    return notify


def album_popularities(spark, lake):
    bronze = read_table(spark, lake.bronze, stored_bronze_schema(spark, lake))
    items = bronze.select("partition", F.explode("tracks.items").alias("i"))
    return rows_of_spark(items.select("partition", "i.track.album.popularity").where("popularity is not null"))


def test_daily_refresh_with_new_fields_equals_the_plain_one_otherwise(spark, sf001):
    wide = jobs.daily_refresh_new_album_fields_job(spark, sf001)
    assert rows_of_spark(wide.drop("popularity_album")) == rows_of_spark(jobs.daily_refresh_job(spark, sf001))


def test_documents_read_by_items_show_the_same_fields(spark, sf001):
    files = landing_files(spark, sf001)
    whole, parts = inferred_schema(files), schema_by_items(document_texts(files))
    assert parts["tracks"].dataType["items"].dataType == whole["tracks"].dataType["items"].dataType
    assert set(parts.fieldNames()) == set(whole.fieldNames())


@pytest.mark.parametrize("upkeep", [None, compact_silver])
def test_a_batch_after_an_interrupted_promotion_keeps_its_rows(spark, sf001, upkeep):
    lake = jobs.stage_lake(spark, sf001, "interrupted")
    with pytest.raises(Stopped):
        promote_silver(spark, lake, jobs.MARKER_AT, on_stage=stop_at("published"))
    if upkeep:
        upkeep(spark, lake)
    schema = stored_bronze_schema(spark, lake)
    # A made-up playlist: an existing document under a new id, on the same load date.
    new = read_table(spark, lake.bronze, schema).where("partition = '20230519' and size(tracks.items) > 2").limit(1).select(
        *[F.lit("made-up-playlist").alias(c) if c == "id" else F.lit(None).cast("timestamp").alias(c) if c == "datesilver"
          else F.col(c) for c in schema.fieldNames()]).checkpoint()
    append(new, lake.bronze, ("partition",))
    promote_batch(spark, lake, new, "made-up-batch", jobs.MARKER_AT)
    promote_silver(spark, lake, jobs.MARKER_AT)
    silver = jobs.read_silver(spark, lake)
    assert silver.where("id_playlist = 'made-up-playlist'").count() == new.select(F.size("tracks.items")).first()[0]
    rest = silver.where("id_playlist is distinct from 'made-up-playlist'")
    assert rows_of_spark(rest) == rows_of_spark(jobs.promote_silver_job(spark, sf001))


def test_new_rows_are_appended_and_a_stopped_append_is_not_doubled(spark, scratch):
    """Made-up playlists: one day half promoted, the rest of it pending."""
    lake = Lake.at(scratch)
    bronze, silver = stored_bronze_schema(spark, lake), stored_silver_schema(spark, lake)
    docs = spark.createDataFrame([("p1", "t1", "done"), ("p2", "t2", None), (None, None, None)], "id string, track string, done string").select(
        "id", F.expr("named_struct('items', array(named_struct('track', named_struct('id', track, 'album', named_struct('id', 'a')))))").alias("tracks"),
        F.lit("20230519").alias("partition"), F.when(F.col("done").isNotNull(), F.lit(jobs.MARKER_AT)).alias("datesilver"), F.lit("f").alias("file_name"))
    rows = spark.read.schema(bronze).json(docs.toJSON())
    overwrite(rows, lake.bronze, ("partition",))
    overwrite(flatten_tracks(rows.where("datesilver is not null")).select(*silver.fieldNames()), lake.silver, ("partition",))
    files = set(jobs.read_silver(spark, lake).inputFiles())
    with pytest.raises(Stopped):
        promote_silver(spark, lake, jobs.MARKER_AT, on_stage=stop_at("published"))
    assert files < set(jobs.read_silver(spark, lake).inputFiles())
    for resumed in (1, 0):
        assert promote_silver(spark, lake, jobs.MARKER_AT)["resumed"] == resumed
        assert rows_of_spark(jobs.read_silver(spark, lake)) == rows_of_spark(flatten_tracks(rows))
    assert jobs.read_bronze(spark, lake).where("datesilver is null").isEmpty()


def test_rows_that_arrive_after_the_read_stay_pending(spark, sf001):
    lake = jobs.stage_lake(spark, sf001, "late")
    schema = stored_bronze_schema(spark, lake)
    rows = read_table(spark, lake.bronze, schema)
    # Made-up late rows: documents with a null id, one of them from a file already read.
    late = rows.where("partition = '20230519' and size(tracks.items) > 0").limit(2).select(
        *[F.lit(None).cast("string").alias(c) if c == "id" else F.lit(f"late-{c}").alias(c) if c == "file_name" else F.col(c)
          for c in schema.fieldNames()]).checkpoint()

    def arrive(stage: str) -> None:
        if stage == "published":
            append(late, lake.bronze, ("partition",))

    promote_silver(spark, lake, jobs.MARKER_AT, on_stage=arrive)
    pending = lambda: read_table(spark, lake.bronze, schema).where("datesilver is null and file_name = 'late-file_name'").count()
    assert pending() == 2
    before = jobs.read_silver(spark, lake).count()
    promote_silver(spark, lake, jobs.MARKER_AT)
    assert jobs.read_silver(spark, lake).count() == before + late.select(F.sum(F.size("tracks.items"))).first()[0]
    assert pending() == 0
