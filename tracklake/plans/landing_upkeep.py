"""Loading a day again, and clearing landing once it is loaded."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.control import load_date, processed_at, utc
from tracklake.functions.jsontext import quarantine_reason
from tracklake.operators.nested import flatten_tracks
from tracklake.plans.erase import LANDING_TABLE_DDL
from tracklake.plans.ingest import ingest_bronze, landing_batch
from tracklake.plans.lake import Lake, stored_bronze_schema, stored_document_schema, stored_silver_schema
from tracklake.plans.promote import resume_interrupted
from tracklake.plans.repair import aligned
from tracklake.plans.swaps import swap_partitions
from tracklake.schemas import PARTITION_COL, struct_type
from tracklake.sources.landing import present_at
from tracklake.sources.tables import append, only_partitions, read_table


def reload_day(spark: SparkSession, lake: Lake, landing: DataFrame, run_at: datetime, marker_at: datetime,
               on_stage: Callable[[str], None] | None = None) -> str:
    """Replace what the run's load date has in bronze and silver by what landing holds now.

    The documents count as promoted at ``marker_at``. Other load dates keep
    their files, and their pending rows stay pending. An interrupted reload
    loses no row; starting it again finishes it. Returns the load date.
    """
    resume_interrupted(spark, lake, None)
    day = load_date(run_at, lake.tz)
    bronze_schema = stored_bronze_schema(spark, lake)
    batch = landing_batch(landing, run_at, lake.tz, stored_document_schema(spark, lake))
    rows = batch.withColumn("datesilver", processed_at(utc(marker_at))).select(*bronze_schema.fieldNames())
    swap_partitions(spark, lake, lake.bronze, rows, [day], on_stage)
    loaded = only_partitions(read_table(spark, lake.bronze, bronze_schema), [day])
    silver = aligned(flatten_tracks(loaded), spark.createDataFrame([], stored_silver_schema(spark, lake)))
    swap_partitions(spark, lake, lake.silver, silver, [day], on_stage)
    return day


def clear_landing(spark: SparkSession, lake: Lake, landing: str, archive: str, quarantine: str, run_at: datetime,
                  on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Load the landing table at ``landing`` into bronze, then move the files that the run read out of it.

    Faulty files go to ``quarantine``, all others to ``archive``, both
    tables of the same columns; files written after ``run_at`` stay. A file
    is written there before it leaves landing. If a stop leaves it in both,
    the next clearing finds it there and only takes it out of landing.
    Returns per file its ``action`` and how many bronze rows came from it.
    """
    schema = struct_type(LANDING_TABLE_DDL)
    resume_interrupted(spark, lake, None)
    files = read_table(spark, landing, schema)
    day = load_date(run_at, lake.tz)
    keys = struct_type(f"file_name string, {PARTITION_COL} string")
    bronze = lambda: only_partitions(read_table(spark, lake.bronze, keys, missing_ok=True), [day]).groupBy("file_name").count()
    before = bronze().checkpoint()
    ingest_bronze(spark, lake, files.drop(PARTITION_COL), run_at)
    loaded = bronze().join(before.withColumnRenamed("count", "before"), "file_name", "left").select(
        F.col("file_name").alias("file_path"), (F.col("count") - F.coalesce("before", F.lit(0))).alias("n_rows"))

    seen = present_at(files, run_at).select("file_path", F.when(quarantine_reason("body").isNotNull(), "quarantined").otherwise("archived").alias("action"))
    actions = files.select("file_path", PARTITION_COL).join(seen, "file_path", "left").join(loaded, "file_path", "left").select(
        "file_path", PARTITION_COL, F.coalesce("action", F.lit("kept")).alias("action"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")).checkpoint()
    for path, action in ((archive, "archived"), (quarantine, "quarantined")):
        there = read_table(spark, path, schema, missing_ok=True).select("file_path", "modified_at")
        moved = files.join(actions.where(F.col("action") == action).select("file_path"), "file_path", "left_semi")
        append(moved.join(there, ["file_path", "modified_at"], "left_anti").select(*schema.fieldNames()), path, (PARTITION_COL,))
        if on_stage:
            on_stage(action)
    # One row per day.
    touched = [row[0] for row in actions.where("action <> 'kept'").select(PARTITION_COL).distinct().collect()]
    kept = only_partitions(files, touched).join(actions.where("action = 'kept'").select("file_path"), "file_path", "left_semi")
    swap_partitions(spark, lake, landing, kept.select(*schema.fieldNames()), touched, on_stage)
    return actions.select("file_path", "action", "n_rows")
