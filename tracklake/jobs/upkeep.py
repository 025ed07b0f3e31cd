"""Jobs that keep a lake right: erasure, repair, reloads, and tables derived from silver.

Like the other jobs that write, each lays the given tables out as a lake in a
fresh folder under the session's checkpoint folder and works there.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.control import pending
from tracklake.jobs.lake import RETENTION_CUTOFF, landing_silver_sql, read_bronze, read_silver, stage_lake
from tracklake.jobs.landing import LANDING_RUN_AT, landing_files
from tracklake.jobs.reports import bronze, silver
from tracklake.operators import users
from tracklake.operators.merge import dedupe_source
from tracklake.operators.nested import flatten_tracks
from tracklake.plans import summaries, versions
from tracklake.plans.erase import erase_user, store_landing
from tracklake.plans.gold import build_gold, read_gold
from tracklake.plans.ingest import ingest_bronze
from tracklake.plans.lake import Lake
from tracklake.plans.landing_upkeep import clear_landing, reload_day
from tracklake.plans.repair import repair_silver
from tracklake.plans.upkeep import upsert_silver
from tracklake.schemas import PARTITION_COL, SILVER_KEY, silver_schema
from tracklake.sources import tables

RELOAD_AT = datetime(2023, 5, 20, 22, 0, tzinfo=timezone.utc)
# Which of several rows with one key an upsert takes: the greatest by these columns first.
PREFERRED = ("name_track", "uri_track", "duration_ms")


def stage_landing(spark: SparkSession, tables_dir: str, lake: Lake) -> str:
    """The landing files as a table beside the lake's others."""
    path = f"{lake.bronze.rsplit('/', 1)[0]}/landing"
    store_landing(landing_files(spark, tables_dir), path)
    return path


def erase_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest collaborator erased from landing, bronze and silver."""
    lake = stage_lake(spark, tables_dir, "erase")
    return erase_user(spark, lake, stage_landing(spark, tables_dir, lake), users.busiest_collaborator(read_bronze(spark, lake)))


def export_user_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All that the lake holds about its busiest collaborator."""
    documents = bronze(spark, tables_dir)
    return users.user_data(users.busiest_collaborator(documents), landing_files(spark, tables_dir), documents, silver(spark, tables_dir))


def repair_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after it was compared with the promoted documents of bronze and repaired."""
    lake = stage_lake(spark, tables_dir, "repair")
    repair_silver(spark, lake)
    return read_silver(spark, lake)


def gold_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of a published star schema."""
    lake = stage_lake(spark, tables_dir, "gold")
    path = f"{lake.bronze.rsplit('/', 1)[0]}/gold"
    build_gold(read_silver(spark, lake), read_bronze(spark, lake), path)
    return read_gold(spark, path, "playlist_tracks")


def incremental_playlist_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts that follow silver through a promotion, its replay and the retention of newer load dates."""
    lake = stage_lake(spark, tables_dir, "counts")
    path = f"{lake.bronze.rsplit('/', 1)[0]}/playlist-counts"
    refresh = lambda: summaries.refresh_summary(spark, lake, read_silver(spark, lake), path, summaries.playlist_counts)
    refresh()
    others = [c for c in silver_schema().fieldNames() if c not in (*SILVER_KEY, *PREFERRED)]
    # Stored, as it is upserted twice.
    batch = tables.stored(dedupe_source(flatten_tracks(pending(read_bronze(spark, lake))), SILVER_KEY, [*PREFERRED, *others]), "batch")
    for _ in range(2):
        upsert_silver(spark, lake, batch)
        refresh()
    name = "counted_" + lake.silver.split("/")[-2].replace("-", "_")
    tables.register_table(spark, name, lake.silver, silver_schema())
    tables.delete_partitions_before(spark, name, RETENTION_CUTOFF)
    refresh()
    return summaries.total_counts(spark.read.parquet(path))


def sketch_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tracks and playlists of every range of load dates, from one stored sketch per date."""
    lake = stage_lake(spark, tables_dir, "sketches")
    path = f"{lake.bronze.rsplit('/', 1)[0]}/sketches"
    summaries.refresh_summary(spark, lake, read_silver(spark, lake), path, summaries.distinct_sketches)
    return summaries.distinct_in_all_ranges(tables.read_table(spark, path))


def scd2_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribute history of all load dates but the last, with that and the next day's load merged in."""
    lake = stage_lake(spark, tables_dir, "history")
    path = f"{lake.bronze.rsplit('/', 1)[0]}/attribute-history"
    loaded = read_bronze(spark, lake)
    last = loaded.agg(F.max(PARTITION_COL)).first()[0]
    versions.start_history(loaded.where(F.col(PARTITION_COL) < F.lit(last)), path)
    versions.merge_load_date(spark, lake, path, loaded, last)
    new = ingest_bronze(spark, lake, landing_files(spark, tables_dir), LANDING_RUN_AT)
    versions.merge_load_date(spark, lake, path, read_bronze(spark, lake), new)
    return versions.read_history(spark, path)


def reload_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after a day's load was done again in the evening, when more files had arrived."""
    lake = stage_lake(spark, tables_dir, "reload")
    files = landing_files(spark, tables_dir)
    day = ingest_bronze(spark, lake, files, LANDING_RUN_AT)
    first = tables.only_partitions(read_bronze(spark, lake), [day])
    tables.append(flatten_tracks(first), lake.silver, (PARTITION_COL,))
    reload_day(spark, lake, files, RELOAD_AT, RELOAD_AT + timedelta(minutes=10))
    return read_silver(spark, lake)


def clear_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each landing file when landing was cleared after the day's load."""
    lake = stage_lake(spark, tables_dir, "clear")
    root = lake.bronze.rsplit("/", 1)[0]
    return clear_landing(spark, lake, stage_landing(spark, tables_dir, lake), f"{root}/archive", f"{root}/quarantine", LANDING_RUN_AT)


RELOAD_DAY_SQL = f"""
SELECT * FROM track_silver WHERE "partition" <> '20230520'
UNION ALL SELECT * FROM ({landing_silver_sql('2023-05-20 22:00:00+00', '20230520')})
"""
