"""Read-only report jobs over a folder of lake tables.

Each job takes a session and the folder holding ``playlist_bronze``,
``track_silver``, ``landing_files`` and ``load_runs`` as Parquet datasets,
and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import changes, dimensions, history, repeats, reports, runs
from tracklake.operators.nested import (
    expand_album,
    explode_items,
    extract_nested_fields,
    flatten_keep_empty,
    flatten_tracks,
    flatten_with_position,
    project_rename,
)
from tracklake.sources.tables import load_table


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Flattening runs where the documents are read: shuffling nested rows
    # costs more than exploding them in place.
    return load_table(spark, tables_dir, "playlist_bronze")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "track_silver")


def tracks_per_playlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tracks_per_playlist(silver(spark, tables_dir))


def flatten_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_tracks(bronze(spark, tables_dir))


def explode_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_items(bronze(spark, tables_dir))


def expand_struct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_album(bronze(spark, tables_dir))


def extract_nested_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_nested_fields(bronze(spark, tables_dir))


def project_rename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_rename(bronze(spark, tables_dir))


def flatten_with_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_with_position(bronze(spark, tables_dir))


def flatten_keep_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_keep_empty(bronze(spark, tables_dir))


def audit_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.audit_lineage(bronze(spark, tables_dir))


def filter_pending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_pending(bronze(spark, tables_dir))


def count_guard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_guard(bronze(spark, tables_dir))


def partition_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.partition_row_counts(silver(spark, tables_dir))


def silver_key_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.silver_key_integrity(silver(spark, tables_dir))


def pending_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pending_backlog(bronze(spark, tables_dir))


def promotion_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promotion_batches(bronze(spark, tables_dir))


def bronze_silver_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bronze_silver_reconciliation(bronze(spark, tables_dir), silver(spark, tables_dir))


def hot_key_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hot_key_share(silver(spark, tables_dir))


def isrc_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.isrc_conflicts(silver(spark, tables_dir))


def track_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.track_dimension(silver(spark, tables_dir))


def album_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.album_dimension(silver(spark, tables_dir))


def artist_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.artist_dimension(silver(spark, tables_dir))


def track_artist_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.track_artist_bridge(silver(spark, tables_dir))


def top_tracks_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.top_tracks_per_day(silver(spark, tables_dir))


def artist_playlist_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.artist_playlist_reach(silver(spark, tables_dir))


def playlist_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.playlist_daily_stats(silver(spark, tables_dir))


def release_decade_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.release_decade_mix(silver(spark, tables_dir))


def owner_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.owner_summary(bronze(spark, tables_dir))


def additions_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.additions_per_day(bronze(spark, tables_dir))


def collaborator_additions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.collaborator_additions(bronze(spark, tables_dir))


def normalized_name_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.normalized_name_groups(bronze(spark, tables_dir))


def latest_playlist_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_playlist_state(bronze(spark, tables_dir))


def snapshot_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_changes(bronze(spark, tables_dir))


def playlist_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.playlist_lifecycle(silver(spark, tables_dir))


# The reconstruction date the as-of report is run for.
AS_OF_DATE = "20230512"


def playlist_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.playlist_as_of(silver(spark, tables_dir), AS_OF_DATE)


def playlists_new_and_gone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.playlists_new_and_gone(silver(spark, tables_dir))


def popularity_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.popularity_trend(silver(spark, tables_dir))


def playlist_snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.playlist_snapshot_diff(silver(spark, tables_dir))


def track_membership_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.track_membership_history(silver(spark, tables_dir))


def runs_to_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.runs_to_replay(load_table(spark, tables_dir, "load_runs"))


def run_partition_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_partition_dates(load_table(spark, tables_dir, "load_runs"))


def artist_daily_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.artist_daily_popularity(silver(spark, tables_dir))


def playlist_staleness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.playlist_staleness(bronze(spark, tables_dir))


def owner_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.owner_growth(bronze(spark, tables_dir))


def playlist_attribute_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.playlist_attribute_history(bronze(spark, tables_dir))


def album_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.album_completeness(silver(spark, tables_dir))


def track_retention_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.track_retention_curve(silver(spark, tables_dir))


def playlist_duplicate_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeats.playlist_duplicate_songs(bronze(spark, tables_dir))


def playlist_top_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.playlist_top_artists(silver(spark, tables_dir))


def early_adopters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.early_adopters(silver(spark, tables_dir))


def run_of_each_row_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_of_each_row(bronze(spark, tables_dir), load_table(spark, tables_dir, "load_runs"))
