"""The layer above silver: a star schema for reporting.

One fact row per playlist, load date and track refers to dimensions of
playlists, tracks, albums and artists. All tables of a build are written to a
folder of their own and checked there; a build counts as published once its
folder is recorded, in one small write, so readers never see tables of
different builds together or one that failed its check.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.dimensions import album_dimension, artist_dimension, track_artist_bridge, track_dimension
from tracklake.schemas import PARTITION_COL

# What a local file or removed content has for a track and an album.
UNKNOWN = "unknown"
# Dimension and its key; the fact table has a column of that name.
REFERENCES = {"playlists": "id_playlist", "tracks": "id_track", "albums": "id_album"}


class BrokenReferenceError(ValueError):
    """An id of the fact table that its dimension lacks or holds twice."""


def playlist_track_facts(silver: DataFrame) -> DataFrame:
    """One row per playlist, load date and track; rows without a track share one."""
    return silver.groupBy("id_playlist", PARTITION_COL, F.coalesce("id_track", F.lit(UNKNOWN)).alias("id_track")).agg(
        F.coalesce(F.max("id_album"), F.lit(UNKNOWN)).alias("id_album"), F.count("*").alias("n_items"),
        F.max("popularity_track").alias("popularity"), F.sum("duration_ms").alias("total_duration_ms"))


def playlist_dimension(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per playlist of silver, with its name and owner on its newest load date in bronze."""
    daily = bronze.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("id_playlist"), PARTITION_COL).agg(
        F.max("name").alias("name"), F.max("owner.id").alias("owner_id"))
    newest = daily.groupBy("id_playlist").agg(F.max_by(F.struct("name", "owner_id"), PARTITION_COL).alias("newest"))
    return silver.select("id_playlist").distinct().join(newest, "id_playlist", "left").select("id_playlist", "newest.*")


def with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension with one row for facts without such an id."""
    unknown = dimension.sparkSession.range(1).select(
        *[F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in dimension.schema.fields])
    return dimension.unionByName(unknown)


def check_references(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise if an id of the facts isn't exactly once in the dimension."""
    ids = facts.select(key).distinct().join(dimension.groupBy(key).agg(F.count("*").alias("n")), key, "left")
    wrong = ids.where("n is null or n > 1").first()
    if wrong:
        raise BrokenReferenceError(f"{key} {wrong[0]!r} is {'missing from' if wrong.n is None else 'repeated in'} its dimension")


def build_gold(silver: DataFrame, bronze: DataFrame, path: str) -> str:
    """Build, check and publish the star schema under ``path``; returns the new build's name."""
    spark, build = silver.sparkSession, f"build-{uuid.uuid4().hex[:12]}"
    tables = {
        "playlist_tracks": playlist_track_facts(silver),
        "playlists": playlist_dimension(silver, bronze),
        "tracks": with_unknown(track_dimension(silver), "id_track"),
        "albums": with_unknown(album_dimension(silver), "id_album"),
        "artists": artist_dimension(silver),
        "track_artists": track_artist_bridge(silver),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{build}/{name}")
    publish(spark, path, build)
    return build


def publish(spark: SparkSession, path: str, build: str) -> None:
    """Make a written build the one that readers get, if its references hold."""
    facts = spark.read.parquet(f"{path}/{build}/playlist_tracks")
    for name, key in REFERENCES.items():
        check_references(facts, spark.read.parquet(f"{path}/{build}/{name}"), key)
    done = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("published_at"))
    done.write.mode("append").json(f"{path}/_published")


def read_gold(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the build published last."""
    try:
        builds = spark.read.schema("build string, published_at timestamp").json(f"{path}/_published")
    except AnalysisException as err:
        raise LookupError(f"nothing is published under {path}") from err
    newest = builds.agg(F.max_by("build", "published_at")).first()[0]
    return spark.read.parquet(f"{path}/{newest}/{name}")


# The fact table.
GOLD_STAR_SCHEMA_SQL = """
SELECT id_playlist, "partition", coalesce(id_track, 'unknown') AS id_track, coalesce(max(id_album), 'unknown') AS id_album,
       count(*) AS n_items, max(popularity_track) AS popularity, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
FROM track_silver GROUP BY id_playlist, "partition", coalesce(id_track, 'unknown')
"""
