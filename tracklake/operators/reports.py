"""Operational reports over bronze and silver: volumes, backlog, integrity.

All are aggregations with partial (map-side) aggregation before the
shuffle; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.functions.control import item_count, item_count_or_zero, pending
from tracklake.schemas import MARKER_COL, PARTITION_COL


def tracks_per_playlist(silver: DataFrame) -> DataFrame:
    """Silver rows per playlist over all load dates, repeats and null tracks included."""
    return silver.groupBy("id_playlist").agg(F.count(F.lit(1)).alias("qtd"))


TRACKS_PER_PLAYLIST_SQL = """
SELECT id_playlist, count(*) AS qtd FROM track_silver GROUP BY id_playlist
"""


def audit_lineage(bronze: DataFrame) -> DataFrame:
    """Each bronze row's source file, snapshot, id and promotion time."""
    return bronze.select("file_name", "snapshot_id", "id", MARKER_COL)


AUDIT_LINEAGE_SQL = """
SELECT file_name, snapshot_id, id, datesilver FROM playlist_bronze
"""


def bronze_scalars(bronze: DataFrame) -> DataFrame:
    """Bronze's scalar columns plus the item count of each document."""
    return bronze.select("id", "snapshot_id", PARTITION_COL, MARKER_COL, "file_name", item_count().alias("n_items"))


BRONZE_SCALARS_SQL = """
SELECT id, snapshot_id, "partition", datesilver, file_name,
       CAST(len(tracks.items) AS INTEGER) AS n_items
FROM playlist_bronze
"""


def filter_pending(bronze: DataFrame) -> DataFrame:
    """Bronze rows not yet promoted, from every load date."""
    return bronze_scalars(pending(bronze))


FILTER_PENDING_SQL = BRONZE_SCALARS_SQL + " WHERE datesilver IS NULL"


def count_guard(bronze: DataFrame) -> DataFrame:
    """How many rows promoting the pending rows would write, and whether to write.

    The row count is the sum of item-array sizes, which equals the rows
    flattening gives (an item with a null track still counts) without
    exploding anything.
    """
    p = pending(bronze)
    return p.agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.coalesce(F.sum(item_count_or_zero()), F.lit(0)).cast("bigint").alias("n_rows"),
    ).select("n_pending", "n_rows", (F.col("n_rows") > 0).alias("would_write"))


COUNT_GUARD_SQL = """
SELECT count(*) AS n_pending,
       coalesce(sum(coalesce(len(tracks.items), 0)), 0) AS n_rows,
       coalesce(sum(coalesce(len(tracks.items), 0)), 0) > 0 AS would_write
FROM playlist_bronze WHERE datesilver IS NULL
"""


def partition_row_counts(silver: DataFrame) -> DataFrame:
    """Daily volumes of silver: rows, playlists, tracks and albums per load date."""
    return silver.groupBy(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id_playlist").alias("n_playlists"),
        F.countDistinct("id_track").alias("n_tracks"),
        F.countDistinct("id_album").alias("n_albums"),
    )


PARTITION_ROW_COUNTS_SQL = """
SELECT "partition", count(*) AS n_rows, count(DISTINCT id_playlist) AS n_playlists,
       count(DISTINCT id_track) AS n_tracks, count(DISTINCT id_album) AS n_albums
FROM track_silver GROUP BY "partition"
"""


def silver_key_integrity(silver: DataFrame) -> DataFrame:
    """Per load date: null key parts, repeated keys and exact repeated rows."""
    keys = ["id_playlist", "id_track", "id_album"]
    base = silver.groupBy(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("id_track").isNull() | F.col("id_album").isNull(), 1)).alias("n_null_key"),
    )
    complete = silver.where(F.col("id_playlist").isNotNull() & F.col("id_track").isNotNull() & F.col("id_album").isNotNull())
    repeated_key = (
        complete.groupBy(PARTITION_COL, *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(PARTITION_COL)
        .agg(F.sum(F.col("n") - 1).alias("n_repeated_key"))
    )
    repeated_rows = (
        silver.groupBy(*silver.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(PARTITION_COL)
        .agg(F.sum(F.col("n") - 1).alias("n_repeated_rows"))
    )
    return (
        base.join(repeated_key, PARTITION_COL, "left")
        .join(repeated_rows, PARTITION_COL, "left")
        .select(
            PARTITION_COL,
            "n_rows",
            "n_null_key",
            F.coalesce("n_repeated_key", F.lit(0)).cast("bigint").alias("n_repeated_key"),
            F.coalesce("n_repeated_rows", F.lit(0)).cast("bigint").alias("n_repeated_rows"),
        )
    )


SILVER_KEY_INTEGRITY_SQL = """
WITH base AS (
  SELECT "partition", count(*) AS n_rows,
         count(*) FILTER (WHERE id_track IS NULL OR id_album IS NULL) AS n_null_key
  FROM track_silver GROUP BY "partition"),
keyed AS (
  SELECT "partition", sum(n - 1) AS n_repeated_key FROM (
    SELECT "partition", id_playlist, id_track, id_album, count(*) AS n FROM track_silver
    WHERE id_playlist IS NOT NULL AND id_track IS NOT NULL AND id_album IS NOT NULL
    GROUP BY ALL) GROUP BY "partition"),
distinct_rows AS (
  SELECT "partition", count(*) AS n_distinct FROM (SELECT DISTINCT * FROM track_silver) GROUP BY "partition")
SELECT b."partition", b.n_rows, b.n_null_key,
       CAST(coalesce(k.n_repeated_key, 0) AS BIGINT) AS n_repeated_key,
       CAST(b.n_rows - d.n_distinct AS BIGINT) AS n_repeated_rows
FROM base b LEFT JOIN keyed k USING ("partition") JOIN distinct_rows d USING ("partition")
"""


def pending_backlog(bronze: DataFrame) -> DataFrame:
    """Work waiting for promotion, per load date."""
    return (
        pending(bronze)
        .groupBy(PARTITION_COL)
        .agg(
            F.count(F.lit(1)).alias("n_pending"),
            F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_id"),
            F.sum(item_count_or_zero()).cast("bigint").alias("n_items"),
        )
    )


PENDING_BACKLOG_SQL = """
SELECT "partition", count(*) AS n_pending, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       CAST(sum(coalesce(len(tracks.items), 0)) AS BIGINT) AS n_items
FROM playlist_bronze WHERE datesilver IS NULL GROUP BY "partition"
"""


def promotion_batches(bronze: DataFrame) -> DataFrame:
    """Promoted rows grouped by the marker time one marking statement gave them."""
    return (
        bronze.where(F.col(MARKER_COL).isNotNull())
        .groupBy(MARKER_COL)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set(PARTITION_COL)).alias("partitions"),
        )
    )


PROMOTION_BATCHES_SQL = """
SELECT datesilver, count(*) AS n_rows, list_sort(list(DISTINCT "partition")) AS partitions
FROM playlist_bronze WHERE datesilver IS NOT NULL GROUP BY datesilver
"""


def bronze_silver_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per promoted playlist and load date: does silver hold one row per bronze item?"""
    promoted = bronze.where(F.col("id").isNotNull() & F.col(MARKER_COL).isNotNull())
    items = promoted.groupBy("id", PARTITION_COL).agg(F.sum(item_count_or_zero()).cast("bigint").alias("bronze_items"))
    # Load dates are few; a join by them that isn't a broadcast would send a whole day to one task.
    items = items.join(F.broadcast(silver.select(PARTITION_COL).distinct()), PARTITION_COL, "left_semi")
    rows = silver.groupBy(F.col("id_playlist").alias("id"), PARTITION_COL).agg(F.count(F.lit(1)).alias("silver_rows"))
    joined = items.join(rows, ["id", PARTITION_COL], "left").withColumn(
        "silver_rows", F.coalesce("silver_rows", F.lit(0)).cast("bigint")
    )
    status = (
        F.when(F.col("silver_rows") == F.col("bronze_items"), "match")
        .when(F.col("silver_rows") < F.col("bronze_items"), "silver_short")
        .otherwise("silver_extra")
    )
    return joined.select("id", PARTITION_COL, "bronze_items", "silver_rows", status.alias("status"))


BRONZE_SILVER_RECONCILIATION_SQL = """
WITH items AS (
  SELECT id, "partition", CAST(sum(coalesce(len(tracks.items), 0)) AS BIGINT) AS bronze_items
  FROM playlist_bronze
  WHERE id IS NOT NULL AND datesilver IS NOT NULL
    AND "partition" IN (SELECT DISTINCT "partition" FROM track_silver)
  GROUP BY id, "partition"),
rows AS (SELECT id_playlist AS id, "partition", count(*) AS silver_rows FROM track_silver GROUP BY ALL)
SELECT i.id, i."partition", i.bronze_items, CAST(coalesce(r.silver_rows, 0) AS BIGINT) AS silver_rows,
       CASE WHEN coalesce(r.silver_rows, 0) = i.bronze_items THEN 'match'
            WHEN coalesce(r.silver_rows, 0) < i.bronze_items THEN 'silver_short'
            ELSE 'silver_extra' END AS status
FROM items i LEFT JOIN rows r USING (id, "partition")
"""


def hot_key_share(silver: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Albums holding at least ``threshold`` of all silver rows, ranked by size.

    The total is one scalar from a first aggregate. At most 1/threshold
    albums pass the filter, so the final ranking window sorts a bounded
    number of rows.
    """
    total = silver.agg(F.count(F.lit(1))).first()[0]
    per_album = silver.where(F.col("id_album").isNotNull()).groupBy("id_album").agg(F.count(F.lit(1)).alias("n_rows"))
    share = (F.col("n_rows") / F.lit(total)).alias("share")
    hot = per_album.select("id_album", "n_rows", share).where(F.col("share") >= threshold)
    order = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("id_album")))
    return hot.select("id_album", "n_rows", "share", order.cast("int").alias("rank"))


HOT_KEY_SHARE_SQL = """
WITH t AS (SELECT count(*) AS total FROM track_silver),
a AS (SELECT id_album, count(*) AS n_rows FROM track_silver WHERE id_album IS NOT NULL GROUP BY id_album)
SELECT id_album, n_rows, n_rows / total AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, id_album ASC) AS INTEGER) AS rank
FROM a, t WHERE n_rows / total >= 0.01
"""


def isrc_conflicts(silver: DataFrame) -> DataFrame:
    """Recording codes shared by two or more track ids, with the sorted ids."""
    pairs = silver.where(F.col("isrc").isNotNull() & F.col("id_track").isNotNull()).select("isrc", "id_track").distinct()
    return (
        pairs.groupBy("isrc")
        .agg(F.count(F.lit(1)).alias("n_tracks"), F.sort_array(F.collect_list("id_track")).alias("track_ids"))
        .where(F.col("n_tracks") >= 2)
    )


ISRC_CONFLICTS_SQL = """
SELECT isrc, count(DISTINCT id_track) AS n_tracks, list_sort(list(DISTINCT id_track)) AS track_ids
FROM track_silver WHERE isrc IS NOT NULL AND id_track IS NOT NULL
GROUP BY isrc HAVING count(DISTINCT id_track) >= 2
"""
