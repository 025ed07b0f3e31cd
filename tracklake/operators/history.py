"""Reports across daily snapshots: newest state, changes, lifecycles, trends.

Load dates are few (one per day), so the ordered list of a table's load
dates is computed as a small frame and joined in; per-key work stays in
aggregates, and windows only ever span one key's history across days.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tracklake.functions.control import item_count, item_count_or_zero, utc_date
from tracklake.schemas import PARTITION_COL


def newest_partition(df: DataFrame) -> str | None:
    """The greatest load date of a table (one scalar)."""
    return df.agg(F.max(PARTITION_COL)).first()[0]


def partition_sequence(df: DataFrame) -> DataFrame:
    """Each load date of a table with the one before it and its 0-based index.

    One row per day: the global window here sorts a handful of rows.
    """
    days = df.select(PARTITION_COL).distinct().where(F.col(PARTITION_COL).isNotNull())
    w = Window.orderBy(PARTITION_COL)
    return days.select(
        PARTITION_COL,
        F.lag(PARTITION_COL).over(w).alias("p_prev"),
        (F.row_number().over(w) - 1).alias("day_index"),
    )


def snapshot_of(bronze: DataFrame, partition: str | None = None) -> DataFrame:
    """Bronze rows with an id on one load date (the newest by default)."""
    partition = partition or newest_partition(bronze)
    return bronze.where((F.col(PARTITION_COL) == partition) & F.col("id").isNotNull())


def owner_summary(bronze: DataFrame, partition: str | None = None) -> DataFrame:
    """Playlist owners on the newest snapshot: playlists, public share, followers, items.

    A playlist exported twice counts once, taking the copy from the
    smallest file name.
    """
    snap = snapshot_of(bronze, partition)
    one = snap.groupBy("id").agg(
        F.min(
            F.struct(
                "file_name",
                F.col("owner.id").alias("owner_id"),
                F.col("owner.display_name").alias("display_name"),
                F.col("public").alias("public"),
                F.col("followers.total").alias("followers"),
                item_count().alias("n_items"),
            )
        ).alias("p")
    )
    return one.groupBy(F.col("p.owner_id").alias("owner_id")).agg(
        F.max("p.display_name").alias("display_name"),
        F.count(F.lit(1)).alias("n_playlists"),
        F.count(F.when(F.col("p.public"), 1)).alias("n_public"),
        F.sum("p.followers").cast("bigint").alias("total_followers"),
        F.sum("p.n_items").cast("bigint").alias("n_items"),
    )


OWNER_SUMMARY_SQL = """
WITH snap AS (SELECT * FROM playlist_bronze
              WHERE "partition" = (SELECT max("partition") FROM playlist_bronze) AND id IS NOT NULL),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name) AS rn FROM snap) WHERE rn = 1)
SELECT owner.id AS owner_id, max(owner.display_name) AS display_name, count(*) AS n_playlists,
       count(*) FILTER (WHERE public) AS n_public, CAST(sum(followers.total) AS BIGINT) AS total_followers,
       CAST(sum(len(tracks.items)) AS BIGINT) AS n_items
FROM one GROUP BY owner.id
"""


def additions_per_day(bronze: DataFrame, partition: str | None = None) -> DataFrame:
    """Items of one snapshot counted by the UTC day they were added."""
    items = snapshot_of(bronze, partition).select("id", F.explode("tracks.items").alias("item"))
    added = items.where(F.col("item.added_at").isNotNull()).select(
        "id", utc_date(F.to_timestamp("item.added_at")).cast("string").alias("added_day")
    )
    return added.groupBy("added_day").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("id").alias("n_playlists")
    )


ADDITIONS_PER_DAY_SQL = """
WITH snap AS (SELECT * FROM playlist_bronze
              WHERE "partition" = (SELECT max("partition") FROM playlist_bronze) AND id IS NOT NULL),
items AS (SELECT id, unnest(tracks.items) AS item FROM snap)
SELECT strftime(CAST(item.added_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d') AS added_day,
       count(*) AS n_items, count(DISTINCT id) AS n_playlists
FROM items WHERE item.added_at IS NOT NULL GROUP BY 1
"""


def collaborator_additions(bronze: DataFrame, partition: str | None = None) -> DataFrame:
    """Per playlist of one snapshot: items, and items added by someone other than the owner."""
    snap = snapshot_of(bronze, partition)
    by_others = F.size(
        F.filter(
            F.coalesce(F.col("tracks.items"), F.array()),
            lambda it: it["added_by"]["id"].isNotNull() & (it["added_by"]["id"] != F.col("owner.id")),
        )
    )
    return snap.groupBy("id").agg(
        F.max("collaborative").alias("collaborative"),
        F.sum(item_count_or_zero()).cast("bigint").alias("n_items"),
        F.sum(by_others).cast("bigint").alias("n_by_others"),
    )


COLLABORATOR_ADDITIONS_SQL = """
WITH snap AS (SELECT * FROM playlist_bronze
              WHERE "partition" = (SELECT max("partition") FROM playlist_bronze) AND id IS NOT NULL)
SELECT id, bool_or(collaborative) AS collaborative,
       CAST(sum(coalesce(len(tracks.items), 0)) AS BIGINT) AS n_items,
       CAST(sum(coalesce(len(list_filter(tracks.items, lambda x: x.added_by.id IS NOT NULL AND x.added_by.id <> owner.id)), 0)) AS BIGINT) AS n_by_others
FROM snap GROUP BY id
"""


def normalize_name(name: str | None) -> str | None:
    """NFC, trimmed, inner white space collapsed to one space, then case-folded."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    return " ".join(text.split()).casefold()


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)


def normalized_name_groups(bronze: DataFrame, partition: str | None = None) -> DataFrame:
    """Names shared, once normalised, by two or more playlist ids of one snapshot."""
    snap = snapshot_of(bronze, partition).where(F.col("name").isNotNull())
    named = snap.select("id", normalized_name("name").alias("norm_name")).distinct()
    return (
        named.groupBy("norm_name")
        .agg(F.count(F.lit(1)).alias("n_playlists"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_playlists") >= 2)
    )


def latest_playlist_state(bronze: DataFrame) -> DataFrame:
    """The newest document of each playlist: greatest load date, then snapshot, then smallest file."""
    with_id = bronze.where(F.col("id").isNotNull())
    best = with_id.groupBy("id").agg(F.max(F.struct(PARTITION_COL, "snapshot_id")).alias("b"))
    top = with_id.join(
        best.select("id", F.col(f"b.{PARTITION_COL}").alias("_p"), F.col("b.snapshot_id").alias("_s")),
        "id",
    ).where((F.col(PARTITION_COL) == F.col("_p")) & F.col("snapshot_id").eqNullSafe(F.col("_s")))
    chosen = top.groupBy("id").agg(F.min(F.struct("file_name", item_count().alias("n_items"))).alias("c"))
    return best.join(chosen, "id").select(
        "id",
        F.col(f"b.{PARTITION_COL}").alias(PARTITION_COL),
        F.col("b.snapshot_id").alias("snapshot_id"),
        F.col("c.file_name").alias("file_name"),
        F.col("c.n_items").alias("n_items"),
    )


LATEST_PLAYLIST_STATE_SQL = """
SELECT id, "partition", snapshot_id, file_name, CAST(len(tracks.items) AS INTEGER) AS n_items
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, snapshot_id DESC NULLS LAST, file_name ASC) AS rn
      FROM playlist_bronze WHERE id IS NOT NULL)
WHERE rn = 1
"""


def snapshot_changes(bronze: DataFrame) -> DataFrame:
    """Playlists whose snapshot id changed from one load date to the next."""
    snaps = bronze.where(F.col("id").isNotNull()).select("id", PARTITION_COL, "snapshot_id").distinct()
    days = partition_sequence(bronze).where(F.col("p_prev").isNotNull()).select(PARTITION_COL, "p_prev")
    current = snaps.join(days, PARTITION_COL)
    before = snaps.select("id", F.col(PARTITION_COL).alias("p_prev"), F.col("snapshot_id").alias("_prev_snap"))
    prev_ids = before.groupBy("id", "p_prev").agg(F.min("_prev_snap").alias("previous_snapshot_id"))
    changed = current.join(prev_ids, ["id", "p_prev"]).join(
        before.withColumnRenamed("_prev_snap", "snapshot_id"), ["id", "p_prev", "snapshot_id"], "left_anti"
    )
    return changed.select("id", PARTITION_COL, "snapshot_id", "previous_snapshot_id")


SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT id, "partition", snapshot_id FROM playlist_bronze WHERE id IS NOT NULL),
d AS (SELECT "partition", lag("partition") OVER (ORDER BY "partition") AS p_prev
      FROM (SELECT DISTINCT "partition" FROM playlist_bronze))
SELECT c.id, c."partition", c.snapshot_id, min(p.snapshot_id) AS previous_snapshot_id
FROM s c JOIN d ON c."partition" = d."partition"
JOIN s p ON p.id = c.id AND p."partition" = d.p_prev
WHERE NOT EXISTS (SELECT 1 FROM s q WHERE q.id = c.id AND q."partition" = d.p_prev AND q.snapshot_id = c.snapshot_id)
GROUP BY c.id, c."partition", c.snapshot_id
"""


def playlist_lifecycle(silver: DataFrame) -> DataFrame:
    """Each playlist's first and last load date in silver, and whether it disappeared."""
    last_day = newest_partition(silver)
    return (
        silver.groupBy("id_playlist")
        .agg(
            F.min(PARTITION_COL).alias("first_partition"),
            F.max(PARTITION_COL).alias("last_partition"),
            F.countDistinct(PARTITION_COL).alias("n_partitions"),
        )
        .withColumn("gone", F.col("last_partition") < F.lit(last_day))
    )


PLAYLIST_LIFECYCLE_SQL = """
SELECT id_playlist, min("partition") AS first_partition, max("partition") AS last_partition,
       count(DISTINCT "partition") AS n_partitions,
       max("partition") < (SELECT max("partition") FROM track_silver) AS gone
FROM track_silver GROUP BY id_playlist
"""


def playlist_as_of(silver: DataFrame, as_of: str) -> DataFrame:
    """Each playlist's rows on its newest load date on or before ``as_of``."""
    eligible = silver.where(F.col(PARTITION_COL) <= as_of)
    newest_day = eligible.groupBy("id_playlist").agg(F.max(PARTITION_COL).alias(PARTITION_COL))
    return eligible.join(newest_day, ["id_playlist", PARTITION_COL], "left_semi").select(*silver.columns)


PLAYLIST_AS_OF_SQL = """
SELECT s.* FROM track_silver s
JOIN (SELECT id_playlist, max("partition") AS p FROM track_silver WHERE "partition" <= '20230512' GROUP BY id_playlist) m
  ON s.id_playlist = m.id_playlist AND s."partition" = m.p
"""


def playlists_new_and_gone(silver: DataFrame) -> DataFrame:
    """Per load date: playlists present, seen first, and last seen the day before."""
    spans = silver.groupBy("id_playlist").agg(
        F.min(PARTITION_COL).alias("first_p"), F.max(PARTITION_COL).alias("last_p")
    )
    present = silver.groupBy(PARTITION_COL).agg(F.countDistinct("id_playlist").alias("n_present"))
    new = spans.groupBy(F.col("first_p").alias(PARTITION_COL)).agg(F.count(F.lit(1)).alias("n_new"))
    ended = spans.groupBy(F.col("last_p").alias("p_prev")).agg(F.count(F.lit(1)).alias("n_gone"))
    days = partition_sequence(silver).select(PARTITION_COL, "p_prev")
    return (
        present.join(days, PARTITION_COL)
        .join(new, PARTITION_COL, "left")
        .join(ended, "p_prev", "left")
        .select(
            PARTITION_COL,
            "n_present",
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
            F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone"),
        )
    )


PLAYLISTS_NEW_AND_GONE_SQL = """
WITH spans AS (SELECT id_playlist, min("partition") AS first_p, max("partition") AS last_p FROM track_silver GROUP BY 1),
d AS (SELECT "partition", lag("partition") OVER (ORDER BY "partition") AS p_prev
      FROM (SELECT DISTINCT "partition" FROM track_silver)),
pr AS (SELECT "partition", count(DISTINCT id_playlist) AS n_present FROM track_silver GROUP BY 1)
SELECT pr."partition", n_present,
       (SELECT count(*) FROM spans WHERE first_p = pr."partition") AS n_new,
       (SELECT count(*) FROM spans WHERE last_p = d.p_prev) AS n_gone
FROM pr JOIN d USING ("partition")
"""


def popularity_trend(silver: DataFrame) -> DataFrame:
    """Each track's popularity on its first and last load date, peak and change."""
    daily = (
        silver.where(F.col("id_track").isNotNull())
        .groupBy("id_track", PARTITION_COL)
        .agg(F.max("popularity_track").alias("pop"))
    )
    spans = daily.groupBy("id_track").agg(
        F.min(F.struct(PARTITION_COL, "pop")).alias("f"),
        F.max(F.struct(PARTITION_COL, "pop")).alias("l"),
        F.max("pop").alias("max_popularity"),
        F.count(F.lit(1)).alias("n_partitions"),
    )
    return spans.select(
        "id_track",
        F.col(f"f.{PARTITION_COL}").alias("first_partition"),
        F.col(f"l.{PARTITION_COL}").alias("last_partition"),
        F.col("f.pop").alias("first_popularity"),
        F.col("l.pop").alias("last_popularity"),
        "max_popularity",
        "n_partitions",
        (F.col("l.pop") - F.col("f.pop")).alias("delta"),
    )


POPULARITY_TREND_SQL = """
WITH d AS (SELECT id_track, "partition", max(popularity_track) AS pop FROM track_silver
           WHERE id_track IS NOT NULL GROUP BY ALL)
SELECT id_track, min("partition") AS first_partition, max("partition") AS last_partition,
       arg_min(pop, "partition") AS first_popularity, arg_max(pop, "partition") AS last_popularity,
       max(pop) AS max_popularity, count(*) AS n_partitions,
       arg_max(pop, "partition") - arg_min(pop, "partition") AS delta
FROM d GROUP BY id_track
"""


def _track_sets(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("id_track").isNotNull()).select("id_playlist", PARTITION_COL, "id_track").distinct()


def playlist_snapshot_diff(silver: DataFrame) -> DataFrame:
    """Tracks added to or removed from each playlist between consecutive load dates."""
    days = partition_sequence(silver).where(F.col("p_prev").isNotNull()).select(PARTITION_COL, "p_prev")
    present = silver.select("id_playlist", PARTITION_COL).distinct()
    both = (
        present.join(days, PARTITION_COL)
        .join(present.withColumnRenamed(PARTITION_COL, "p_prev"), ["id_playlist", "p_prev"], "left_semi")
    )
    members = _track_sets(silver)
    members_prev = members.withColumnRenamed(PARTITION_COL, "p_prev")
    added = (
        members.join(both, ["id_playlist", PARTITION_COL])
        .join(members_prev, ["id_playlist", "p_prev", "id_track"], "left_anti")
        .select("id_playlist", PARTITION_COL, "id_track", F.lit("added").alias("change"))
    )
    removed = (
        members_prev.join(both, ["id_playlist", "p_prev"])
        .join(members, ["id_playlist", PARTITION_COL, "id_track"], "left_anti")
        .select("id_playlist", PARTITION_COL, "id_track", F.lit("removed").alias("change"))
    )
    return added.unionByName(removed)


PLAYLIST_SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT "partition", lag("partition") OVER (ORDER BY "partition") AS p_prev
           FROM (SELECT DISTINCT "partition" FROM track_silver)),
pres AS (SELECT DISTINCT id_playlist, "partition" FROM track_silver),
both_days AS (SELECT a.id_playlist, a."partition", d.p_prev FROM pres a JOIN d USING ("partition")
              JOIN pres b ON b.id_playlist = a.id_playlist AND b."partition" = d.p_prev),
m AS (SELECT DISTINCT id_playlist, "partition", id_track FROM track_silver WHERE id_track IS NOT NULL)
SELECT x.id_playlist, x."partition", m.id_track, 'added' AS change
FROM both_days x JOIN m ON m.id_playlist = x.id_playlist AND m."partition" = x."partition"
WHERE NOT EXISTS (SELECT 1 FROM m q WHERE q.id_playlist = x.id_playlist AND q."partition" = x.p_prev AND q.id_track = m.id_track)
UNION ALL
SELECT x.id_playlist, x."partition", m.id_track, 'removed'
FROM both_days x JOIN m ON m.id_playlist = x.id_playlist AND m."partition" = x.p_prev
WHERE NOT EXISTS (SELECT 1 FROM m q WHERE q.id_playlist = x.id_playlist AND q."partition" = x."partition" AND q.id_track = m.id_track)
"""


def track_membership_history(silver: DataFrame) -> DataFrame:
    """Validity intervals of each track in each playlist across consecutive load dates.

    Gaps and islands: a run of consecutive days has a constant
    ``day_index - row_number``. The window spans one (playlist, track)
    pair's days only.
    """
    days = partition_sequence(silver).select(PARTITION_COL, "day_index")
    last_day = newest_partition(silver)
    members = _track_sets(silver).join(days, PARTITION_COL)
    w = Window.partitionBy("id_playlist", "id_track").orderBy("day_index")
    islands = members.withColumn("_island", F.col("day_index") - F.row_number().over(w))
    return (
        islands.groupBy("id_playlist", "id_track", "_island")
        .agg(F.min(PARTITION_COL).alias("valid_from"), F.max(PARTITION_COL).alias("valid_to"))
        .select("id_playlist", "id_track", "valid_from", "valid_to", (F.col("valid_to") == F.lit(last_day)).alias("is_current"))
    )


TRACK_MEMBERSHIP_HISTORY_SQL = """
WITH d AS (SELECT "partition", row_number() OVER (ORDER BY "partition") AS di
           FROM (SELECT DISTINCT "partition" FROM track_silver)),
m AS (SELECT DISTINCT id_playlist, "partition", id_track FROM track_silver WHERE id_track IS NOT NULL),
x AS (SELECT m.*, di - row_number() OVER (PARTITION BY id_playlist, id_track ORDER BY di) AS isl FROM m JOIN d USING ("partition"))
SELECT id_playlist, id_track, min("partition") AS valid_from, max("partition") AS valid_to,
       max("partition") = (SELECT max("partition") FROM track_silver) AS is_current
FROM x GROUP BY id_playlist, id_track, isl
"""


def playlist_staleness(bronze: DataFrame) -> DataFrame:
    """Playlists of the newest bronze date with the load dates since their snapshot last changed.

    ``current_snapshot_id`` is the playlist's greatest snapshot id on the
    newest date; ``since`` the first load date it carried that snapshot;
    ``dates_unchanged`` the load dates of the table after ``since``, up to
    the newest.
    """
    days = partition_sequence(bronze).select(PARTITION_COL, "day_index")
    last = newest_partition(bronze)
    snaps = bronze.where(F.col("id").isNotNull()).select("id", PARTITION_COL, "snapshot_id").distinct()
    current = snaps.where(F.col(PARTITION_COL) == last).groupBy("id").agg(F.max("snapshot_id").alias("current_snapshot_id"))
    cur = current.select(F.col("id").alias("_id"), "current_snapshot_id")
    since = (
        snaps.join(cur, (F.col("id") == F.col("_id")) & F.col("snapshot_id").eqNullSafe(F.col("current_snapshot_id")))
        .groupBy("id")
        .agg(F.min(PARTITION_COL).alias("since"))
    )
    # The newest date's position in the table's date sequence: one scalar.
    last_index = days.where(F.col(PARTITION_COL) == last).first().day_index
    return (
        current.join(since, "id")
        .join(days.withColumnRenamed(PARTITION_COL, "since"), "since")
        .select(
            "id", "current_snapshot_id", "since",
            (F.lit(last_index) - F.col("day_index")).cast("bigint").alias("dates_unchanged"),
        )
    )


PLAYLIST_STALENESS_SQL = """
WITH d AS (SELECT "partition", row_number() OVER (ORDER BY "partition") AS di
           FROM (SELECT DISTINCT "partition" FROM playlist_bronze)),
s AS (SELECT DISTINCT id, "partition", snapshot_id FROM playlist_bronze WHERE id IS NOT NULL),
c AS (SELECT id, max(snapshot_id) AS current_snapshot_id FROM s
      WHERE "partition" = (SELECT max("partition") FROM playlist_bronze) GROUP BY id),
f AS (SELECT c.id, any_value(c.current_snapshot_id) AS current_snapshot_id, min(s."partition") AS since
      FROM c JOIN s ON s.id = c.id AND s.snapshot_id IS NOT DISTINCT FROM c.current_snapshot_id GROUP BY c.id)
SELECT f.id, f.current_snapshot_id, f.since,
       CAST((SELECT max(di) FROM d) - d.di AS BIGINT) AS dates_unchanged
FROM f JOIN d ON d."partition" = f.since
"""
