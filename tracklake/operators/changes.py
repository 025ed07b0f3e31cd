"""How playlists, their owners and their tracks change over the load dates.

Load dates are numbered once (one row each); everything else is a grouped
aggregate or a window over one playlist's dates, so no task holds more than
one playlist's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.history import partition_sequence, track_membership_history
from tracklake.schemas import PARTITION_COL


def owner_growth(bronze: DataFrame) -> DataFrame:
    """Per owner and load date, playlists and followers gained or lost since the load date before.

    Every playlist counts on its own date and, as what was there before, on
    the next one; comparing the two sides is then one aggregate.
    """
    days = partition_sequence(bronze).select(PARTITION_COL, "day_index")
    owned = bronze.where(F.col("id").isNotNull()).groupBy(PARTITION_COL, "id").agg(
        F.max("owner.id").alias("owner_id"), F.coalesce(F.max("followers.total"), F.lit(0)).alias("followers")
    ).where(F.col("owner_id").isNotNull()).join(days, PARTITION_COL)
    side = lambda shift, now: owned.select(
        "owner_id", "id", (F.col("day_index") + shift).alias("day_index"), F.lit(now).alias("now"), F.lit(1 - now).alias("before"),
        (F.col("followers") * now).alias("f_now"), (F.col("followers") * (1 - now)).alias("f_before"))
    sums = {c: F.sum(c).alias(c) for c in ("now", "before", "f_now", "f_before")}
    playlists = side(0, 1).unionByName(side(1, 0)).groupBy("owner_id", "day_index", "id").agg(*sums.values())
    changes = playlists.groupBy("owner_id", "day_index").agg(
        F.sum("now").alias("n_playlists"),
        F.count_if(F.col("now") > F.col("before")).alias("playlists_gained"),
        F.count_if(F.col("now") < F.col("before")).alias("playlists_lost"),
        F.sum("f_now").alias("n_followers"),
        F.sum(F.col("f_now") - F.col("f_before")).alias("followers_change"))
    later = days.where(F.col("day_index") > days.agg(F.min("day_index")).first()[0]) if not days.isEmpty() else days
    return changes.join(later, "day_index").select(
        "owner_id", PARTITION_COL, "n_playlists", "playlists_gained", "playlists_lost", "n_followers", "followers_change")


OWNER_GROWTH_SQL = """
WITH days AS (SELECT "partition", row_number() OVER (ORDER BY "partition") AS d FROM (SELECT DISTINCT "partition" FROM playlist_bronze)),
owned AS (SELECT d, id, max(owner.id) AS o, coalesce(max(followers.total), 0) AS f
          FROM playlist_bronze JOIN days USING ("partition") WHERE id IS NOT NULL GROUP BY d, id HAVING max(owner.id) IS NOT NULL),
pairs AS (SELECT coalesce(n.o, p.o) AS owner_id, coalesce(n.d, p.d + 1) AS d, n.id AS now_id, p.id AS old_id,
                 coalesce(n.f, 0) AS nf, coalesce(p.f, 0) AS pf
          FROM owned n FULL JOIN owned p ON n.id = p.id AND n.o = p.o AND n.d = p.d + 1)
SELECT owner_id, "partition", count(now_id) AS n_playlists, count(*) FILTER (WHERE old_id IS NULL) AS playlists_gained,
       count(*) FILTER (WHERE now_id IS NULL) AS playlists_lost, CAST(sum(nf) AS BIGINT) AS n_followers,
       CAST(sum(nf - pf) AS BIGINT) AS followers_change
FROM pairs JOIN days USING (d) WHERE d > 1 GROUP BY owner_id, "partition"
"""


PLAYLIST_ATTRIBUTES = ("name", "description", "owner_id", "public", "collaborative")


def daily_attributes(bronze: DataFrame) -> DataFrame:
    """Each playlist's attributes per load date; of several documents the greatest value of each."""
    return bronze.where(F.col("id").isNotNull()).withColumn("owner_id", F.col("owner.id")).groupBy("id", PARTITION_COL).agg(
        *[F.max(a).alias(a) for a in PLAYLIST_ATTRIBUTES])


def playlist_attribute_history(bronze: DataFrame) -> DataFrame:
    """Each playlist's name, description, owner and visibility, one row per period in which all stayed the same."""
    days = partition_sequence(bronze).select(PARTITION_COL, "day_index")
    attributes = PLAYLIST_ATTRIBUTES
    states = daily_attributes(bronze).join(days, PARTITION_COL)
    order = Window.partitionBy("id").orderBy("day_index")
    state = F.struct("day_index", *attributes)
    expected = F.struct((F.col("day_index") - 1).alias("day_index"), *attributes)
    starts = F.lag(state).over(order).eqNullSafe(expected)
    versions = states.withColumn("_starts", (~starts).cast("int")).withColumn("version", F.sum("_starts").over(order).cast("int"))
    last = bronze.agg(F.max(PARTITION_COL)).first()[0]
    return versions.groupBy("id", "version", *attributes).agg(
        F.min(PARTITION_COL).alias("valid_from"), F.max(PARTITION_COL).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to") == F.lit(last))


PLAYLIST_ATTRIBUTE_HISTORY_SQL = """
WITH days AS (SELECT "partition", row_number() OVER (ORDER BY "partition") AS d FROM (SELECT DISTINCT "partition" FROM playlist_bronze)),
s AS (SELECT id, d, "partition", max(name) AS name, max(description) AS description, max(owner.id) AS owner_id,
             bool_or(public) AS public, bool_or(collaborative) AS collaborative
      FROM playlist_bronze JOIN days USING ("partition") WHERE id IS NOT NULL GROUP BY ALL),
m AS (SELECT *, CASE WHEN lag(d) OVER w = d - 1 AND lag(name) OVER w IS NOT DISTINCT FROM name
                      AND lag(description) OVER w IS NOT DISTINCT FROM description AND lag(owner_id) OVER w IS NOT DISTINCT FROM owner_id
                      AND lag(public) OVER w IS NOT DISTINCT FROM public AND lag(collaborative) OVER w IS NOT DISTINCT FROM collaborative
                     THEN 0 ELSE 1 END AS starts FROM s WINDOW w AS (PARTITION BY id ORDER BY d)),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY id ORDER BY d) AS INTEGER) AS version FROM m)
SELECT id, version, name, description, owner_id, public, collaborative, min("partition") AS valid_from, max("partition") AS valid_to,
       max("partition") = (SELECT max("partition") FROM playlist_bronze) AS is_current
FROM v GROUP BY id, version, name, description, owner_id, public, collaborative
"""


def album_completeness(silver: DataFrame) -> DataFrame:
    """Per album, the share of its tracks seen in any playlist; above 1 if more were seen than it states."""
    albums = silver.where(F.col("id_album").isNotNull())
    daily = albums.groupBy("id_album", PARTITION_COL).agg(F.max("name_album").alias("name_album"), F.max("total_tracks").alias("total_tracks"))
    newest = daily.groupBy("id_album").agg(F.max_by(F.struct("name_album", "total_tracks"), PARTITION_COL).alias("newest"))
    seen = albums.groupBy("id_album").agg(F.count_distinct("id_track").alias("n_tracks_seen"))
    share = F.when(F.col("total_tracks") >= 1, F.col("n_tracks_seen") / F.col("total_tracks"))
    return newest.join(seen, "id_album").select("id_album", "newest.*", "n_tracks_seen").withColumn("share", share)


ALBUM_COMPLETENESS_SQL = """
WITH a AS (SELECT *, max("partition") OVER (PARTITION BY id_album) AS newest FROM track_silver WHERE id_album IS NOT NULL)
SELECT id_album, max(name_album) FILTER (WHERE "partition" = newest) AS name_album,
       max(total_tracks) FILTER (WHERE "partition" = newest) AS total_tracks, count(DISTINCT id_track) AS n_tracks_seen,
       CASE WHEN max(total_tracks) FILTER (WHERE "partition" = newest) >= 1
            THEN count(DISTINCT id_track) / max(total_tracks) FILTER (WHERE "partition" = newest) END AS share
FROM a GROUP BY id_album
"""


def track_retention_curve(silver: DataFrame) -> DataFrame:
    """The share of added tracks still in their playlist after each number of load dates.

    A product-limit estimate: stays that hadn't ended when last seen count
    among those at risk up to there, and never as removals.
    """
    days = partition_sequence(silver).select(PARTITION_COL, "day_index")
    first = days.select(F.col(PARTITION_COL).alias("valid_from"), F.col("day_index").alias("first"))
    last = days.select(F.col(PARTITION_COL).alias("valid_to"), F.col("day_index").alias("last"))
    start = silver.agg(F.min(PARTITION_COL)).first()[0]
    stays = track_membership_history(silver).where(F.col("valid_from") > F.lit(start)).join(first, "valid_from").join(last, "valid_to")
    present = silver.select("id_playlist", PARTITION_COL).distinct().join(days, PARTITION_COL).select(
        "id_playlist", (F.col("day_index") - 1).alias("last"), F.lit(1).alias("goes_on"))
    lengths = stays.join(present, ["id_playlist", "last"], "left").groupBy((F.col("last") - F.col("first") + 1).cast("int").alias("n_dates")).agg(
        F.count("*").alias("stays"), F.count("goes_on").alias("n_removed"))
    # From here on there is one row per number of load dates.
    every = lengths.agg(F.max("n_dates").alias("n")).where("n is not null").select(F.explode(F.sequence(F.lit(1), F.col("n"))).alias("n_dates"))
    counted = every.join(lengths, "n_dates", "left").na.fill(0)
    longer = Window.orderBy(F.desc("n_dates"))
    at_risk = counted.withColumn("n_at_risk", F.sum("stays").over(longer))
    share = F.product(1 - F.col("n_removed") / F.col("n_at_risk")).over(Window.orderBy("n_dates"))
    return at_risk.select("n_dates", "n_at_risk", "n_removed", share.alias("share_staying"))


TRACK_RETENTION_CURVE_SQL = """
WITH days AS (SELECT "partition" AS p, row_number() OVER (ORDER BY "partition") AS d FROM (SELECT DISTINCT "partition" FROM track_silver)),
s AS (SELECT DISTINCT id_playlist, id_track, d FROM track_silver JOIN days ON p = "partition" WHERE id_track IS NOT NULL),
g AS (SELECT *, d - row_number() OVER (PARTITION BY id_playlist, id_track ORDER BY d) AS island FROM s),
stays AS (SELECT id_playlist, min(d) AS a, max(d) AS b FROM g GROUP BY id_playlist, id_track, island HAVING min(d) > 1),
there AS (SELECT DISTINCT id_playlist, d FROM track_silver JOIN days ON p = "partition"),
ends AS (SELECT CAST(b - a + 1 AS INTEGER) AS n, t.d IS NOT NULL AS removed
         FROM stays LEFT JOIN there t ON t.id_playlist = stays.id_playlist AND t.d = b + 1),
c AS (SELECT CAST(r.k AS INTEGER) AS n_dates, count(*) FILTER (WHERE n >= r.k) AS n_at_risk, count(*) FILTER (WHERE n = r.k AND removed) AS n_removed
      FROM ends, (SELECT unnest(range(1, (SELECT max(n) + 1 FROM ends))) AS k) r GROUP BY r.k)
SELECT n_dates, n_at_risk, n_removed, product(1 - n_removed / n_at_risk) OVER (ORDER BY n_dates) AS share_staying FROM c
"""
