"""Songs that a playlist lists more than once.

A song can stand under several track ids, which its recording code (ISRC)
then joins, and under several codes, which its track id joins. Items that
share either are linked, and links carry over. Only items whose id or code
repeats within their playlist are looked at, each linked to the first that
has the same, so work grows with the repeats and not with pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.graph import connected_components
from tracklake.schemas import PARTITION_COL

KEYS = ("id_track", "isrc")


def playlist_duplicate_songs(bronze: DataFrame) -> DataFrame:
    """Per document of the newest load date and repeated song the items' places and track ids.

    Documents of one playlist are judged each for itself; those with the same
    items count as one. A playlist of any length is spread over its keys.
    """
    newest = bronze.where(F.col(PARTITION_COL) == F.lit(bronze.agg(F.max(PARTITION_COL)).first()[0]))
    keys = F.transform("tracks.items", lambda item, at: F.struct(
        at.alias("position"), item["track"]["id"].alias("id_track"), item["track"]["external_ids"]["isrc"].alias("isrc")))
    documents = newest.where("id is not null").select("id", keys.alias("keys"))
    documents = documents.select("id", F.sha2(F.to_json(F.struct("id", "keys")), 256).alias("document"), "keys").dropDuplicates(["document"])
    items = documents.select("document", "id", F.inline("keys"))
    links = None
    for key in KEYS:
        keyed = items.where(F.coalesce(F.col(key), F.lit("")) != "")
        shared = keyed.groupBy("document", key).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
        found = keyed.join(shared, ["document", key]).select(
            F.struct("document", F.col("position").alias("position")).alias("src"), F.struct("document", F.col("first").alias("position")).alias("dst"))
        links = found if links is None else links.unionByName(found)
    links = links.checkpoint()
    songs = connected_components(links.select(F.col("src").alias("node")).distinct(), links.where("src <> dst").distinct())
    placed = songs.select("node.*", F.col("label.position").alias("song")).join(items, ["document", "position"])
    return placed.groupBy("document", "id", "song").agg(
        F.sort_array(F.collect_list("position")).alias("positions"), F.sort_array(F.collect_set("id_track")).alias("track_ids")).select(
        F.col("id").alias("id_playlist"), "positions", "track_ids").distinct()
