"""Erasing a user from the lake on request.

Their own playlists go, under every id that one of their documents has, from
landing, bronze and silver; where they only added items to playlists of
others, the items stay and their name goes. Landing is read again by every
daily load, so it has to be cleaned as well: it is kept as a table of files
(:func:`store_landing`), of which only the days holding such files are
rewritten.

The ids are written to the journal before anything changes, so an
interrupted erasure can be started again and misses nothing. The journal's
finished batches and swaps may still hold the user's rows; let the storage
expire them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.control import compact_date, utc_date
from tracklake.operators import users
from tracklake.plans.lake import Lake, stored_bronze_schema, stored_silver_schema
from tracklake.plans.promote import resume_interrupted
from tracklake.plans.swaps import swap_partitions
from tracklake.schemas import LANDING_DDL, PARTITION_COL, struct_type
from tracklake.sources.tables import only_partitions, overwrite, read_table, stored

LANDING_TABLE_DDL = f"{LANDING_DDL}, {PARTITION_COL} string"
COUNTS = ("n_deleted", "n_changed", "n_left")


def store_landing(files: DataFrame, path: str) -> None:
    """Keep a landing listing as a table, partitioned by the UTC day a file was last written."""
    overwrite(files.withColumn(PARTITION_COL, compact_date(utc_date(F.col("modified_at")))), path, (PARTITION_COL,))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A landing table as a listing, which the loads take."""
    return read_table(spark, path, struct_type(LANDING_TABLE_DDL)).drop(PARTITION_COL)


def _count(rows: DataFrame) -> DataFrame:
    """Per partition the rows to delete, those of the rest to change, and the rest."""
    return rows.groupBy(PARTITION_COL).agg(
        F.count_if("deleted").alias("n_deleted"), F.count_if(~F.col("deleted") & F.col("changed")).alias("n_changed"),
        F.count_if(~F.col("deleted")).alias("n_left"))


def _erase_rows(spark: SparkSession, lake: Lake, path: str, flagged: DataFrame, clean: Callable[[DataFrame], DataFrame],
                on_stage: Callable[[str], None] | None) -> list[tuple]:
    """Rewrite the partitions of a table that hold rows to delete or change; returns its counts per partition."""
    counts = [(row[PARTITION_COL], *(row[c] for c in COUNTS)) for row in _count(flagged).collect()]
    touched = [value for value, deleted, changed, _ in counts if deleted or changed]
    swap_partitions(spark, lake, path, clean(only_partitions(flagged, touched).where(~F.col("deleted"))), touched, on_stage)
    return counts


def erase_user(spark: SparkSession, lake: Lake, landing: str, user: str | None,
               on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Erase ``user`` from bronze, silver and the landing table at ``landing``.

    Returns per table and partition (``landing``: one row, counting files)
    how many rows were deleted, how many of the others changed, and how many
    are left. ``on_stage`` is called whenever a table is about to change.
    """
    resume_interrupted(spark, lake, None)
    bronze = read_table(spark, lake.bronze, stored_bronze_schema(spark, lake), missing_ok=True)
    silver = read_table(spark, lake.silver, stored_silver_schema(spark, lake), missing_ok=True)
    parsed = users.parsed_landing(read_landing(spark, landing), user)
    documents = users.documents_of_files(parsed)

    journal = f"{lake.journal}/erasure-{hashlib.sha256((user or '').encode()).hexdigest()[:16]}"
    users.playlists_of(user, bronze, documents).write.mode("append").parquet(journal)
    playlists = read_table(spark, journal, struct_type("id string")).distinct()
    own = playlists.select("id", F.lit(True).alias("own"))
    owned = F.coalesce("own", F.lit(False)) | F.coalesce(F.col("owner_id") == F.lit(user), F.lit(False))

    flagged = silver.join(own.withColumnRenamed("id", "id_playlist"), "id_playlist", "left").select(
        *silver.columns, F.coalesce("own", F.lit(False)).alias("deleted"), F.lit(False).alias("changed"))
    counts = [("silver", *row) for row in _erase_rows(spark, lake, lake.silver, flagged, lambda rows: rows.select(*silver.columns), on_stage)]

    added = F.coalesce(F.size(users.added_by(user)) > 0, F.lit(False))
    flagged = bronze.withColumn("owner_id", F.col("owner.id")).join(own, "id", "left").select(
        *bronze.columns, owned.alias("deleted"), added.alias("changed"))
    unnamed = F.transform("tracks.items", lambda item: F.when(
        item["added_by"]["id"] == F.lit(user), item.withField("added_by", F.lit(None))).otherwise(item))
    tracks = F.when(F.col("changed"), F.col("tracks").withField("items", unnamed)).otherwise(F.col("tracks")).alias("tracks")
    clean = lambda rows: rows.select(*[tracks if c == "tracks" else c for c in bronze.columns])
    counts += [("bronze", *row) for row in _erase_rows(spark, lake, lake.bronze, flagged, clean, on_stage)]

    counts.append(("landing", None, *_erase_files(spark, lake, landing, user, parsed, documents.join(own, "id", "left").select(
        "file_path", "place", owned.alias("deleted"), (F.size("additions") > 0).alias("changed")), playlists, on_stage)))
    overwrite(spark.createDataFrame([], "id string"), journal)
    return spark.createDataFrame(counts, f"table_name string, {PARTITION_COL} string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _erase_files(spark: SparkSession, lake: Lake, landing: str, user: str | None, parsed: DataFrame, documents: DataFrame,
                 playlists: DataFrame, on_stage: Callable[[str], None] | None) -> tuple[int, int, int]:
    """Rewrite the files that name the user, and delete those that lose their last document or can't be parsed."""
    by_file = documents.groupBy("file_path").agg(
        F.collect_list(F.when(F.col("deleted"), F.col("place"))).alias("dropped"), F.count("*").alias("n_documents"),
        F.count_if(F.col("deleted") | F.col("changed")).alias("n_named"))
    whole = by_file.where("n_named > 0").select("file_path", "dropped", (F.size("dropped") == F.col("n_documents")).alias("deleted"))
    broken = users.broken_files_naming(parsed, user, playlists).select("file_path", F.array().cast("array<int>").alias("dropped"), F.lit(True).alias("deleted"))
    # Stored, so Spark knows how few they are and needn't shuffle the texts of all files to find them.
    named = stored(whole.unionByName(broken), "named-files")

    files = read_table(spark, landing, struct_type(LANDING_TABLE_DDL))
    found = files.join(named, "file_path")
    # One row per day.
    touched = [row[0] for row in found.select(PARTITION_COL).distinct().collect()]
    body = users.without_user("body", "dropped", user)
    rewritten = found.where(~F.col("deleted")).withColumn("body", body).withColumn("size_bytes", F.octet_length("body").cast("long"))
    others = only_partitions(files, touched).join(named.select("file_path"), "file_path", "left_anti")
    n_files, n_deleted, n_named = parsed.count(), named.where("deleted").count(), named.count()
    swap_partitions(spark, lake, landing, others.select(*files.columns).unionByName(rewritten.select(*files.columns)), touched, on_stage)
    return n_deleted, n_named - n_deleted, n_files - n_deleted
