"""Playlist attribute history as a stored table that each load date is merged into.

A version's row lies in the partition of the last load date it was valid on.
So all rows that can change with a new load date lie in one partition: those
still valid move on to the new date's, those that ended stay. A merge
rewrites these two partitions and reads of the rest only the version numbers
of playlists that return or are new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.changes import PLAYLIST_ATTRIBUTES, daily_attributes, playlist_attribute_history
from tracklake.plans.lake import Lake
from tracklake.plans.swaps import finish_swaps, swap_partitions
from tracklake.schemas import PARTITION_COL, struct_type
from tracklake.sources.tables import overwrite, read_table

HISTORY_DDL = ("id string, version int, name string, description string, owner_id string, public boolean, "
               "collaborative boolean, valid_from string, valid_to string, is_current boolean")


def start_history(bronze: DataFrame, path: str) -> None:
    """Store the attribute history of the load dates that a bronze table has."""
    rows = playlist_attribute_history(bronze).select(*struct_type(HISTORY_DDL).fieldNames())
    overwrite(rows.withColumn(PARTITION_COL, F.col("valid_to")), path, (PARTITION_COL,))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, struct_type(f"{HISTORY_DDL}, {PARTITION_COL} string"), missing_ok=True).drop(PARTITION_COL)


def merge_load_date(spark: SparkSession, lake: Lake, path: str, rows: DataFrame, load_date: str) -> bool:
    """Merge one load date's bronze rows into the stored history; false if that date was merged before.

    Load dates are merged in ascending order, each once all its rows are in
    bronze. A playlist that the date lacks stops being current, even if it
    comes back later with the same attributes.
    """
    finish_swaps(spark, lake)
    schema = struct_type(f"{HISTORY_DDL}, {PARTITION_COL} string")
    stored = read_table(spark, path, schema, missing_ok=True)
    last = stored.agg(F.max(PARTITION_COL)).first()[0]
    if last is not None and load_date <= last:
        return False
    current = stored.where((F.col(PARTITION_COL) == F.lit(last)) & F.col("is_current"))
    states = daily_attributes(rows.where(F.col(PARTITION_COL) == F.lit(load_date))).drop(PARTITION_COL)

    both = current.alias("old").join(states.alias("new"), F.col("old.id") == F.col("new.id"), "full")
    same = reduce(lambda a, b: a & b, (F.col(f"old.{a}").eqNullSafe(F.col(f"new.{a}")) for a in PLAYLIST_ATTRIBUTES))
    here, there = F.col("old.id").isNotNull(), F.col("new.id").isNotNull()
    merged = both.withColumn("goes_on", here & there & same).checkpoint()

    kept = merged.where(here).select("old.*", "goes_on").withColumns({
        "valid_to": F.when(F.col("goes_on"), F.lit(load_date)).otherwise(F.col("valid_to")), "is_current": F.col("goes_on")})
    started = merged.where(there & ~F.col("goes_on")).select("new.*", F.col("old.version").alias("before"))
    absent = started.where("before is null").select("id")
    earlier = stored.select("id", "version").join(absent, "id", "left_semi").groupBy("id").agg(F.max("version").alias("earlier"))
    new = started.join(earlier, "id", "left").select(
        "id", (F.coalesce("before", "earlier", F.lit(0)) + 1).cast("int").alias("version"), *PLAYLIST_ATTRIBUTES,
        F.lit(load_date).alias("valid_from"), F.lit(load_date).alias("valid_to"), F.lit(True).alias("is_current"))
    columns = struct_type(HISTORY_DDL).fieldNames()
    # After a load date without any playlist, the last partition holds ended versions only.
    ended = stored.where((F.col(PARTITION_COL) == F.lit(last)) & ~F.col("is_current"))
    result = kept.select(*columns).unionByName(new.select(*columns)).unionByName(ended.select(*columns)).withColumn(PARTITION_COL, F.col("valid_to"))
    swap_partitions(spark, lake, path, result, [load_date] + ([last] if last else []))
    return True
