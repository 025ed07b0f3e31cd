"""Making silver right again from bronze.

What silver should hold of a promoted playlist and load date follows from
bronze. Replays of rows with null keys leave extra copies there, and lost or
altered rows stay unnoticed by the merges. Expected and stored rows are
compared by their hashes, so only load dates with a difference are rewritten,
and whole rows travel for those alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.control import is_pending
from tracklake.operators.nested import SILVER_SELECT, flatten_tracks
from tracklake.plans.lake import Lake, stored_bronze_schema, stored_silver_schema
from tracklake.plans.promote import resume_interrupted
from tracklake.plans.swaps import swap_partitions
from tracklake.schemas import PARTITION_COL
from tracklake.sources.tables import only_partitions, read_table

PAIR = ("id_playlist", PARTITION_COL)


def aligned(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """``rows`` with the columns of another frame, null where they lack one."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in columns.schema.fields if f.name not in rows.columns}
    return rows.withColumns(missing).select(*columns.columns)


def row_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per load date how many rows are ``lost``, and how many ``extra``; dates without either are left out.

    Rows are told apart by two 64-bit hashes of all their values, nulls
    included, and counted: a row stored twice but expected once is one extra.
    """
    def hashed(rows: DataFrame, sign: int) -> DataFrame:
        text = F.to_json(F.struct(*sorted(rows.columns)), {"ignoreNullFields": "false"})
        return rows.select(PARTITION_COL, text.alias("text")).select(
            PARTITION_COL, F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.lit(sign).alias("sign"))

    counted = hashed(expected, 1).unionByName(hashed(stored, -1)).groupBy(PARTITION_COL, "a", "b").agg(F.sum("sign").alias("n"))
    return counted.where("n <> 0").groupBy(PARTITION_COL).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("lost"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("extra"))


def repair_silver(spark: SparkSession, lake: Lake, on_stage: Callable[[str], None] | None = None) -> list[tuple[str, int, int]]:
    """Give every promoted playlist and load date exactly the rows that bronze has for it.

    Rows of load dates that bronze no longer keeps, and of playlists that
    were not promoted on a date, stay as they are. Returns the repaired load
    dates with the number of rows that were lost and extra there.
    """
    resume_interrupted(spark, lake, None)
    bronze = read_table(spark, lake.bronze, stored_bronze_schema(spark, lake), missing_ok=True)
    silver = read_table(spark, lake.silver, stored_silver_schema(spark, lake), missing_ok=True)
    promoted = bronze.where(F.col("id").isNotNull() & ~is_pending())
    pairs = promoted.select(F.col("id").alias("id_playlist"), PARTITION_COL).distinct()
    expected = aligned(flatten_tracks(promoted), silver)
    # One row per load date.
    found = row_differences(expected, silver.join(pairs, [*PAIR], "left_semi")).collect()
    touched = [row[PARTITION_COL] for row in found]
    others = only_partitions(silver, touched).join(only_partitions(pairs, touched), [*PAIR], "left_anti").select(*silver.columns)
    swap_partitions(spark, lake, lake.silver, only_partitions(expected, touched).unionByName(others), touched, on_stage)
    return sorted((row[PARTITION_COL], row.lost, row.extra) for row in found)


# Silver after a repair.
REPAIR_SILVER_SQL = f"""
SELECT * FROM track_silver s WHERE NOT EXISTS (
  SELECT 1 FROM playlist_bronze b WHERE b.id = s.id_playlist AND b."partition" = s."partition" AND b.datesilver IS NOT NULL)
UNION ALL
SELECT {SILVER_SELECT} FROM (
  SELECT id, "partition", unnest(tracks.items) AS item FROM playlist_bronze WHERE id IS NOT NULL AND datesilver IS NOT NULL)
"""
