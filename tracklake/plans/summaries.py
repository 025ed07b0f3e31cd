"""Small tables kept per load date beside a large one.

A summary table has the large table's load dates as partitions. Each of its
rows carries a fingerprint of the data files that its load date had when it
was summarised. Comparing that with the files there are now tells which load
dates were added, rewritten or dropped, without reading a row: only those are
summarised again.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.plans.lake import Lake
from tracklake.plans.swaps import finish_swaps, swap_partitions
from tracklake.schemas import PARTITION_COL
from tracklake.sources.tables import only_partitions, read_table

FILES_COL = "source_files"
SKETCH_SIZE = 14


def file_fingerprints(table: DataFrame) -> dict[str, str]:
    """Per load date a digest of its data files' names, which are new whenever Spark writes.

    Spark's driver holds this listing for every table that it plans a scan of.
    """
    names = defaultdict(list)
    for path in table.inputFiles():
        folder, name = path.rsplit("/", 2)[1:]
        names[unquote(folder.split("=", 1)[1])].append(name)
    return {value: hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16] for value, found in names.items()}


def refresh_summary(spark: SparkSession, lake: Lake, table: DataFrame, path: str, summarise: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Bring the summary of a partitioned table up to date; returns the load dates summarised again or dropped.

    ``summarise`` takes rows of some load dates and gives rows with a
    ``partition`` column that follow from that load date's rows alone.
    """
    finish_swaps(spark, lake)
    schema = T.StructType([*summarise(table).schema, T.StructField(FILES_COL, T.StringType())])
    stored = read_table(spark, path, schema, missing_ok=True)
    # One row per load date.
    before = {row[0]: row[1] for row in stored.groupBy(PARTITION_COL).agg(F.min(FILES_COL)).collect()}
    now = file_fingerprints(table)
    changed = sorted(value for value in now if before.get(value) != now[value])
    dropped = sorted(set(before) - set(now))
    fingerprint = F.create_map(*[F.lit(x) for value in changed for x in (value, now[value])])[F.col(PARTITION_COL)] if changed else F.lit("")
    swap_partitions(spark, lake, path, summarise(only_partitions(table, changed)).withColumn(FILES_COL, fingerprint), changed + dropped)
    return changed + dropped


def playlist_counts(silver: DataFrame) -> DataFrame:
    """Rows per playlist and load date."""
    return silver.groupBy("id_playlist", PARTITION_COL).agg(F.count("*").alias("qtd"))


def total_counts(counts: DataFrame) -> DataFrame:
    """Rows per playlist over all load dates, from stored counts."""
    return counts.groupBy("id_playlist").agg(F.sum("qtd").alias("qtd"))


def distinct_sketches(silver: DataFrame) -> DataFrame:
    """Per load date a sketch of its tracks and one of its playlists.

    Each takes 16 KB. The relative error of an estimate has a standard
    deviation of 0.8 per cent, for one date as for many merged.
    """
    return silver.groupBy(PARTITION_COL).agg(
        F.hll_sketch_agg("id_track", F.lit(SKETCH_SIZE)).alias("tracks"), F.hll_sketch_agg("id_playlist", F.lit(SKETCH_SIZE)).alias("playlists"))


def distinct_in_range(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimates for one range of load dates, from stored sketches."""
    merged = sketches.where(F.col(PARTITION_COL).between(first, last)).agg(
        F.count("*").alias("n_partitions"), F.hll_union_agg("tracks").alias("tracks"), F.hll_union_agg("playlists").alias("playlists"))
    return merged.select(F.lit(first).alias("from_partition"), F.lit(last).alias("to_partition"), "n_partitions",
                         F.hll_sketch_estimate("tracks").alias("approx_tracks"), F.hll_sketch_estimate("playlists").alias("approx_playlists"))


def distinct_in_all_ranges(sketches: DataFrame) -> DataFrame:
    """Estimates for every range of load dates, from stored sketches.

    All ranges with the same start grow by one load date at a time, so each
    takes one merge. There is one row per load date to start from.
    """
    starts = sorted(row[0] for row in sketches.select(PARTITION_COL).collect())
    growing = Window.partitionBy("from_partition").orderBy(PARTITION_COL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = sketches.withColumn("from_partition", F.explode(F.filter(F.lit(starts), lambda start: start <= F.col(PARTITION_COL))))
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c).over(growing))
    return ranges.select("from_partition", F.col(PARTITION_COL).alias("to_partition"), F.count("*").over(growing).alias("n_partitions"),
                         estimate("tracks").alias("approx_tracks"), estimate("playlists").alias("approx_playlists"))
