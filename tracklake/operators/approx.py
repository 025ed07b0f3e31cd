"""Approximate aggregates: sketches that stay small however large the table.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), merged
  partially per partition;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: the frequent-items summary of Karp, Schenker and
  Papadimitriou (``freqItems``), which keeps at most 1/support candidates
  per partition and misses no item above the support, followed by an
  exact count of those few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.dimensions import artist_credits
from tracklake.schemas import PARTITION_COL

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# Logarithm of the registers of an artist's full sketch: a relative error of 0.8%.
REACH_LOG_K = 14
# Quantile summary accuracy: rank error at most 1/accuracy of the list length.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tracks_per_day(silver: DataFrame) -> DataFrame:
    """Estimated distinct tracks and playlists per load date."""
    return silver.groupBy(PARTITION_COL).agg(
        F.approx_count_distinct("id_track", DISTINCT_RSD).alias("approx_tracks"),
        F.approx_count_distinct("id_playlist", DISTINCT_RSD).alias("approx_playlists"),
    )


def approx_artist_reach(silver: DataFrame) -> DataFrame:
    """Estimated distinct playlists per credited track artist, over all load dates.

    Most artists are in few playlists. Their sketches stay sparse: they take
    a few bytes and count exactly.
    """
    credits = artist_credits(silver).where(F.col("role") == "track")
    sketches = credits.groupBy("id_artist").agg(F.hll_sketch_agg("id_playlist", F.lit(REACH_LOG_K)).alias("sketch"))
    return sketches.select("id_artist", F.hll_sketch_estimate("sketch").alias("approx_playlists"))


def approx_playlist_length_quantiles(silver: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of playlist length (rows) per load date."""
    lengths = silver.groupBy(PARTITION_COL, "id_playlist").agg(F.count(F.lit(1)).alias("n_rows"))
    q = F.percentile_approx("n_rows", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy(PARTITION_COL).agg(q.alias("q")).select(
        PARTITION_COL,
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )


def approx_top_tracks(silver: DataFrame, report_share: float = 0.01, exclude_share: float = 0.005) -> DataFrame:
    """Tracks holding at least ``report_share`` of all rows with a track id.

    The frequent-items pass returns a superset of every track above
    ``exclude_share`` (at most 1/exclude_share of them); only those
    candidates are then counted, through a broadcast semi join whose size
    is bounded by that same number. Counts are exact for reported tracks.
    """
    tracks = silver.where(F.col("id_track").isNotNull()).select("id_track")
    total = tracks.count()
    if total == 0:
        return tracks.select("id_track", F.lit(0).cast("bigint").alias("approx_count")).limit(0)
    candidates = tracks.freqItems(["id_track"], exclude_share).first()[0]
    spark = silver.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates], "id_track string")
    counted = tracks.join(F.broadcast(cand), "id_track", "left_semi").groupBy("id_track").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counted.where(F.col("approx_count") >= F.lit(report_share * total))


def exact_top_tracks(silver: DataFrame, share: float) -> DataFrame:
    """Exact per-track row counts at or above a share of all rows with a track id (for checking)."""
    tracks = silver.where(F.col("id_track").isNotNull())
    total = tracks.count()
    counts = tracks.groupBy("id_track").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total))

