"""Drawing the documents that are most like a target collection.

A document's weight says how much likelier its words are in the target than
in the whole corpus, by counts of hashed words; noise that follows from its
id turns taking the best scores into a weighted draw without replacement.

The draw needs exact ranks. Scores are sorted in parallel by regular
sampling: every task sorts its own run and gives every n-th row of it; the
sorted samples give the borders of segments of near-equal size; runs are
exchanged by segment and merged there; and the rows in the segments before
are what a segment's ranks start from. Segments that lie beyond the draw are
never exchanged.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.text import documents, stored

BUCKETS = 10_000
# Longest run of words that makes a feature.
MAX_WORDS = 1
SEED = 2024
MIN_WORDS, DRAWN_PERCENT = 20, 10
# Bytes that stand in words, with A-Z lower-cased; all others become a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def buckets_of(text: str | None, max_words: int = MAX_WORDS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to ``max_words`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = chain(words, *(map(b" ".join, zip(*(words[k:] for k in range(n)))) for n in range(2, max_words + 1)))
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64) % BUCKETS


def feature_counts(texts: DataFrame, max_words: int = MAX_WORDS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts first, so a task gives one row per
    bucket at most, and as many rows as there are buckets come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets_of(text.as_py(), max_words)[1], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """In thousandths, the logarithm of how much more frequent each bucket is in the target."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + BUCKETS) / ((s + 1.0) * (t_all + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def scored(docs: DataFrame, gains: np.ndarray, max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """Per document ``n_words``, ``n_features``, ``weight`` (mean gain) and ``score`` (weight and noise)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("h"))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            found = []
            for text, h in zip(batch.column(1), batch.column(2).to_pylist()):
                n_words, features = buckets_of(text.as_py(), max_words)
                weight = int(gain[features].sum()) // len(features) if len(features) else 0
                noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
                found.append((n_words, len(features), weight, weight + noise))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def segment_borders(runs: DataFrame, n_rows: int, segments: int) -> list[tuple]:
    """Up to ``segments - 1`` keys that part the rows into segments of near-equal size.

    ``runs`` is sorted within its partitions. Each gives every n-th of its
    rows, n being such that about ``segments`` squared come to the driver,
    however many rows there are.
    """
    step = max(1, n_rows // segments**2)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((step - 1 - seen) % step, len(batch), step)))
            seen += len(batch)

    found = runs.mapInArrow(sample, runs.schema).toArrow()
    found = found.sort_by([(name, "ascending") for name in found.column_names])
    places = np.unique(np.arange(1, segments) * len(found) // segments)
    return list(zip(*(column.to_pylist() for column in found.take(pa.array(places)).columns))) if len(found) else []


def ranked(rows: DataFrame, n_drawn: int) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest score, then 2, 3 and so on up to ``n_drawn``; null beyond.

    Of equal scores the smaller doc_id comes first, a null one before all;
    of rows that share both, the one with fewer features.
    """
    spark = rows.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [(-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(-2**63)).alias("b"), F.col("n_features").alias("c")]
    runs = rows.select(*key).sortWithinPartitions("a", "b", "c")
    borders = segment_borders(runs, rows.count(), segments)
    shared = spark.sparkContext.broadcast(borders)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(name).to_pylist() for name in "abc"))
            own = pa.array([bisect_right(shared.value, k) for k in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, own], [*batch.schema.names, "segment"])

    keyed = rows.select("*", *key)
    schema = keyed.withColumn("segment", F.lit(0)).schema
    placed = stored(keyed.mapInArrow(place, schema), "score-segments")
    sizes = {row.segment: row["count"] for row in placed.groupBy("segment").count().collect()}
    before, total = [], 0
    for segment in range(len(borders) + 1):
        before.append(total)
        total += sizes.get(segment, 0)
    last = max((k for k, start in enumerate(before) if start < n_drawn), default=-1)
    order = Window.partitionBy("segment").orderBy("a", "b", "c")
    rank = F.row_number().over(order) + F.get(F.lit(np.array(before, np.int64)), F.col("segment"))
    drawn = placed.where(F.col("segment") <= last).select(*rows.columns, rank.cast("long").alias("rank"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return drawn.unionByName(placed.where(F.col("segment") > last).select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, min_words: int = MIN_WORDS, drawn_percent: int = DRAWN_PERCENT,
             max_words: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank``.

    Of the documents with at least ``min_words`` words, ``drawn_percent`` in
    a hundred are drawn, by the highest scores. ``target`` is a table with a
    ``text`` column; of ``docs``, doc_id and text are read. A null or empty
    text has no features and weight 0; an empty target draws the documents
    with the rarest words. Rows that repeat an id are scored and drawn each
    for itself with the same noise, rows without an id with that of an empty
    id.
    """
    gains = bucket_gains(feature_counts(docs, max_words), feature_counts(target, max_words))
    rows = stored(scored(docs, gains, max_words, seed), "document-scores")
    long_enough = rows.where(F.col("n_words") >= min_words).drop("n_words")
    drawn = ranked(long_enough, drawn_percent * long_enough.count() // 100)
    return drawn.unionByName(rows.where(F.col("n_words") < min_words).drop("n_words").withColumn("rank", F.lit(None).cast("long")))


def importance_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts."""
    return resample(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
