"""Mixing sources to target weights.

Each source gets a target in words. Whole copies cover most of it; which
documents give one copy more is decided by a threshold on the hash of their
id. The threshold is found without sorting: words are summed by source and
hash bucket, the bucket in which the budget runs out is split into finer
buckets, and so on, so each step reads one bucket of each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.text import WORD, documents, stored, whole_text

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Bits of the hash that each step adds to a bucket's number, and how many steps.
BITS, STEPS = 12, 4


def document_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 64 - BITS * STEPS)


def bucket(step: int) -> Column:
    return F.shiftright("hash", BITS * (STEPS - 1 - step))


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source its words and its target.

    Sources in code point order, null last, weigh ``WEIGHTS`` in turn and
    share all words by weight. No target exceeds ``MAX_COPIES`` times its
    source; what is cut off goes to the others by weight. In order of
    cap per weight, the level at which that settles is the highest of
    (words not yet given) / (weight not yet served).
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank - 1) % len(WEIGHTS) + 1))
    weighted = weighted.withColumn("cap", F.col("source_size") * MAX_COPIES)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = lambda total, part: F.sum(total).over(everything) - F.coalesce(F.sum(part).over(before), F.lit(0))
    levelled = weighted.withColumn("level", left("source_size", "cap") / left("weight", "weight"))
    target = F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def thresholds(sized: DataFrame) -> DataFrame:
    """Per source its target, its whole copies, and the hash below which documents give one more."""
    targets = stored(source_targets(sized), "mix-targets")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select("*", copies.cast("int").alias("copies"), F.lit(0).cast("long").alias("edge"),
                           (F.col("target") - copies * F.col("source_size")).alias("budget"))
    for step in range(STEPS):
        inside = sized.select("source", "hash", "size").alias("d").join(
            state.select("source", "edge").alias("s"),
            F.col("d.source").eqNullSafe(F.col("s.source")) & (F.lit(True) if not step else bucket(step - 1) == F.col("s.edge")))
        sums = inside.groupBy("d.source", bucket(step).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("before", F.sum("words").over(upto) - F.col("words")).alias("b")
        state = stored(state.alias("s").join(
            sums, F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("b.before") <= F.col("s.budget")), "left",
        ).groupBy("s.source", "s.source_size", "s.target", "s.copies", "s.budget").agg(
            F.max_by(F.struct("b.bucket", "b.before", "b.words"), "b.bucket").alias("last")).select(
            "source", "source_size", "target", "copies", F.coalesce("last.bucket", F.lit(0)).alias("edge"),
            (F.col("budget") - F.coalesce("last.before", F.lit(0))).alias("budget"), "last.words"), "mix-edges")
    # The last bucket goes whole to the side that comes nearer to the target.
    return state.select("source", "source_size", "target", "copies",
                        (F.col("edge") + F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)).alias("below"))


def mix(docs: DataFrame) -> DataFrame:
    """``row`` (the whole input row), ``size``, ``source_size``, ``target`` and ``times``, how often the mix takes it.

    The choice depends on doc_id and the sums alone, so reruns agree and
    repeated rows are taken alike. A null text has no words; documents with
    a null source form a source of their own; null ids share one hash.
    Other columns, whatever their names, stay inside ``row``.
    """
    sizes = docs.select("source", document_hash().alias("hash"), F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))
    edges = stored(thresholds(stored(sizes, "mix-sizes")), "mix-thresholds").alias("t")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), document_hash().alias("hash"),
                       F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))
    times = F.least(F.col("copies") + (F.col("hash") < F.col("below")).cast("int"), F.lit(MAX_COPIES))
    return rows.join(edges, F.col("of").eqNullSafe(F.col("t.source"))).select(
        "row", "size", "source_size", "target", times.alias("times"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    return mix(docs).select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document the words it has, its source's words and target, and the words the mix takes from it."""
    return mix(documents(spark, tables)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
