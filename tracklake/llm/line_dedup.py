"""Removing lines that an earlier document already has.

Only hashes travel: each line becomes two 64-bit hashes with its document
and position. They are range-partitioned and sorted by hash, document and
position, so one pass over a partition streams past the first occurrence of
every line. A line held by very many documents is spread over ``SLICES``
groups by document, whose first occurrences then meet in one small row
each. What comes back is a bitmap of kept lines per document, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.text import WHITE_SPACE, documents, lower_ascii, stored, whole_text

MIN_CHARS = 10
SLICES = 256
LINE = ("h1", "h2")
# A row: its document, and which of its texts if several rows have that id.
ROW = ("doc_id", "text_hash")


def line_occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """A row for each line long enough to count, by the hashes of its trimmed, lower-cased text."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.hash("text").alias("text_hash"), F.posexplode(F.split(whole_text(), "\n")).alias("pos", "line"))
    lines = lines.select(*ROW, "pos", F.trim("line", F.lit(WHITE_SPACE)).alias("line"))
    key = lower_ascii(F.col("line"))
    return lines.where(F.char_length("line") >= min_chars).select(
        F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"), *ROW, "pos")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per row that loses lines: ``keep``, its lines as 64-bit words, a set bit for a kept line.

    Words in which every line stays are left out, so the bitmap is as short
    as the document's repeated part.
    """
    group = Window.partitionBy(*LINE, "slice")
    lines = stored(line_occurrences(docs, min_chars), "lines")
    streamed = lines.repartitionByRange(*LINE, "slice").withColumn(
        "first", F.first("doc_id").over(group.orderBy("doc_id", "pos")))
    firsts = streamed.groupBy(*LINE, "slice").agg(F.min("first").alias("first"), F.max("doc_id").alias("last"))
    owners = firsts.groupBy(*LINE).agg(F.min("first").alias("owner"), F.max("last").alias("last")).where("owner < last")
    by_slice = firsts.select(*LINE, "slice").join(owners.select(*LINE, "owner"), [*LINE])
    dropped = streamed.join(by_slice, [*LINE, "slice"]).where("doc_id > owner")
    words = dropped.groupBy(*ROW, F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos % 64)"))).alias("bits"))
    return words.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def dropped_positions(keep: Column) -> Column:
    """The positions of the lines that a bitmap drops."""
    return F.flatten(F.transform(keep, lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(w["bits"], b) == 0),
        lambda b: w["word"] * 64 + b)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``row`` (the whole input row), ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line is compared without white space at its ends and with A-Z
    lower-cased. If it has at least ``min_chars`` characters and several
    documents hold it, only the one with the smallest doc_id keeps it, as
    often as it stands there; all other lines stay. A null or empty text is
    one empty line. Rows with a null doc_id keep their lines and take none
    from others; rows that repeat a doc_id count as one document, but each
    loses only lines of its own text. Other
    columns, whatever their names, stay inside ``row``.
    """
    rows = docs.select("doc_id", F.hash("text").alias("text_hash"), F.struct("*").alias("row"))
    joined = rows.join(keep_bitmaps(docs, min_chars), [*ROW], "left")
    split = joined.select("row", "keep", F.split(whole_text(F.col("row.text")), "\n").alias("lines"))
    places = split.select("row", "keep", "lines", F.when(F.col("keep").isNotNull(), F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions(F.col("keep")))).alias("places"))
    kept = F.when(F.col("keep").isNull(), whole_text(F.col("row.text"))).otherwise(
        F.array_join(F.transform("places", lambda i: F.get("lines", i)), "\n"))
    return places.select("row", kept.alias("kept_text"), F.size("lines").cast("long").alias("n_lines"),
                         F.when(F.col("keep").isNull(), 0).otherwise(F.size("lines") - F.size("places"))
                         .cast("long").alias("n_dropped"))


def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """The documents with their repeated lines taken out of ``text``."""
    return drop_repeated_lines(docs).select(F.col("row").withField("text", F.col("kept_text")).alias("row")).select("row.*")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many lines it had and lost, and the digest of what is left."""
    return drop_repeated_lines(documents(spark, tables)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
