"""Quality rules whose limits follow each language and source.

A fixed limit on, say, symbols per word is wrong for some source or other.
Here the limits come from the corpus: every (language, source) pair gets
quantile sketches of a few measures, which are merged for the language as a
whole. A sketch counts values in fixed bins, so it comes out the same however
rows are dealt, and so do the verdicts. A pair's limits lie between its own and its language's, the nearer to
its own the more documents it has, and a document is turned away when a
measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.text import WHITE_SPACE, documents, stored, whole_text, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The language counts in a source's limits as much as this many of the source's documents.
LANGUAGE_WEIGHT = 20
# How many spreads beyond the quartiles a measure may lie.
FENCE = 3.0
# Measure: the least spread assumed, so that a group of near-equal documents
# doesn't turn away one that differs a little.
MEASURES = {
    "symbols_per_word": 0.1,
    "words_repeated": 0.1,
    "lines_repeated": 0.1,
    "chars_per_word": 1.0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_counts(docs: DataFrame) -> DataFrame:
    """Adds to ``row`` (the whole input row) the counts the rules work on."""
    text = whole_text(F.col("row.text"))
    staged = docs.select(F.struct("*").alias("row")).select(
        "row", words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "").alias("lines"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
    )
    staged = staged.select(
        "row", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    after = lambda k: F.slice("hashes", k, F.greatest(F.size("hashes") - 2, F.lit(0)))
    staged = staged.withColumn(
        "windows", F.transform(F.arrays_zip(after(1).alias("a"), after(2).alias("b"), after(3).alias("c")),
                               lambda w: F.xxhash64(w))).drop("hashes")
    # Where a window repeats, the windows are sorted by hash so that equal ones
    # are neighbours: n log n steps however long or repetitive the text is.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    staged = staged.withColumn("windows", F.when(repeats, F.sort_array(F.arrays_zip(
        F.col("windows").alias("h"), F.sequence(F.lit(0), F.size("windows") - 1).alias("i")))))
    twice = F.filter("windows", lambda w, j: (w["h"] == F.get("windows", j + 1)["h"])
                     | ((j > 0) & (w["h"] == F.get("windows", F.greatest(j - 1, F.lit(0)))["h"])))
    staged = staged.withColumn("starts", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("windows")
    covered = F.aggregate(
        F.transform("starts", lambda s, j: F.least(F.coalesce(F.get("starts", j + 1) - s, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, x: total + x)
    return staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def with_measures(counted: DataFrame) -> DataFrame:
    per_word = lambda c: F.col(c).cast("double") / F.when(F.col("n_words") > 0, F.col("n_words"))
    return counted.withColumns({
        "symbols_per_word": per_word("n_symbols"),
        "words_repeated": per_word("n_repeat_words"),
        "lines_repeated": F.col("n_dup_lines").cast("double") / F.when(F.col("n_lines") > 0, F.col("n_lines")),
        "chars_per_word": per_word("word_chars"),
    })


def bin_of(value: Column, least: float) -> Column:
    """The bin of a value: bins are a hundredth of ``least`` wide near 0 and one per cent wide far from it."""
    return F.round(F.asinh(value / least) * 100).cast("int")


def value_of(number: Column, least: Column) -> Column:
    return F.sinh(number / 100) * least


def quartiles(sketches: DataFrame, group: list[str]) -> DataFrame:
    """Per group and measure the number of values, and the first and third quartile."""
    so_far = Window.partitionBy(*group, "measure").orderBy("bin")
    counted = sketches.withColumn("below", F.sum("n").over(so_far)).withColumn("total", F.sum("n").over(Window.partitionBy(*group, "measure")))
    least = F.element_at(F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair]), F.col("measure"))
    at = lambda share: value_of(F.min(F.when(F.col("below") >= share * F.col("total"), F.col("bin"))), F.first(least))
    return counted.groupBy(*group, "measure").agg(F.first("total").alias("n"), F.array(at(0.25), at(0.75)).alias("quartiles"))


def limits(measured: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest value allowed for each measure.

    The quartiles of source and language are averaged, a source of n
    documents having the weight w = n / (n + LANGUAGE_WEIGHT). Where the two
    differ, the spread grows by w (1 - w) of the difference: from w = 1/3 on,
    which is 10 documents, the middle half of a source is within its limits
    however far it is from its language.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), bin_of(F.col(m), least).alias("bin")) for m, least in MEASURES.items()])
    sketches = measured.select("lang", "source", F.inline(values)).where("bin is not null").groupBy("lang", "source", "measure", "bin").agg(
        F.count("*").alias("n"))
    languages = sketches.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n"))
    both = quartiles(sketches, ["lang", "source"]).alias("s").join(
        quartiles(languages, ["lang"]).alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")) & (F.col("s.measure") == F.col("l.measure")))
    weight = F.col("s.n") / (F.col("s.n") + LANGUAGE_WEIGHT)
    own, common = F.col("s.quartiles"), F.col("l.quartiles")
    low, high = (weight * own[k] + (1 - weight) * common[k] for k in (0, 1))
    apart = F.greatest(*[F.abs(own[k] - common[k]) for k in (0, 1)])
    of = lambda m, value: F.max(F.when(F.col("s.measure") == m, value))
    spread = lambda least: (F.greatest(high - low, F.lit(least)) + weight * (1 - weight) * apart) * FENCE
    return both.groupBy("s.lang", "s.source").agg(*[
        column for m, least in MEASURES.items()
        for column in (of(m, low - spread(least)).alias(f"low_{m}"), of(m, high + spread(least)).alias(f"high_{m}"))])


def judge(docs: DataFrame, whole_rows: bool = True) -> DataFrame:
    """``row`` with its counts, ``base_failed`` and ``kept``.

    ``docs`` needs text, lang and source; other columns, whatever their
    names, stay inside ``row``. With ``whole_rows`` false, ``row`` keeps
    only doc_id. A null or empty text has no words and fails the base rule;
    null languages and sources form groups of their own; repeated rows are
    judged alike, each for itself; an empty table gives an empty result.
    """
    measured = with_measures(with_counts(docs)).select(
        (F.col("row") if whole_rows else F.struct("row.doc_id")).alias("row"),
        F.col("row.lang").alias("lang"), F.col("row.source").alias("source"), *COUNTS, *MEASURES)
    measured = stored(measured, "quality-measures")
    fences = stored(limits(measured), "quality-limits").alias("f")
    joined = measured.alias("m").join(
        fences, F.col("m.lang").eqNullSafe(F.col("f.lang")) & F.col("m.source").eqNullSafe(F.col("f.source")), "left")
    inside = reduce(lambda a, b: a & b, (F.coalesce(F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")), F.lit(True))
                                         for m in MEASURES))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return joined.select("row", *COUNTS, failed.alias("base_failed"), (~failed & inside).alias("kept"))


def filter_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return judge(documents(spark, tables), whole_rows=False).select("row.doc_id", *COUNTS, "base_failed", "kept")
