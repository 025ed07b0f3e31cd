"""Finding licence notices in text.

A notice may stand anywhere: within a line, over several lines, behind
comment marks. Texts are read as one row of words. The places where bigrams
of a notice stand mark the stretches it may be made of, and every run of
words from one such stretch to another is compared with the notice by the
Dice coefficient of their distinct word bigrams. Most texts hold too few of
a notice's rare bigrams to be compared at all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.text import documents, lower_ascii, whole_text

MIN_DICE = 0.8
# SPDX identifier and notice, in the wording that projects put into their files.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((license_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
       f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for license_id, name, version in (
          ("GPL-3.0", "GNU General Public License", "3"), ("GPL-2.0", "GNU General Public License", "2"),
          ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
          ("AGPL-3.0", "GNU Affero General Public License", "3"))),
    # Whole licence texts.
    *((path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")) for path in sorted(Path(__file__).with_name("notices").glob("*.txt"))),
)


NOTICE = "notice int, license string, pairs array<array<string>>, n_rare int, least_rare int, least_common int, longest int"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def bigrams(words: Column) -> Column:
    """Hashes of neighbouring word pairs."""
    after = lambda w, k: F.slice(w, k, F.greatest(F.size(w) - 1, F.lit(0)))
    return bound(words, lambda w: F.zip_with(after(w, 1), after(w, 2), lambda a, b: F.xxhash64(a, b)))


def notice_table(spark: SparkSession, notices=NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per notice: its distinct bigrams, the rare ones, and what a similar passage has at least.

    A similar passage lacks at most a certain number of the notice's
    bigrams, so of any larger choice of them it has the rest. The choice
    falls on the longest, which other texts have least often.
    """
    rows = []
    for number, (license_id, notice) in enumerate(notices):
        words = re.findall("[a-z0-9]+", notice.lower())
        pairs = sorted(set(zip(words, words[1:])), key=lambda p: (-len(p[0]) - len(p[1]), p))
        least = math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
        least_rare = max(1, least // 8)
        longest = math.floor((len(words) - 1) * (2 - min_dice) / min_dice + 1e-9)
        rows.append((number, license_id, [list(p) for p in pairs], len(pairs) - least + least_rare, least_rare, least, longest))
    return spark.createDataFrame(rows, NOTICE).withColumn(
        "pairs", F.transform("pairs", lambda p: F.xxhash64(p[0], p[1]))).withColumn("rare", F.slice("pairs", 1, F.col("n_rare")))


def among(hashes: Iterable[int]) -> str:
    """SQL for being one of these hashes; Spark looks such a list up in a set."""
    return f"IN ({','.join(f'{h}L' for h in hashes)})"


def places_of(pairs: dict[int, list[int]]) -> Column:
    """Where in ``grams`` the bigrams of ``notice`` stand, given every notice's."""
    held = " ".join(f"WHEN {notice} THEN g {among(own)}" for notice, own in pairs.items())
    return F.expr(f"filter(transform(grams, (g, i) -> CASE WHEN CASE notice {held} END THEN i END), i -> i IS NOT NULL)")


def close_windows(places: Column, min_dice: float) -> Column:
    """The runs of bigrams in ``grams`` that are close to the notice with ``pairs``, whose bigrams stand at ``places``.

    The closest run begins and ends with a whole stretch of the notice's
    bigrams, as taking in more of them never makes it less close. Nor does
    it begin or end with a stretch that is short against the gap behind it.
    A stretch is only looked at as a beginning if enough of the notice's
    bigrams follow within the longest run allowed, and only with the
    stretches within that reach, so work grows with the text and not with
    its square. Runs compete by counting every bigram; how close those that
    remain are is then measured over distinct ones.
    """
    def stretches(p: Column) -> Column:
        numbered = F.transform(p, lambda at, n: F.struct(at.alias("at"), n.alias("n")))
        edge = lambda step: F.filter(numbered, lambda x: F.coalesce(F.get(p, x["n"] + step) != x["at"] + step, F.lit(True)))
        return F.zip_with(edge(-1), edge(1), lambda a, b: F.struct(
            a["at"].alias("start"), a["n"].alias("before"), b["at"].alias("end"), b["n"].alias("last")))

    def marked(runs: Column) -> Column:
        room = lambda r: (r["end"] - r["start"] + 1) * (2 / min_dice)
        return F.transform(runs, lambda r, n: F.struct(
            r["start"].alias("start"), r["before"].alias("before"), r["end"].alias("end"), r["last"].alias("last"),
            F.coalesce(F.get(runs, n + 1)["start"] - r["start"] <= room(r), F.lit(False)).alias("opens"),
            F.coalesce(r["end"] - F.get(runs, n - 1)["end"] <= room(r), F.lit(False)).alias("closes")))

    def counted(a: Column, b: Column) -> Column:
        size = b["end"] - a["start"] + 1
        common = F.least(b["last"] - a["before"] + 1, F.size("pairs"))
        return F.struct((2.0 * common / (size + F.size("pairs"))).alias("dice"), (size + 1).alias("n_words"), a["start"].alias("first_word"))

    def measured(w: Column) -> Column:
        return bound(F.slice("grams", w["first_word"] + 1, w["n_words"] - 1), lambda part: F.struct(
            (2.0 * F.size(F.array_intersect(part, "pairs")) / (F.size(F.array_distinct(part)) + F.size("pairs"))).alias("dice"),
            w["n_words"].alias("n_words"), (-F.col("notice")).alias("order"), w["first_word"].alias("first_word"), F.col("license").alias("license")))

    fits = lambda a, b: ((b["last"] - a["before"] + 1 >= F.col("least_common")) & (b["end"] - a["start"] < F.col("longest"))
                         & ((a["start"] == b["start"]) | (a["opens"] & b["closes"] & (a["start"] < b["start"]))))
    # Stretches have a gap between them, so no more than every other word starts one.
    reach = (F.col("longest") / 2).cast("int") + 1
    enough = lambda p, a: F.coalesce(F.get(p, a["before"] + F.col("least_common") - 1) - a["start"] < F.col("longest"), F.lit(False))
    closest = lambda p, runs: F.transform(runs, lambda a, n: F.array_max(F.transform(
        F.filter(F.slice(runs, n + 1, F.when(enough(p, a), reach).otherwise(0)), lambda b: fits(a, b)), lambda b: counted(a, b))))
    found = bound(places, lambda p: bound(stretches(p), lambda r: bound(marked(r), lambda runs: closest(p, runs))))
    return F.filter(F.transform(apart(F.filter(found, lambda w: w.isNotNull())), measured), lambda w: w["dice"] >= min_dice)


def apart(windows: Column) -> Column:
    """The closest windows, without those that overlap a closer one; of equally close ones the longest counts."""
    overlap = lambda x, y: (x["first_word"] < y["first_word"] + y["n_words"]) & (y["first_word"] < x["first_word"] + x["n_words"])
    return bound(F.sort_array(windows, asc=False), lambda w: F.aggregate(
        w, F.filter(w, lambda x: F.lit(False)),
        lambda kept, x: F.when(F.exists(kept, lambda y: overlap(x, y)), kept).otherwise(F.concat(kept, F.array(x)))))


def place(separator: str, word: Column) -> Column:
    """The number of the part of ``text`` that holds a word, from 0."""
    counts = F.transform(F.split("text", separator), lambda x: F.regexp_count(x, F.lit("[A-Za-z0-9]+")))
    return F.aggregate(counts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("part")), lambda so_far, n: F.struct(
        (so_far["words"] + n).alias("words"), (so_far["part"] + (so_far["words"] + n <= word).cast("int")).alias("part")))["part"]


def license_scan(docs: DataFrame, notices=NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """Each passage that is close to a licence notice, with the closest one.

    Returns doc_id, ``unit`` (the line, paragraph or document that holds the
    whole passage), ``position`` of that unit among its kind from 0,
    ``license``, ``dice``, and the passage's ``first_word`` from 0 and
    ``n_words``. Passages don't overlap; of equally close notices the
    longest counts, then the first listed. Words are runs of a-z and 0-9
    once A-Z is lower-cased. A null or empty text has no passages; repeated
    rows and null ids are scanned like others; other columns are not read.
    """
    table = notice_table(docs.sparkSession, notices, min_dice)
    held = table.select("notice", "pairs", "rare").collect()
    rare = sorted({h for row in held for h in row.rare})
    places = places_of({row.notice: row.pairs for row in held if row.pairs})
    words = F.regexp_extract_all(lower_ascii(whole_text()), F.lit("[a-z0-9]+"), F.lit(0))
    hits = docs.select("doc_id", F.col("text"), bigrams(words).alias("grams")).withColumn(
        "hits", F.expr(f"filter(grams, g -> g {among(rare)})")).where(F.size("hits") > 0)
    hits = hits.withColumn("row", F.monotonically_increasing_id())
    pairs = hits.join(F.broadcast(table), F.size(F.array_intersect("hits", "rare")) >= F.col("least_rare"))
    found = pairs.select("doc_id", "row", "text", F.explode_outer(apart(close_windows(places, min_dice))).alias("w")).where("w is not null")
    last = F.col("w.first_word") + F.col("w.n_words") - 1
    for name, separator in (("line", "\n"), ("paragraph", "\r?\n(?:[ \t]*\r?\n)+")):
        found = found.withColumn(name, place(separator, F.col("w.first_word"))).withColumn(f"{name}_end", place(separator, last))
    in_line, in_paragraph = F.col("line") == F.col("line_end"), F.col("paragraph") == F.col("paragraph_end")
    placed = found.select("doc_id", "row", F.struct(
        "w.*", F.when(in_line, "line").when(in_paragraph, "paragraph").otherwise("document").alias("unit"),
        F.when(in_line, F.col("line")).when(in_paragraph, F.col("paragraph")).otherwise(0).alias("position")).alias("w"))
    best = placed.groupBy("doc_id", "row").agg(F.collect_list("w").alias("w")).select("doc_id", F.explode_outer(apart(F.col("w"))).alias("w"))
    return best.select("doc_id", "w.unit", "w.position", "w.license", "w.dice", "w.first_word", "w.n_words")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return license_scan(documents(spark, tables))
