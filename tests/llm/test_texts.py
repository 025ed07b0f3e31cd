"""The text operators against plain Python over made-up documents."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import SCHEMA, UPPER, WHITE_SPACE, Groups, documents, texts, words
from tracklake.llm import bpe, exchange, licenses, line_dedup, mixing, ngram_join, passages, quality, substrings

SEEDS = [7, 8]


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def first_holders(found: dict, parts) -> dict:
    held: dict = {}
    for doc_id in sorted(found):
        for part in parts(found[doc_id]):
            held.setdefault(part, doc_id)
    return held


@pytest.mark.parametrize("seed", SEEDS)
def test_near_duplicates_match_all_pairs(spark, seed):
    found = texts(seed)
    sets = {}
    for doc_id, text in found.items():
        w = words((text or "").translate(UPPER))
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    groups = Groups(found)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                groups.join(a, b)
    got = by_id(ngram_join.near_duplicate_groups(documents(spark, found)))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(sets[k]), groups.of(k)) for k in found}


def test_rows_without_id_link_each_for_itself(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(30)) for name in ("one", "two", "three"))
    rows = [(1, one), (2, two), (None, one), (None, two), (None, three), (None, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups = {(r.doc_id, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert groups == {(1, 1), (2, 2), (None, 1), (None, 2), (None, None)}
    kept = [tuple(r) for r in ngram_join.first_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, two), (None, three), (None, None)], key=str)


def test_large_groups_are_compared_block_by_block(spark):
    found = {k: t for k, t in texts(9, 80).items()}
    placed = ngram_join.stored(ngram_join.converse(documents(spark, found), [ngram_join.ask_for_holders],
                                                   ngram_join.place_documents, ngram_join.PLACED), "test")
    whole, by_number, by_bytes = (Groups(found) for _ in range(3))
    for groups, bounds in ((whole, ()), (by_number, (3,)), (by_bytes, (10_000, 500))):
        for row in ngram_join.similarity_links(placed, *bounds).collect():
            groups.join(row.u, row.v)
    assert [whole.of(k) for k in found] == [by_number.of(k) for k in found] == [by_bytes.of(k) for k in found]
    assert len({whole.of(k) for k in found}) < len(found)


@pytest.mark.parametrize("seed", SEEDS)
def test_repeated_passages_go(spark, seed):
    found = texts(seed)
    windows = lambda text: [tuple(w[k:k + 13]) for w in [words(text)] for k in range(len(w) - 12)]
    held = first_holders(found, windows)
    got = by_id(passages.drop_repeated_passages(documents(spark, found)))
    assert set(got) == set(found)
    for doc_id, text in found.items():
        kept = [True] * len(words(text))
        for k, window in enumerate(windows(text)):
            if held[window] < doc_id:
                kept[k:k + 13] = [False] * 13
        assert got[doc_id].kept_text == " ".join(w for w, keep in zip(words(text), kept) if keep)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(kept), kept.count(False))


def test_passages_that_only_share_hashes_stay(monkeypatch):
    # Windows get one of 64 hashes, so that each shares its own with many others. The chunks talk without Spark.
    strong = passages.word_windows
    monkeypatch.setattr(passages, "word_windows", lambda w, size: strong(w, size) & np.uint64(0xF000000000000003))
    vocabulary = [f"w{k}" for k in range(5000)]
    rng = random.Random(7)
    found = {k: " ".join(rng.choices(vocabulary, k=60)) for k in range(40)}
    found[40] = found[3]
    chunks = [pa.table({"doc_id": [k for k in found if k % 4 == c], "text": [found[k] for k in found if k % 4 == c]}) for c in range(4)]
    told = [None] * 4
    for step in (passages.ask_for_repeats, passages.ask_for_branches, passages.ask_for_holders):
        asked = []
        for c, table in enumerate(chunks):
            questions = exchange.Questions(c, 4)
            step(table, told[c], questions)
            asked.append(questions.table())
        asked = pa.concat_tables(asked)
        answers = pa.concat_tables([exchange.answer(asked.filter(pc.field("cell") == c)) for c in range(4)])
        told = [exchange.Answers(answers.filter(pc.field("chunk") == c)) for c in range(4)]
    rows = pa.concat_tables([passages.drop_words(*both) for both in zip(chunks, told)]).to_pylist()
    removed = {r["doc_id"]: r["n_removed"] for r in rows}
    assert removed.pop(40) == 60 and not any(removed.values())


@pytest.mark.parametrize("seed", SEEDS)
def test_repeated_bytes_go(spark, seed):
    found = texts(seed)
    strings = lambda text: [b[k:k + 50] for b in [(text or "").encode()] for k in range(len(b) - 49)]
    held = first_holders(found, strings)
    got = by_id(substrings.drop_repeated_substrings(documents(spark, found)))
    assert set(got) == set(found)
    for doc_id, text in found.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for k, string in enumerate(strings(text)):
            if held[string] < doc_id:
                gone[k:k + 50] = [True] * 50
        row = got[doc_id]
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)


@pytest.mark.parametrize("seed", SEEDS)
def test_repeated_lines_go(spark, seed):
    found = texts(seed) | {2000: "  One Line here \nshort\n\n", 2001: "one line HERE\nshort\none line here", 2002: "one line here"}
    key = lambda line: line.strip(WHITE_SPACE).translate(UPPER)
    held = first_holders(found, lambda text: map(key, (text or "").split("\n")))
    got = {r.row.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, found)).collect()}
    assert set(got) == set(found)
    for doc_id, text in found.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or held[key(x)] == doc_id]
        assert (got[doc_id].kept_text, got[doc_id].n_lines, got[doc_id].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.deduplicated_documents(documents(spark, found)).columns == documents(spark, found).columns


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    rows = [(1, "shared by several\nfirst text"), (2, "only in this row\nshared by several"), (2, "shared by several\nnobody else has this"),
            (2, "shared by several\nnobody else has this"), (3, "nobody else has this\nshared by several\nthird row's own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.row.doc_id, r.kept_text) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert kept == [(1, rows[0][1]), (2, "nobody else has this"), (2, "nobody else has this"), (2, "only in this row"), (3, "third row's own")]


def test_quality_verdicts_do_not_depend_on_how_rows_are_dealt(spark):
    # Texts made up to lie close to the limits.
    found = {k: " ".join(["#" * (k % 40)] * (k % 7) + [f"w{(k * j) % 91}x{j}" * (1 + k % 3) for j in range(60)]) for k in range(600)}
    limits = lambda parts: sorted(map(tuple, quality.limits(quality.with_measures(quality.with_counts(
        documents(spark, found).repartition(parts))).select("row.lang", "row.source", *quality.MEASURES)).collect()), key=str)
    assert limits(2) == limits(7)


def test_quartiles_are_close_to_exact_ones(spark):
    values = [0.001 * k * k for k in range(1, 1000)]
    measured = spark.createDataFrame([("en", "a", v) for v in values], "lang string, source string, v double")
    least = quality.MEASURES["symbols_per_word"]
    sketch = measured.select("lang", F.lit("symbols_per_word").alias("measure"), quality.bin_of(F.col("v"), least).alias("bin")).groupBy(
        "lang", "measure", "bin").agg(F.count("*").alias("n"))
    found = quality.quartiles(sketch, ["lang"]).first()
    assert found.n == 999 and found.quartiles == pytest.approx([values[249], values[749]], rel=0.01)


def test_quality_counts_and_base_rule(spark):
    found = texts(11) | {3000: "# a|b <x>\n\n a \n a\nb & % $ *\n b"}
    got = {r.row.doc_id: r for r in quality.judge(documents(spark, found)).collect()}
    for doc_id, text in found.items():
        w = words(text)
        grams = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + d for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def test_quality_turns_away_what_is_odd_for_its_source(spark):
    clean = {k: " ".join(f"word{(k * j) % 97}x{j}" for j in range(60 + k % 9)) for k in range(0, 300, 5)}
    noisy = {k + 300: t.replace(" ", " ### ") for k, t in list(clean.items())[:3]}
    got = {r.row.doc_id: r.kept for r in quality.judge(documents(spark, clean | noisy)).collect()}
    assert all(got[k] for k in clean) and not any(got[k] for k in noisy)


def test_quality_keeps_a_small_source_unlike_its_language(spark):
    # Prose, tables and noise made up for the test.
    prose = [(k, " ".join(f"word{(k * j) % 97}x{j}" for j in range(60 + k % 9)), "en", "prose") for k in range(1000)]
    tables = [(k + 2000, " ".join(f"|| cell{(k * j) % 89}x{j} ||" for j in range(60 + k % 9)), "en", "tables") for k in range(40)]
    noise = [(k + 3000, prose[k][1].replace(" ", " #### #### "), "en", "prose") for k in range(5)]
    lone = [(4000, noise[0][1], "en", "lone")]
    docs = spark.createDataFrame(prose + tables + noise + lone, "doc_id long, text string, lang string, source string")
    kept = {r.row.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert kept == {row[0] for row in prose + tables}


def test_mix_meets_its_targets(spark):
    found = texts(3, 400)
    docs = documents(spark, found)
    source = {r.doc_id: r.source for r in docs.collect()}
    size = collections.Counter()
    for doc_id, text in found.items():
        size[source[doc_id]] += len(words(text))
    order = sorted(k for k in size if k is not None) + [None] * (None in size)
    weight = {k: (5, 2, 1)[n % 3] for n, k in enumerate(order)}
    target, free, left = {}, set(order), sum(size.values())
    while over := [k for k in free if left * weight[k] / sum(weight[j] for j in free) > 3 * size[k] + 1e-9]:
        for k in over:
            target[k] = 3 * size[k]
        free -= set(over)
        left = sum(size.values()) - sum(target.values())
    target |= {k: left * weight[k] / sum(weight[j] for j in free) for k in free}
    rows, taken = mixing.mix(docs).collect(), collections.Counter()
    for row in rows:
        own = source[row.row.doc_id]
        assert row.size == len(words(found[row.row.doc_id])) and row.source_size == size[own]
        assert row.target == pytest.approx(target[own]) and 0 <= row.times <= 3
        taken[own] += row.times * row.size
    longest = max(len(words(t)) for t in found.values())
    assert all(abs(taken[k] - target[k]) <= longest for k in order)
    assert {(r.row.doc_id, r.times) for r in rows} == {(r.row.doc_id, r.times) for r in mixing.mix(docs.repartition(5)).collect()}
    assert mixing.mixed_documents(docs).count() == sum(r.times for r in rows)


def test_tokens_equal_the_reference_tokenizer(spark):
    import tiktoken

    encoder = bpe.encoder(bpe.read_ranks())
    ranks = {token.encode("latin-1"): rank for token, rank in encoder.ranks.items()}
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = texts(5) | {4000: "<|endoftext|> it's 1234 \u3000\x1c\x85 \n\n  tail  ", 4001: "🙂" * 300 + "=-" * 300}
    got = by_id(bpe.encode_documents(documents(spark, found), bpe.read_ranks()))
    for doc_id, text in found.items():
        ids = known.encode_ordinary(text or "")
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        row = got[doc_id]
        assert (row.n_tokens, bytes(row.ids)) == (len(ids), data)
        assert (row.ids_sha256, row.decoded_sha256) == tuple(hashlib.sha256(x).hexdigest() for x in (data, (text or "").encode()))


def test_license_notices_are_found(spark):
    # Documents made up around real notices.
    found = {1: "some words\nReleased under the MIT license\nmore words here", 2: "Licensed under the Apache License, Version 2.0!",
             3: "a licence of no kind", 4: None, 5: "Licensed under CC BY-NC 4.0.\n\nend", 6: "\n"}
    rows = licenses.license_scan(documents(spark, found)).where("unit = 'line'").collect()
    assert {(r.doc_id, r.position, r.license) for r in rows} == {(1, 1, "MIT"), (2, 0, "Apache-2.0"), (5, 0, "CC-BY-NC-4.0")}


def test_license_notices_are_found_within_longer_text(spark):
    # Documents made up around real notices.
    notices = dict(reversed(licenses.NOTICES[:13]))
    permission, gpl = licenses.NOTICES[2][1].split(" "), next(t for k, t in licenses.NOTICES if k == "GPL-3.0" and len(t) > 9999)
    header = next(t for k, t in licenses.NOTICES if k == "GPL-3.0" and t.startswith("This program")).split(" ")
    wrap = lambda words, mark, end: end.join(mark + " ".join(words[k:k + 9]) for k in range(0, len(words), 9))
    prose = " ".join(f"word{k}" for k in range(300))
    found = {
        1: "Copyright 2020 J. Doe. All rights reserved. Released under the MIT License.",
        2: f"{prose} {notices['MPL-2.0']} {prose}",
        3: "/*\n * A program\n *\n" + wrap(permission, " * ", "\n") + "\n *\n */\nint main;",
        4: f"{prose}\r\n\r\n" + wrap(header, "", "\r\n") + f"\r\n\r\n{prose}",
        5: f"{prose}\n{gpl}\n{prose}",
        6: "Released under the MIT License. See there. Licensed under CC BY 4.0. And again: Released under the MIT License.",
        7: prose,
    }
    rows = licenses.license_scan(documents(spark, found)).collect()
    assert sorted((r.doc_id, r.unit, r.license) for r in rows) == [
        (1, "line", "MIT"), (2, "line", "MPL-2.0"), (3, "paragraph", "MIT"), (4, "paragraph", "GPL-3.0"),
        (5, "document", "GPL-3.0"), (6, "line", "CC-BY-4.0"), (6, "line", "MIT"), (6, "line", "MIT")]
    assert all(r.dice == 1 for r in rows)


def test_repeated_bigrams_of_a_notice_count_once(spark):
    # The beginning of a real notice, just long enough to be similar.
    words = re.findall("[a-z]+", licenses.NOTICES[2][1].lower())
    pairs = lambda n: set(zip(words[:n], words[1:n]))
    dice = lambda n: 2 * len(pairs(n)) / (len(pairs(n)) + len(pairs(len(words))))
    n = next(n for n in range(2, len(words)) if dice(n) >= licenses.MIN_DICE)
    rows = licenses.license_scan(documents(spark, {1: " ".join(words[:n])})).collect()
    assert [(r.license, r.n_words, r.dice) for r in rows] == [("MIT", n, pytest.approx(dice(n)))]


def test_all_licences_in_one_text(spark):
    whole = [(k, t) for k, t in licenses.NOTICES if len(t) > 3000]
    started = time.monotonic()
    rows = licenses.license_scan(documents(spark, {1: "\n\n".join(t for _, t in whole)})).collect()
    assert time.monotonic() - started < 60
    assert {k for k, _ in whole} <= {r.license for r in rows if r.dice == 1}


@pytest.mark.parametrize("seed", SEEDS)
def test_closest_passages_match_brute_force(spark, seed):
    # A notice and texts around parts of it, all made up.
    rng = random.Random(seed)
    notice = [f"w{k}" for k in range(20)]
    found = {}
    for k in range(40):
        copy = [w for w in notice if rng.random() < 0.93]
        for _ in range(rng.randint(0, 2)):
            copy.insert(rng.randrange(len(copy) + 1), "other")
        found[k] = " ".join([f"a{j}" for j in range(rng.randint(0, 5))] + copy + [f"b{j}" for j in range(rng.randint(0, 5))])
    pairs = lambda w: set(zip(w, w[1:]))

    def best(text):
        w = text.split(" ")
        return max(2 * len(pairs(w[a:b]) & pairs(notice)) / len([*pairs(w[a:b]), *pairs(notice)]) for a in range(len(w)) for b in range(a + 2, len(w) + 1))

    got = by_id(licenses.license_scan(documents(spark, found), [("own", " ".join(notice))]))
    expected = {k: best(text) for k, text in found.items() if best(text) >= licenses.MIN_DICE}
    assert {k: r.dice for k, r in got.items()} == pytest.approx(expected) and 5 < len(expected)


OPERATORS = {
    "near duplicates": ngram_join.near_duplicate_groups, "first of groups": ngram_join.first_of_each_group,
    "passages": passages.drop_repeated_passages, "substrings": substrings.drop_repeated_substrings,
    "lines": line_dedup.drop_repeated_lines, "line texts": line_dedup.deduplicated_documents,
    "quality": quality.judge, "quality filter": quality.filter_documents, "mix": mixing.mix,
    "mixed": mixing.mixed_documents, "licenses": licenses.license_scan,
    "tokens": lambda docs: bpe.encode_documents(docs, bpe.read_ranks()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(i, t, None, None, None, None, None, None, None) for i, t in [(1, text), (1, text), (None, text), (None, None), (2, None), (3, text)]]
    result = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()
    if name in ("near duplicates", "passages", "substrings", "lines", "line texts", "quality", "mix", "tokens"):
        assert len(result) == len(rows)


def test_stretches_hold_the_windows_of_their_runs():
    table = pa.table({"doc_id": [4, 2, 9], "text": ["ab" * 60 + "c" * 70, "", "some words, " * 20]})
    runs = substrings.Runs(table)
    begins, docs = runs.windows(runs.stretches(np.ones(len(runs.starts), bool)))
    assert list(zip(begins, docs)) == [(k, 4) for k in range(141)] + [(190 + k, 9) for k in range(191)]
    assert runs.stretches(np.ones(len(runs.starts), bool)).shape == (2, 2)
    assert runs.stretches(np.zeros(len(runs.starts), bool)).shape == (2, 0)
