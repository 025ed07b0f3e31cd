"""Pieces, infilling and resampling against plain Python over made-up documents."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pytest

from tests.llm.made_up import SCHEMA, UPPER, documents, texts
from tracklake.llm import infill, pieces, resampling

# Invented texts with marks, markers, control characters and white space in odd places.
ODD = {5000: "▁a ▁ b▁", 5001: " ", 5002: "   ", 5003: "a  b   c    ", 5004: "\x00a\n\n\tb", 5005: "<s> </s> <unk> ⁇ x", 5006: "🙂" * 50 + " é漢字",
       5007: "in <P> text", 5008: "<S", 5009: "x" * 5000, 5010: "one\r\ntwo　three", 5011: "'tis A-Z 09 É " * 40}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("slice_chars", [1_000_000, 50])
def test_pieces_equal_the_library(spark, monkeypatch, slice_chars):
    monkeypatch.setattr(pieces, "SLICE_CHARS", slice_chars)
    found = texts(5) | ODD
    known = pieces.SentencePieceProcessor(model_proto=pieces.read_model())
    got = by_id(pieces.encode_documents(documents(spark, found), pieces.read_model()))
    assert set(got) == set(found)
    for doc_id, text in found.items():
        ids = known.encode(text or "", add_eos=True)
        row = got[doc_id]
        assert (row.n_tokens, bytes(row.ids)) == (len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        assert (row.ids_sha256, row.decoded_sha256) == (sha(" ".join(map(str, ids))), sha(known.decode(ids)))


def test_word_table_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHARS", 20)
    words = pieces.MarkedWords(pieces.read_model())
    # The first text fills the table, so the second one finds it empty.
    for text, held in [("some words of a text", 5), ("and others", 2), ("some words of a text", 7)]:
        (ids, _), = words.encode([text])
        assert words.decode(ids) == text and len(words.table) == held


@pytest.mark.parametrize("slice_bytes", [4_000_000, 100])
def test_infilling_matches_plain_cuts(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(infill, "SLICE_BYTES", slice_bytes)
    found = texts(6, 150) | ODD
    docs = documents(spark, found)
    result = infill.fill_in_middle(docs)
    assert result.columns == docs.columns + list(infill.ADDED)
    got = by_id(result.withColumn("restored", infill.restored_text()))
    forms = collections.Counter()
    for doc_id, text in found.items():
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
        digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        row = got[doc_id]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected = ("plain", text or "", None, None)
        elif h4 % 100 < 20:
            expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            expected = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        assert (row.form, row.output, row.prefix_chars, row.middle_chars) == expected
        assert (row.n_units, row.restored) == (len(units), text or "")
        forms[row.form] += 1
    assert min(forms[form] for form in ("plain", "psm", "spm")) > 5


@pytest.mark.parametrize("max_words", [1, 2])
def test_resampling_matches_a_plain_sort(spark, max_words):
    found = texts(4, 400) | ODD
    goal = {k: t for k, t in texts(9, 30).items()}

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        runs = [" ".join(words[k:k + n]) for n in range(1, max_words + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    corpus = collections.Counter(b for t in found.values() for b in features(t)[1])
    target = collections.Counter(b for t in goal.values() for b in features(t)[1])
    s_all, t_all = sum(corpus.values()), sum(target.values())
    expected, long_enough = {}, []
    for doc_id, text in found.items():
        n_words, own = features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in own]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        expected[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n_words >= 20:
            long_enough.append(doc_id)
    best = sorted(long_enough, key=lambda k: (-expected[k][2], k))[:10 * len(long_enough) // 100]
    for rank, doc_id in enumerate(best, 1):
        expected[doc_id][3] = rank
    got = resampling.resample(documents(spark, found), documents(spark, goal), max_words=max_words).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == expected and len(got) == len(expected) and len(best) > 10


def test_ranks_of_ties_and_repeated_rows(spark):
    rows = [(k % 7 if k % 5 else None, 30, 1, k % 3) for k in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, n_features long, weight long, score long").repartition(5)
    got = resampling.ranked(table, 321).collect()
    order = sorted(rows, key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 322)) and [tuple(r)[:4] for r in drawn] == order[:321]
    assert len(got) == 500


OPERATORS = {
    "pieces": lambda docs: pieces.encode_documents(docs, pieces.read_model()), "infilling": infill.fill_in_middle,
    "resampling": lambda docs: resampling.resample(docs, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(["one two three four five"] * 6)
    rows = [(i, t, None, None, None, None, None, None, None) for i, t in [(1, text), (1, text), (None, text), (None, None), (2, None), (3, text)]]
    assert len(OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()) == len(rows)
