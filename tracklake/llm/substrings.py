"""Removing byte strings that an earlier document already has.

A suffix array over a whole corpus is many times its size, so only suffixes
that may matter are sorted. Every 50-byte window has a smallest 24-byte gram
(by hash), and neighbouring windows with the same one form a run. Runs whose
gram no other document has are done. Runs that stand alike elsewhere, with
all their bytes, are settled by their first holder. What remains are the
edges of copied stretches. Of their windows most stand nowhere else; the
suffixes at the others are sorted by hash comparison, those with 50 common
bytes are grouped, and the groups look up their first holder among the
other chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.exchange import DIFFER, HELD, LEAST, NO_ID, Answers, Questions, contains, converse, look_up, pack, short, unpack
from tracklake.llm.hashing import Prefixes, blocks, flat, groups, mixed
from tracklake.llm.suffixes import Suffixes
from tracklake.llm.text import documents

LENGTH = 50
GRAM = 24
# Notes that a chunk keeps from one step to the next.
REPEATED, BRANCHING, LOST, OPEN, SHARED, GONE = range(6)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours, by doubling."""
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Texts:
    """One chunk's documents and the windows in them, which are named by where they begin."""

    def __init__(self, table: pa.Table, length: int = LENGTH):
        self.ids, self.length = table.column("doc_id").to_numpy(), length
        self.data, self.bounds = flat(table.column("text"))

    def windows(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of these stretches begin, and whose they are."""
        starts, counts = stretches
        begins = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return begins, np.repeat(self.ids[np.searchsorted(self.bounds, starts, "right") - 1], counts)

    def suffixes(self, begins: np.ndarray) -> Suffixes:
        """The suffixes at these windows, over no more bytes than the windows cover."""
        heads = np.flatnonzero(np.append(True, np.diff(begins) != 1))
        sizes = np.diff(np.append(heads, len(begins))) + self.length - 1
        shift = np.cumsum(sizes) - sizes - begins[heads]
        own = self.data[np.arange(sizes.sum()) - np.repeat(shift, sizes)]
        return Suffixes(own, begins + np.repeat(shift, sizes - self.length + 1), self.length)

    def hashes(self, begins: np.ndarray) -> np.ndarray:
        if not len(begins):
            return np.empty(0, np.uint64)
        suffixes = self.suffixes(begins)
        return suffixes.hashes.of(suffixes.starts, suffixes.starts + self.length)

    def groups(self, begins: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Equal windows as groups: their hashes in ascending order, the least doc_id of each, each window's group."""
        if not len(begins):
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        suffixes = self.suffixes(begins)
        order = suffixes.order()
        heads = suffixes.groups(order)
        first = suffixes.starts[order[heads]]
        keys = suffixes.hashes.of(first, first + self.length)
        ascending = np.argsort(keys)
        rank = np.empty(len(keys), np.int64)
        rank[ascending] = np.arange(len(keys))
        group = np.empty(len(order), np.int64)
        group[order] = np.repeat(rank, np.diff(np.append(heads, len(order))))
        return keys[ascending], np.minimum.reduceat(docs[order], heads)[ascending], group


class Runs(Texts):
    """One chunk's runs of windows with a common smallest gram."""

    def __init__(self, table: pa.Table, length: int = LENGTH):
        super().__init__(table, length)
        parts = [self._runs(*block) for block in blocks(self.data, self.bounds)]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.uint64)] * 2 + [np.empty(0, np.int64)] * 3
        self.grams, self.contents, self.owner, self.starts, self.counts = columns
        self.docs = self.ids[self.owner]

    def _runs(self, first: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        n = len(data) - self.length + 1
        if n <= 0:
            return (*[np.empty(0, np.uint64)] * 2, *[np.empty(0, np.int64)] * 3)
        hashes = Prefixes(data)
        least = sliding_min(hashes.windows(GRAM), self.length - GRAM + 1)
        inside = np.ones(n, bool)
        for bound in bounds[1:-1].tolist():
            inside[max(bound - self.length + 1, 0):bound] = False
        differs = least[1:] != least[:-1]
        starts = np.flatnonzero(inside & np.append(True, differs | ~inside[:-1]))
        ends = np.flatnonzero(inside & np.append(differs | ~inside[1:], True)) + 1
        return (mixed(least[starts]), hashes.of(starts, ends + self.length - 1), first + np.searchsorted(bounds, starts, "right") - 1,
                starts + self.bounds[first], ends - starts)

    def read(self, note: bytes) -> np.ndarray:
        return np.unpackbits(np.frombuffer(note, np.uint8), count=len(self.grams)).astype(bool)

    def stretches(self, chosen: np.ndarray) -> np.ndarray:
        """The starts and the numbers of windows of the chosen runs, as one where they follow each other in a document."""
        starts, counts, owner = self.starts[chosen], self.counts[chosen], self.owner[chosen]
        heads = np.flatnonzero(np.append(True, (starts[1:] != starts[:-1] + counts[:-1]) | (owner[1:] != owner[:-1]))[:len(starts)])
        return np.stack([starts[heads], np.add.reduceat(counts, heads) if len(heads) else counts])


def ask_for_grams(table: pa.Table, _: Answers | None, questions: Questions) -> None:
    questions.ask(HELD, np.unique(Runs(table).grams))


def ask_for_runs(table: pa.Table, answers: Answers, questions: Questions) -> None:
    """Who is the first with all bytes of a repeated run, and where do runs of one gram differ?"""
    runs = Runs(table)
    grams, least, most = groups(runs.grams, runs.docs)
    repeated = contains(answers.held(), short(runs.grams, questions.n_cells)) | contains(grams[least != most], runs.grams)
    questions.note(REPEATED, np.packbits(repeated).tobytes())
    questions.ask(LEAST, *groups(runs.contents[repeated], runs.docs[repeated])[:2])
    # Forty bits of a run's hash tell it from the other runs of its gram.
    grams, least, most = groups(runs.grams[repeated], (runs.contents[repeated] >> np.uint64(24)).astype(np.int64))
    # A gram whose runs differ within the chunk gets a value that no other chunk has.
    own = (mixed(grams + np.uint64(questions.chunk + 1)) >> np.uint64(24)).astype(np.int64)
    questions.ask(DIFFER, grams, np.where(least == most, least, own))
    questions.note(BRANCHING, grams[least != most].tobytes())


def ask_for_edges(table: pa.Table, answers: Answers, questions: Questions) -> None:
    """Which windows at the edges of copied stretches do other chunks have?"""
    runs = Runs(table)
    repeated = runs.read(answers.note(REPEATED))
    keys, least, _ = groups(runs.contents[repeated], runs.docs[repeated])
    first = look_up(answers.keys(LEAST), answers.values(LEAST), runs.contents, look_up(keys, least, runs.contents, runs.docs))
    lost = repeated & (first < runs.docs)
    branching = contains(answers.keys(DIFFER), runs.grams) | contains(np.frombuffer(answers.note(BRANCHING), np.uint64), runs.grams)
    open_ = repeated & ~lost & branching
    questions.note(LOST, pack(runs.stretches(lost).ravel()))
    questions.note(OPEN, pack(runs.stretches(open_).ravel()))
    questions.ask(HELD, np.unique(runs.hashes(runs.windows(runs.stretches(open_))[0])))


def stretches_of(note: bytes) -> np.ndarray:
    return unpack(note).reshape(2, -1)


def ask_for_windows(table: pa.Table, answers: Answers, questions: Questions) -> None:
    """Who is the first with each of these windows? Suffix order tells it for those within the chunk."""
    texts = Texts(table)
    begins, docs = texts.windows(stretches_of(answers.note(OPEN)))
    hashes = texts.hashes(begins)
    keys, least, most = groups(hashes, docs)
    shared = contains(answers.held(), short(hashes, questions.n_cells)) | contains(keys[least != most], hashes)
    keys, least, group = texts.groups(begins[shared], docs[shared])
    questions.note(LOST, answers.note(LOST))
    questions.note(OPEN, answers.note(OPEN))
    questions.note(SHARED, np.packbits(shared).tobytes())
    questions.note(GONE, np.packbits(least[group] < docs[shared]).tobytes())
    questions.ask(LEAST, keys, least)


def drop_bytes(table: pa.Table, answers: Answers) -> pa.Table:
    texts = Texts(table)
    bits = lambda kind, n: np.unpackbits(np.frombuffer(answers.note(kind), np.uint8), count=n).astype(bool)
    starts, counts = stretches_of(answers.note(LOST))
    begins, docs = texts.windows(stretches_of(answers.note(OPEN)))
    shared = bits(SHARED, len(begins))
    begins, docs = begins[shared], docs[shared]
    first = look_up(answers.keys(LEAST), answers.values(LEAST), texts.hashes(begins), docs)
    gone = begins[bits(GONE, len(begins)) | (first < docs)]
    change = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(change, np.append(starts, gone), 1)
    np.add.at(change, np.append(starts + counts - 1, gone) + texts.length, -1)
    covered = np.cumsum(change[:-1]) > 0
    kept, removed, spans = [], [], []
    for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        own = covered[start:end]
        removed.append(int(own.sum()))
        spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        kept.append((texts.data[start:end][~own] if removed[-1] else texts.data[start:end]).tobytes())
    return pa.table({
        "doc_id": pa.array(texts.ids, pa.int64()), "n_bytes": pa.array(np.diff(texts.bounds), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def drop_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes.

    Texts are UTF-8 bytes, a null one is empty. A byte goes if a 50-byte
    string over it also stands in a document with a smaller doc_id; strings
    are judged on the texts as given, so what is left may begin or end
    within a character. Rows with a null doc_id form one document that comes
    after all others; rows that repeat an id take nothing from each other.
    Other columns are not read.
    """
    dropped = converse(docs, [ask_for_grams, ask_for_runs, ask_for_edges, ask_for_windows], drop_bytes,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return dropped.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many bytes it had and lost, in how many spans, and the digest of what is left."""
    return drop_repeated_substrings(documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
