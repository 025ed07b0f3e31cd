"""Removing passages that an earlier document already has.

The words of all documents form a De Bruijn graph: every window of 13 words
is an edge from its first 12 words to its last 12. Edges that a single
document holds are left out early. A stretch of edges that follow each other
wherever they occur is a nonbranching path; it is compacted to its first
edge, and the first holder is looked up for the path instead of for each of
its edges. It is looked up by a second hash, of all the words at the path's
place in the text, so edges that merely share a hash take nothing from each
other. The places where a document runs along paths that a smaller doc_id
holds too are the words it loses.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.exchange import DIFFER, HELD, LEAST, NO_ID, Answers, Questions, contains, converse, look_up, short
from tracklake.llm.hashing import Prefixes, groups, mixed, word_hashes, word_windows
from tracklake.llm.text import documents

WINDOW = 13
# Notes that a chunk keeps from one step to the next.
REPEATED, HEADS = 0, 1


class Edges:
    """One chunk's windows of neighbouring words, by document and place."""

    def __init__(self, table: pa.Table, size: int = WINDOW):
        self.ids, self.size = table.column("doc_id").to_numpy(), size
        self.words, self.bounds = word_hashes(table.column("text"))
        counts = np.diff(self.bounds)
        own = np.maximum(counts - size + 1, 0)
        self.firsts = np.cumsum(own) - own
        self.owner = np.repeat(np.arange(len(own)), own)
        self.starts = np.arange(own.sum()) - np.repeat(self.firsts, own)
        self.keys = word_windows(self.words, size)[self.starts + self.bounds[:-1][self.owner]] if own.sum() else np.empty(0, np.uint64)
        self.docs = self.ids[self.owner]

    def read(self, note: bytes) -> np.ndarray:
        return np.unpackbits(np.frombuffer(note, np.uint8), count=len(self.keys)).astype(bool)

    def neighbour(self, chosen: np.ndarray, step: int) -> np.ndarray:
        """For each edge the place of the chosen edge before (-1) or after (1) it in its document, or -1."""
        at = np.arange(len(self.keys)) + step
        inside = (at >= 0) & (at < len(self.keys))
        at[~inside] = 0
        return np.where(inside & chosen[at] & (self.owner[at] == self.owner), at, -1)


def ask_for_repeats(table: pa.Table, _: Answers | None, questions: Questions) -> None:
    questions.ask(HELD, np.unique(Edges(table).keys))


def ask_for_branches(table: pa.Table, answers: Answers, questions: Questions) -> None:
    """Which repeated edges have other neighbours elsewhere?"""
    edges = Edges(table)
    keys, least, most = groups(edges.keys, edges.docs)
    repeated = contains(answers.held(), short(edges.keys, questions.n_cells)) | contains(keys[least != most], edges.keys)
    questions.note(REPEATED, np.packbits(repeated).tobytes())
    around = np.zeros(len(edges.keys), np.uint64)
    for step, factor in ((-1, 3), (1, 5)):
        at = edges.neighbour(repeated, step)
        around += np.where(at >= 0, edges.keys[at], np.uint64(1)) * np.uint64(factor) if len(at) else around
    keys, least, most = groups(edges.keys[repeated], mixed(around)[repeated].view(np.int64))
    # An edge that branches within the chunk gets a value that no other chunk has.
    own = mixed(keys + np.uint64(questions.chunk + 1)).view(np.int64)
    questions.ask(DIFFER, keys, np.where(least == most, least, own))
    questions.note(HEADS, keys[least != most].tobytes())


def path_heads(edges: Edges, repeated: np.ndarray, branching: np.ndarray) -> np.ndarray:
    """For each repeated edge the place of the edge that its path begins with."""
    plain = repeated & ~branching
    goes_on = plain & (edges.neighbour(plain, -1) >= 0)
    return np.maximum.accumulate(np.where(goes_on, 0, np.arange(len(goes_on))))


def path_texts(edges: Edges, repeated: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each path, in order, a hash of its words that doesn't follow from the hashes of its edges."""
    first = np.flatnonzero(begins)
    if not len(first):
        return np.empty(0, np.uint64)
    stops = np.append(np.flatnonzero(begins | ~repeated), len(begins))
    n_edges = stops[np.searchsorted(stops, first, "right")] - first
    start = edges.starts[first] + edges.bounds[:-1][edges.owner[first]]
    return Prefixes(mixed(edges.words + np.uint64(edges.size))).of(start, start + n_edges + edges.size - 1)


def ask_for_holders(table: pa.Table, answers: Answers, questions: Questions) -> None:
    """Which document is the first on each path?"""
    edges = Edges(table)
    repeated = edges.read(answers.note(REPEATED))
    branching = contains(answers.keys(DIFFER), edges.keys) | contains(np.frombuffer(answers.note(HEADS), np.uint64), edges.keys)
    heads = path_heads(edges, repeated, branching)
    begins = repeated & (heads == np.arange(len(heads)))
    questions.note(REPEATED, np.packbits(repeated).tobytes())
    questions.note(HEADS, np.packbits(begins).tobytes())
    keys, least, _ = groups(path_texts(edges, repeated, begins), edges.docs[begins])
    questions.ask(LEAST, keys, least)


def drop_words(table: pa.Table, answers: Answers) -> pa.Table:
    edges = Edges(table)
    repeated, begins = edges.read(answers.note(REPEATED)), edges.read(answers.note(HEADS))
    paths = path_texts(edges, repeated, begins)
    keys, least, _ = groups(paths, edges.docs[begins])
    on_path = paths[np.cumsum(begins)[repeated] - 1]
    first = look_up(answers.keys(LEAST), answers.values(LEAST), on_path, look_up(keys, least, on_path, edges.docs[repeated]))
    gone = np.flatnonzero(repeated)[first < edges.docs[repeated]]
    # Each lost edge covers its words: count openings and closings, then sum up.
    change = np.zeros(edges.bounds[-1] + 1, np.int64)
    at = edges.starts[gone] + edges.bounds[:-1][edges.owner[gone]]
    np.add.at(change, at, 1)
    np.add.at(change, at + edges.size, -1)
    kept = np.cumsum(change)[:-1] == 0
    texts, removed = [], []
    for text, start, end in zip(table.column("text"), edges.bounds[:-1].tolist(), edges.bounds[1:].tolist()):
        words = text.as_py().encode().split()
        own = kept[start:end]
        removed.append(len(own) - int(own.sum()))
        texts.append(b" ".join(compress(words, own.tolist()) if removed[-1] else words))
    return pa.table({
        "doc_id": pa.array(edges.ids, pa.int64()), "n_words": pa.array(np.diff(edges.bounds), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept_text``, its remaining words joined by one space.

    A word goes if it lies in 13 neighbouring words that also stand in a
    document with a smaller doc_id; passages are judged on the texts as
    given. Words end at ASCII white space and are compared as they are. Null
    and blank texts have none. Rows with a null doc_id form one document
    that comes after all others; rows that repeat an id take nothing from
    each other. Other columns are not read.
    """
    dropped = converse(docs, [ask_for_repeats, ask_for_branches, ask_for_holders], drop_words,
                       "doc_id long, n_words long, n_removed long, kept_text string")
    return dropped.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words it had and lost, and the digest of what is left."""
    return drop_repeated_passages(documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
