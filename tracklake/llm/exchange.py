"""Finding out which hashes other documents hold, without moving a row per hash.

Documents are dealt into chunks by id. A chunk's task hashes its texts and
asks about the hashes it holds; the questions travel as packed arrays to
cells, each in charge of one range of hashes; a cell answers every chunk
that asked. A hash is asked about once per chunk however many documents
hold it, so a very frequent one costs a cell no more entries than there are
chunks. The texts are shuffled once and the later steps read that shuffle
again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.text import whole_text

MESSAGES = "cell int, chunk int, kind int, keys binary, vals binary"
MESSAGE_SCHEMA = pa.schema([("cell", pa.int32()), ("chunk", pa.int32()), ("kind", pa.int32()),
                            ("keys", pa.binary()), ("vals", pa.binary())])
# Documents without an id come after all others and count as one document.
NO_ID = 2**63 - 1
# Message kinds. HELD: which hashes do other chunks hold, by 32 bits besides the cell's own?
# LEAST: which others hold, and what is the least value there? DIFFER: for which do values differ?
# NOTE: returned to its chunk as it is.
HELD, LEAST, DIFFER, NOTE = 0, 10, 20, 30


def pack(values: np.ndarray) -> bytes:
    """64-bit integers by byte planes, so that the shuffle's compression removes the empty high bytes."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def cells_of(keys: np.ndarray, n_cells: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n_cells)) >> np.uint64(32)


def short(keys: np.ndarray, n_cells: int) -> np.ndarray:
    """The cell and the low 32 bits: what a HELD question tells of a hash."""
    return (cells_of(keys, n_cells) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


class Questions:
    """Collects one chunk's questions."""

    def __init__(self, chunk: int, n_cells: int):
        self.chunk, self.n_cells, self.rows = chunk, n_cells, []

    def ask(self, kind: int, keys: np.ndarray, vals: np.ndarray | None = None) -> None:
        """``keys``: distinct hashes in ascending order; ``vals``: a signed integer for each."""
        bounds = np.searchsorted(cells_of(keys, self.n_cells), np.arange(self.n_cells + 1, dtype=np.uint64))
        for cell in np.flatnonzero(bounds[1:] > bounds[:-1]).tolist():
            part = slice(int(bounds[cell]), int(bounds[cell + 1]))
            sent = keys[part].astype(np.uint32) if kind - kind % 10 == HELD else keys[part]
            self.rows.append((cell, self.chunk, kind, sent.tobytes(), b"" if vals is None else pack(vals[part])))

    def note(self, kind: int, data: bytes) -> None:
        self.rows.append((self.chunk, self.chunk, NOTE + kind, data, b""))

    def table(self) -> pa.Table:
        columns = list(zip(*self.rows)) or [()] * 5
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MESSAGE_SCHEMA)], schema=MESSAGE_SCHEMA)


def answer(questions: pa.Table) -> pa.Table:
    """A cell's answers: to each chunk those of its keys of which there is something to tell."""
    kinds = questions.column("kind").to_numpy()
    out = [questions.filter(pa.array(kinds >= NOTE))]
    for kind in np.unique(kinds[kinds < NOTE]).tolist():
        asked = questions.filter(pa.array(kinds == kind))
        rule = kind - kind % 10
        width = np.uint32 if rule == HELD else np.uint64
        parts = [np.frombuffer(x.as_buffer(), width) for x in asked.column("keys")]
        keys, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        told = np.diff(np.append(heads, len(keys))) > 1
        least = None
        if rule != HELD:
            vals = np.concatenate([unpack(x.as_py()) for x in asked.column("vals")])[order]
            least = np.minimum.reduceat(vals, heads)
            if rule == DIFFER:
                told &= least != np.maximum.reduceat(vals, heads)
        tell = np.zeros(len(keys), bool)
        tell[order] = told[group]
        if rule == LEAST:
            values = np.empty(len(keys), np.int64)
            values[order] = least[group]
        rows, start = [], 0
        for end, cell, chunk in zip(ends.tolist(), asked.column("cell").to_pylist(), asked.column("chunk").to_pylist()):
            chosen = tell[start:end]
            if chosen.any():
                rows.append((cell, chunk, kind, keys[start:end][chosen].tobytes(),
                             pack(values[start:end][chosen]) if rule == LEAST else b""))
            start = end
        columns = list(zip(*rows)) or [()] * 5
        out.append(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MESSAGE_SCHEMA)], schema=MESSAGE_SCHEMA))
    return pa.concat_tables([t.cast(MESSAGE_SCHEMA) for t in out])


class Answers:
    """One chunk's answers of the last step."""

    def __init__(self, table: pa.Table):
        self.rows: dict[int, list[tuple[int, bytes, bytes]]] = {}
        for row in sorted(zip(*(table.column(c).to_pylist() for c in ("kind", "cell", "keys", "vals")))):
            self.rows.setdefault(row[0], []).append(row[1:])

    def note(self, kind: int) -> bytes:
        return self.rows[NOTE + kind][0][1]

    def held(self, kind: int = HELD) -> np.ndarray:
        """In ascending order the ``short`` forms of the hashes that other chunks hold too."""
        parts = [np.frombuffer(keys, np.uint32).astype(np.uint64) | np.uint64(cell << 32) for cell, keys, _ in self.rows.get(kind, [])]
        return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)

    def keys(self, kind: int) -> np.ndarray:
        """In ascending order the hashes there was something to tell of."""
        parts = [np.frombuffer(keys, np.uint64) for _, keys, _ in self.rows.get(kind, [])]
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)

    def values(self, kind: int) -> np.ndarray:
        """The least values, in the order of ``keys``."""
        parts = [unpack(vals) for _, _, vals in self.rows.get(kind, [])]
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def contains(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted value whether it is among the ordered ones."""
    if not len(ordered):
        return np.zeros(len(wanted), bool)
    return ordered[np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)] == wanted


def look_up(ordered: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or what ``otherwise`` has in its place."""
    if not len(ordered):
        return otherwise
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, values[at], otherwise)


def chunk_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_chunks(docs: DataFrame) -> DataFrame:
    """Ids and texts with the chunk they belong to; null ids become ``NO_ID``, null texts empty."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(doc_id.alias("doc_id"), whole_text().alias("text"),
                       F.pmod(F.xxhash64(doc_id), F.lit(chunk_count(docs))).cast("int").alias("chunk"))


def converse(
    docs: DataFrame,
    steps: Sequence[Callable[[pa.Table, Answers | None, Questions], None]],
    finish: Callable[[pa.Table, Answers], pa.Table],
    schema: str,
) -> DataFrame:
    """Let every chunk ask its questions step by step, then return what ``finish`` makes of the last answers.

    Every function gets the chunk's documents, ordered by id and text, so
    that a task run again after a loss meets the same order.
    """
    texts, n_cells = in_chunks(docs), chunk_count(docs)
    ordered = lambda table: table.sort_by([("doc_id", "ascending"), ("text", "ascending")])

    def first(table: pa.Table) -> pa.Table:
        questions = Questions(table.column("chunk")[0].as_py(), n_cells)
        steps[0](ordered(table), None, questions)
        return questions.table()

    def later(step):
        def run(table: pa.Table, answers: pa.Table) -> pa.Table:
            questions = Questions(table.column("chunk")[0].as_py(), n_cells)
            step(ordered(table), Answers(answers), questions)
            return questions.table()
        return run

    answers = texts.groupBy("chunk").applyInArrow(first, MESSAGES).groupBy("cell").applyInArrow(answer, MESSAGES)
    for step in steps[1:]:
        asked = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(later(step), MESSAGES)
        answers = asked.groupBy("cell").applyInArrow(answer, MESSAGES)
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda table, told: finish(ordered(table), Answers(told)), schema)
