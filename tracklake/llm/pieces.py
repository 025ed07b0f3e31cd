"""SentencePiece encoding and decoding by a table of distinct marked words.

A SentencePiece model writes every space as a marker in front of what
follows. Where no piece of the vocabulary has a marker after another
character, no piece can reach across the start of a marked word, so each
marked word is segmented by itself. Texts repeat their words: the distinct
ones of many documents are segmented once, and a document's ids are those of
its words joined by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tracklake.llm.text import documents

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
# Markers, as a text may hold them too, and what follows up to the next one.
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
# Characters of distinct words that a worker's table holds before it starts anew.
TABLE_CHARS = 8_000_000
# Characters of text encoded together, a longer text by itself.
SLICE_CHARS = 1_000_000


class MarkedWords:
    """The pieces of each distinct marked word, for one model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross the start of a marked word")
        if "".join(self.model.encode("  A  b ", out_type=str)) != "   A  b ".replace(" ", MARKER):
            raise ValueError("the model changes texts beyond marking their words")
        self.marker = self.model.piece_to_id(MARKER)
        self.end = self.model.eos_id()
        self.table: dict[str, tuple[bytes, str]] = {}
        self.chars = 0

    def learn(self, words: set[str]) -> None:
        """Segment words that the table lacks.

        The model puts a marker before whatever it encodes, which stands for
        the word's own first one.
        """
        new = [word for word in words if word not in self.table]
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            ids = ids or [self.marker]
            self.table[word] = np.array(ids, "<u4").tobytes(), " ".join(map(str, ids))
            self.chars += len(word)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Per text its ids with an end id, as little-endian 32-bit integers and as decimals with spaces between."""
        if self.chars > TABLE_CHARS:
            self.table, self.chars = {}, 0
        marked = [MARKED_WORD.findall(" " + text) if text else [] for text in texts]
        self.learn(set().union(*marked))
        end = np.array([self.end], "<u4").tobytes(), str(self.end)
        for words in marked:
            found = [*map(self.table.__getitem__, words), end]
            yield b"".join([ids for ids, _ in found]), " ".join([decimals for _, decimals in found])

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def marked_words(model: bytes) -> MarkedWords:
    """One table per Python worker and model."""
    return MarkedWords(model)


def slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``chars`` characters together, null ones empty, with the first one's place."""
    start, held, size = 0, [], 0
    for place, text in enumerate(texts):
        text = text.as_py() or ""
        if held and size + len(text) > chars:
            yield start, held
            start, held, size = place, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


def encode_documents(docs: DataFrame, model: bytes, with_ids: bool = True) -> DataFrame:
    """The documents' columns and their pieces.

    Adds ``n_tokens`` (the end id included), ``ids_sha256`` (of the decimal
    ids joined by spaces), ``decoded_sha256`` (of the text that the ids
    decode to) and, with ``with_ids``, ``ids`` as little-endian unsigned
    32-bit integers. Columns of these names in ``docs`` are replaced. A null
    or empty text has the end id alone; repeated rows are encoded alike, null
    doc_ids included. The model, a file of about half a megabyte, is sent to
    every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()} | (
        {"ids": pa.binary()} if with_ids else {})
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marked_words(shared.value)
        for batch in batches:
            for start, texts in slices(batch.column(batch.schema.names.index("text"))):
                rows = [(len(ids) // 4, sha(decimals), sha(words.decode(ids)), ids) for ids, decimals in words.encode(texts)]
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(added.values())]
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    docs = docs.drop(*added)
    new = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
           T.StructField("decoded_sha256", T.StringType()), T.StructField("ids", T.BinaryType())][:len(added)]
    return docs.mapInArrow(encode, T.StructType([*docs.schema, *new]))


def read_model(path: str | None = None) -> bytes:
    """A model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its number of pieces and the digests of its ids and of what they decode to."""
    docs = documents(spark, tables).select("doc_id", "text")
    return encode_documents(docs, read_model(), with_ids=False).drop("text")
