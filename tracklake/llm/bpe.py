"""Exact byte-level BPE encoding and decoding.

Each piece of a text is encoded without replaying merges: the longest token
at a position is taken if it may follow the token before it, and otherwise
the next shorter one, stepping back where none fits. Two tokens may be
neighbours exactly if encoding their joined bytes gives these two back; the
answers are remembered, as are those positions from which no encoding
leads on, so a piece takes time in proportion to its length. Bytes stand as
Latin-1 characters, which is what the matching automaton reads.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracklake.llm.text import documents

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces that a worker remembers at once, and the longest piece worth remembering.
REMEMBERED, MEMORABLE = 200_000, 64
NO_RANK = float("inf")
# A space that more white space or the end of the text follows.
LOOSE_SPACE = regex.compile(r" (?!\S)")


class BytePairEncoder:
    """Encodes and decodes with a vocabulary of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.trie = ahocorasick.Automaton()
        for token in self.ranks:
            self.trie.add_word(token, len(token))
        self.longest = max(map(len, self.ranks))
        self.pieces = regex.compile(pattern)
        self.halves = {token: self._halves(token) for token in self.ranks}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}
        by_rank = [token.encode("latin-1") for token in sorted(self.ranks, key=self.ranks.get)]
        self.order = np.array(sorted(self.ranks.values()), dtype=np.uint32)
        self.lengths = np.array(list(map(len, by_rank)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(by_rank), dtype=np.uint8)

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes this one, or None for a single byte."""
        parts, own = list(token), self.ranks[token]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], own), i) for i in range(len(parts) - 1))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens' bytes across their border.

        Goes back in time: the later made of the two tokens at the border is
        taken apart, and the pair that then meets there must not have a merge
        that comes before that one.
        """
        ranks, halves, before = self.ranks, self.halves, NO_RANK
        while True:
            if ranks.get(left + right, NO_RANK) < before:
                return False
            made_left = ranks[left] if halves[left] else -1
            made_right = ranks[right] if halves[right] else -1
            if made_left > made_right:
                before, left = made_left, halves[left][1]
            elif made_right >= 0:
                # Of equal merges the left one comes first.
                before, right = made_right + 1, halves[right][0]
            else:
                return True

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._stay_apart(left, right)
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """The token ids of one piece, given as Latin-1 characters of its bytes."""
        ranks, neighbours, longest = self.ranks, self.neighbours, self.trie.longest_prefix
        if piece in ranks:
            return [ranks[piece]]
        starts, out, dead = [], [], set()
        at, last, size = 0, None, longest(piece[:self.longest])
        while at < len(piece):
            while size:
                token = piece[at:at + size]
                if token in ranks and at + size not in dead and (
                        last is None or neighbours.get((last, token)) or self.may_follow(last, token)):
                    break
                size -= 1
            if size:
                starts.append(at)
                out.append(token)
                at, last = at + size, token
                size = longest(piece[at:at + self.longest])
            else:
                dead.add(at)
                at, size = starts.pop(), len(out.pop()) - 1
                last = out[-1] if out else None
        return [ranks[token] for token in out]

    def encode_bytes(self, piece: str) -> bytes:
        """A piece's ids as little-endian 32-bit integers, remembered for short pieces."""
        found = self.known.get(piece)
        if found is None:
            ids = self.encode_piece(piece.encode().decode("latin-1"))
            found = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= MEMORABLE:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[piece] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """The ids of a space and what follows it up to the next space."""
        known, encode = self.known, self.encode_bytes
        found = b"".join([known.get(piece) or encode(piece) for piece in self.pieces.findall(" " + word)])
        if len(word) <= MEMORABLE:
            if len(self.known_words) >= REMEMBERED:
                self.known_words.clear()
            self.known_words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        known, encode = self.known, self.encode_bytes
        if LOOSE_SPACE.search(text):
            return b"".join([known.get(piece) or encode(piece) for piece in self.pieces.findall(text)])
        # Every space starts a piece that holds more than white space, so the
        # text can be cut before each space without changing any piece.
        first, *words = text.split(" ")
        known_words, encode_word = self.known_words, self.encode_word
        return b"".join([encode(piece) for piece in self.pieces.findall(first)]
                        + [known_words.get(word) or encode_word(word) for word in words])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        places = np.searchsorted(self.order, np.frombuffer(ids, dtype="<u4"))
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.all_bytes[np.arange(total) + np.repeat(self.starts[places] - ends + lengths, lengths)].tobytes()


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str = PATTERN) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary, from lines of base64 token and rank."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN, with_ids: bool = True) -> DataFrame:
    """The documents' columns and their tokens.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` (of the bytes the ids decode to)
    and, with ``with_ids``, ``ids`` as such integers in binary. Columns of
    these names in ``docs`` are replaced. A null or empty text has no
    tokens; repeated rows are encoded alike, null ids included. The
    vocabulary, a file of about a megabyte, is sent to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    added = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()} | (
        {"ids": pa.binary()} if with_ids else {})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What earlier steps left unused in this worker goes back before the vocabulary takes its share.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        bpe = encoder(shared.value, pattern)
        for batch in batches:
            place = batch.schema.names.index("text")
            # One slice at a time keeps the encoded texts in memory few, whatever a batch holds.
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = []
                for text in part.column(place):
                    ids = bpe.encode(text.as_py() or "")
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest(), ids))
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(added.values())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    docs = docs.drop(*added)
    new = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
           T.StructField("decoded_sha256", T.StringType()), T.StructField("ids", T.BinaryType())][:len(added)]
    return docs.mapInArrow(encode, T.StructType([*docs.schema, *new]))


def read_ranks(path: str | None = None) -> bytes:
    """A rank file, by default the English one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its number of tokens and the digests of its ids and of what they decode to."""
    docs = documents(spark, tables).select("doc_id", "text")
    return encode_documents(docs, read_ranks(), with_ids=False).drop("text")
