"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into units, words and single other characters, and two cuts
part the units into prefix, middle and suffix. The cuts and the form follow
from a hash of the document's id, so reruns agree. Whole batches are
worked on as Arrow arrays: units as lists, flattened with the number of their
text and their place in it, filtered by the part they belong to, and joined
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.llm.text import documents, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
# Of 100 documents so many are rearranged, and of 100 of those so many start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
# A unit in UTF-8: a run of A-Z and a-z, or any other character.
UNIT = rb"[A-Za-z]+|[\x00-\x7F]|[\xC2-\xF4][\x80-\xBF]+"
# A byte that UTF-8 never uses.
BORDER = b"\xff"
# Bytes of text cut into units together, a longer text by itself.
SLICE_BYTES = 4_000_000
ADDED = {"n_units": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(),
         "output": T.StringType()}


def draws(seed: int, doc_id: Column | str = "doc_id") -> Column:
    """Four numbers below 2**32 that follow from the seed and the document's id, a null id counting as empty."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.transform(F.array(*[F.lit(1 + 8 * k) for k in range(4)]), lambda at: F.conv(digest.substr(at, F.lit(8)), 16, 10).cast("long"))


def cut(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Each text's number of units, and its prefix, middle and suffix in bytes."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=BORDER + b"\\0")
    units = pc.split_pattern(marked, BORDER)
    # The first item stands before the first border and is empty.
    counts = pc.list_value_length(units).to_numpy() - 1
    parent = pc.list_parent_indices(units).to_numpy()
    heads = np.cumsum(counts + 1) - counts - 1
    ordinal = np.arange(len(parent)) - heads[parent] - 1
    cuts = np.sort(draws[:, :2] % (counts + 1)[:, None], axis=1)
    role = (ordinal >= cuts[parent, 0]).astype(np.int8) + (ordinal >= cuts[parent, 1])
    flat, parts = pc.list_flatten(units), []
    for own, size in enumerate((cuts[:, 0], cuts[:, 1] - cuts[:, 0], counts - cuts[:, 1])):
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        rebuilt = pa.ListArray.from_arrays(pa.array(offsets), flat.filter(pa.array((role == own) & (ordinal >= 0))))
        parts.append(pc.binary_join(rebuilt, b""))
    return counts, parts


def rearranged(texts: pa.Array, draws: np.ndarray) -> list[pa.Array]:
    """The columns of ``ADDED`` for one slice of texts without nulls."""
    counts, parts = cut(texts.cast(pa.binary()), draws)
    prefix, middle, suffix = (part.cast(pa.string()) for part in parts)
    plain = pc.or_(pc.match_substring_regex(texts, MARKS), pa.array((draws[:, 2] % 100 >= REARRANGED_PERCENT) | (counts == 0)))
    suffix_first = pa.array(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT)
    join = lambda *pieces: pc.binary_join_element_wise(*pieces, "")
    output = pc.if_else(plain, texts, pc.if_else(
        suffix_first, join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    none = pa.scalar(None, pa.int64())
    chars = [pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return [pa.array(counts, pa.int64()), form, *chars, output]


def byte_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and number of neighbouring texts that have about ``SLICE_BYTES`` bytes together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, end - start
        start = end


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents' columns, and their text rearranged for infilling.

    Adds ``n_units``; ``form``: ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``; ``prefix_chars`` and
    ``middle_chars``, null for plain texts; and ``output``. Columns of these
    names in ``docs`` are replaced. A null or empty text, and one that
    already holds a mark, stays plain; a null text gives an empty output.
    Repeated ids are cut by the same draws, rows without an id by those of an
    empty id.
    """
    docs = docs.drop(*ADDED)
    kept = docs.columns
    rows = docs.select(F.struct("*").alias("row"), whole_text().alias("text"), draws(seed).alias("draws"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.string())
            numbers = batch.column(2).flatten().to_numpy().reshape(-1, 4)
            for start, size in byte_slices(texts):
                columns = rearranged(texts.slice(start, size), numbers[start:start + size])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, size), *columns], ["row", *ADDED])

    schema = T.StructType([rows.schema["row"], *[T.StructField(name, kind) for name, kind in ADDED.items()]])
    return rows.mapInArrow(rearrange, schema).select(*[F.col("row")[name].alias(name) for name in kept], *ADDED)


def restored_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that was rearranged, from the output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = lambda k: F.get(F.split(output, MARKS), F.lit(k))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def infill_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document how it was cut, and the digests of the rearranged and of the restored text."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        sha(F.col("output")).alias("output_sha256"), sha(restored_text()).alias("restored_sha256"))
