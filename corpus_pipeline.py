"""Preparing a corpus for training: from raw documents to the mix that is tokenised.

Each stage takes the documents that the one before kept, decides with one of
the operators of ``tracklake.llm``, and returns documents again; the last
returns their tokens. Stages are written as Parquet and read back, so a
stage can be rerun by itself and no stage repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm.bpe import encode_documents, read_ranks
from tracklake.llm.line_dedup import deduplicated_documents
from tracklake.llm.mixing import mixed_documents
from tracklake.llm.ngram_join import first_of_each_group
from tracklake.llm.quality import filter_documents
from tracklake.llm.text import documents, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return filter_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts lose the lines that an earlier document has."""
    return deduplicated_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document comes as often as its source's target asks for, or not at all."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with digests of the ids and of what they decode to."""
    return encode_documents(docs.select("doc_id", "lang", "source", "text"), read_ranks()).drop("text")


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
