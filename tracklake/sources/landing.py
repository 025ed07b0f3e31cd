"""Reading the landing zone: whole-file JSON playlist documents.

A landing file holds one JSON value: an object is one document and an
array is one document per element. Spark's multi-line JSON reader gives
the rules this module keeps: a JSON Lines file yields only its first
object, an empty file yields nothing, a leading byte-order mark is
ignored, and unparsable text yields one document whose fields are all null.

Two ways in:

* :func:`read_json_documents` is Spark's own multi-line reader over a
  directory. It cannot split a file, so each file is one task.
* :func:`list_landing` + :func:`parse_documents` read the directory as a
  listing of whole files (Spark's ``binaryFile`` source), then parse each
  body with ``from_json``. Parsing is a column expression, so a landing
  listing of any size is parsed in parallel across partitions, and a
  listing that already lives in a table (path, time, size, body) goes
  through the same code.

Both return the declared document columns plus ``file_path``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.functions.control import source_file, utc
from tracklake.schemas import document_schema

BYTE_ORDER_MARK = "﻿"


def list_landing(
    spark: SparkSession,
    path: str,
    modified_before: datetime | None = None,
    glob: str = "*.json",
) -> DataFrame:
    """List every landing file under ``path`` with its whole text.

    Columns: file_path, modified_at, size_bytes, body. ``modified_before``
    keeps only files written at or before a run time, as a daily run sees
    the directory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("size_bytes"),
            F.decode(F.col("content"), "UTF-8").alias("body"),
        )
    )
    return present_at(files, modified_before) if modified_before else files


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a frame over every core when it arrives in fewer partitions.

    A listing or document table stored as one small file (one row group)
    is read by a single task, and parsing or flattening whole documents is
    CPU work; one shuffle by ``key`` lets every core share it. A frame
    that already has enough partitions, as a listing of many files does,
    is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def present_at(files: DataFrame, run_at: datetime | Column) -> DataFrame:
    """Landing files a run at ``run_at`` sees: those modified at or before it."""
    bound = F.lit(utc(run_at)).cast("timestamp") if isinstance(run_at, datetime) else run_at
    return files.where(F.col("modified_at") <= bound)


def strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, f"^{BYTE_ORDER_MARK}", "")


def is_blank(body: Column) -> Column:
    return body.isNull() | body.rlike(r"^\s*$")


def documents_of(body: Column, schema: T.StructType) -> Column:
    """The documents in one file body, as an array of ``schema`` structs.

    ``from_json`` with an array schema reads an object as a one-element
    array and a top-level array element by element, and stops after the
    first value, as the multi-line reader does. A body that is not blank
    but does not parse becomes one all-null document, so a broken file
    stays visible downstream instead of vanishing.
    """
    text = strip_bom(body)
    parsed = F.from_json(text, T.ArrayType(schema, True), {"mode": "PERMISSIVE"})
    broken = F.array(F.lit(None).cast(schema))
    return (
        F.when(is_blank(text), F.array().cast(T.ArrayType(schema, True)))
        .when(parsed.isNull(), broken)
        .otherwise(parsed)
    )


def parse_documents(
    files: DataFrame,
    schema: T.StructType | None = None,
    keep: tuple[str, ...] = ("file_path",),
) -> DataFrame:
    """One row per document in a landing listing, with the listing's ``keep`` columns.

    Narrow transformation only: no shuffle, each file parsed where it lies.
    """
    schema = schema or document_schema()
    docs = files.select(*keep, F.explode(documents_of(F.col("body"), schema)).alias("_doc"))
    return docs.select(*[F.col(f"_doc.{f.name}").alias(f.name) for f in schema.fields], *keep)


def read_json_documents(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    mode: str = "PERMISSIVE",
    declared: bool = True,
) -> DataFrame:
    """Spark's multi-line JSON reader over a landing directory, plus file_path.

    With ``declared`` (the default) the document schema is given, so no
    inference pass runs and an empty directory reads as zero rows; without
    it the schema is inferred and an empty directory is an error.
    ``mode`` is the reader's: PERMISSIVE keeps broken files as null rows,
    FAILFAST raises on them.
    """
    reader = spark.read.option("multiLine", "true").option("mode", mode)
    reader = reader.option("recursiveFileLookup", "true")
    if declared:
        reader = reader.schema(schema or document_schema())
    df = reader.json(path)
    return df.select("*", source_file().alias("file_path"))
