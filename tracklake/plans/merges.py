"""Merges applied to lake tables: the DataFrame merges of
:mod:`tracklake.operators.merge`, written back partition by partition.

Only the partitions a source touches are read (their values are few: one
per load date, collected to prune the scan) and only they are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracklake.functions.control import is_pending, processed_at
from tracklake.operators.merge import dedupe_source, mark_keys, new_rows, update_where, upsert_partitions
from tracklake.schemas import BRONZE_KEY, PARTITION_COL, SILVER_KEY
from tracklake.session import scratch_path
from tracklake.sources.tables import append, only_partitions, partitions_of, read_table, replace_partitions, stored, write_partitions


def _touched(spark: SparkSession, path: str, schema: T.StructType, source: DataFrame) -> tuple[list[str], DataFrame]:
    touched = partitions_of(source)
    return touched, only_partitions(read_table(spark, path, schema, missing_ok=True), touched)


def insert_new(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    schema: T.StructType,
    keys: Sequence[str] = BRONZE_KEY,
    null_safe: bool = False,
) -> None:
    """Insert-only merge: append the source rows whose key the table lacks."""
    _, target = _touched(spark, path, schema, source)
    append(new_rows(target.select(*keys), source, keys, null_safe).select(*schema.fieldNames()), path, (PARTITION_COL,))


def upsert_into(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    schema: T.StructType,
    keys: Sequence[str] = SILVER_KEY,
    null_safe: bool = False,
    dedupe_by: Sequence[str] | None = None,
) -> None:
    """Upsert merge into the touched partitions.

    The merged partitions are computed into a staging folder first (the
    ambiguity check raises before anything is written), then swapped in
    with a dynamic partition overwrite.
    """
    if dedupe_by:
        # Stored, as the merge reads its source several times.
        source = stored(dedupe_source(source, keys, dedupe_by), "deduped")
    _, target = _touched(spark, path, schema, source)
    merged = upsert_partitions(target, source.select(*schema.fieldNames()), keys, null_safe, check=not dedupe_by)
    staged = scratch_path(spark, "upsert")
    write_partitions(merged, staged, (PARTITION_COL,))
    replace_partitions(read_table(spark, staged, schema), path)


def mark_promoted(
    spark: SparkSession,
    path: str,
    read_keys: DataFrame,
    schema: T.StructType,
    marker_at: datetime | None,
    keys: Sequence[str] = BRONZE_KEY,
) -> None:
    """Mark the still-pending rows whose (id, load date) a promotion read.

    ``read_keys`` must be materialised before the table can change (for
    instance written to storage), so rows that arrive after the read
    stay pending.
    """
    _, current = _touched(spark, path, schema, read_keys)
    marked = mark_keys(current, read_keys, processed_at(marker_at), keys)
    staged = scratch_path(spark, "mark")
    write_partitions(marked, staged, (PARTITION_COL,))
    replace_partitions(read_table(spark, staged, schema), path)


def mark_all_pending(spark: SparkSession, path: str, schema: T.StructType, marker_at: datetime | None) -> list[str]:
    """``UPDATE t SET datesilver = <time> WHERE datesilver IS NULL``, partition by partition.

    Only load dates holding pending rows are rewritten. The rewritten
    partitions are materialised first, so the swap reads a stable copy
    rather than the directories it replaces. Returns the rewritten dates.
    """
    current = read_table(spark, path, schema)
    touched = partitions_of(current.where(is_pending()))
    if not touched:
        return []
    updated = update_where(only_partitions(current, touched), is_pending(), {"datesilver": processed_at(marker_at)})
    staged = scratch_path(spark, "update")
    write_partitions(updated, staged, (PARTITION_COL,))
    replace_partitions(read_table(spark, staged, schema), path)
    return touched
