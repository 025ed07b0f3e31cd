"""Replacing whole partitions of a lake's tables so that a stop loses no row.

A dynamic partition overwrite deletes a partition's folder before the new
one takes its place. So the new rows are first written to the journal and
recorded; only then are they swapped in, and a run that finds a recorded
swap unfinished does it again from the journal. Whatever writes to a lake
finishes open swaps first, so there is one at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracklake.plans.lake import Lake
from tracklake.schemas import PARTITION_COL
from tracklake.sources.tables import overwrite, partitions_of, read_table, replace_partitions, write_partitions

STATE_DDL = "swap_id string, target string, schema string, emptied array<string>, stage string"


def _record(spark: SparkSession, lake: Lake, *row) -> None:
    spark.createDataFrame([row], STATE_DDL).coalesce(1).write.mode("append").json(f"{lake.journal}/_swaps")


def _swap_in(spark: SparkSession, lake: Lake, swap_id: str, target: str, schema: T.StructType, emptied: Iterable[str]) -> None:
    replace_partitions(read_table(spark, f"{lake.journal}/{swap_id}/rows", schema), target)
    data = T.StructType([f for f in schema.fields if f.name != PARTITION_COL])
    for value in emptied:
        # A dynamic overwrite leaves partitions that it has no rows for.
        overwrite(spark.createDataFrame([], data), f"{target}/{PARTITION_COL}={value}")
    _record(spark, lake, swap_id, target, None, None, "done")


def finish_swaps(spark: SparkSession, lake: Lake) -> int:
    """Finish what a stop interrupted; returns how many swaps that were."""
    try:
        rows = spark.read.schema(STATE_DDL).json(f"{lake.journal}/_swaps").collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return 0
        raise
    done = {row.swap_id for row in rows if row.stage == "done"}
    unfinished = [row for row in rows if row.swap_id not in done]
    for row in unfinished:
        _swap_in(spark, lake, row.swap_id, row.target, T.StructType.fromDDL(row.schema), row.emptied)
    return len(unfinished)


def swap_partitions(
    spark: SparkSession,
    lake: Lake,
    target: str,
    rows: DataFrame,
    partitions: Iterable[str],
    on_stage: Callable[[str], None] | None = None,
) -> None:
    """Make ``rows`` the only rows of the given partitions of the table at ``target``.

    ``rows`` may read that table and must lie in these partitions. One for
    which it has no row ends up empty. All others keep their files.
    """
    partitions = sorted(set(partitions))
    if not partitions:
        return
    swap_id = f"swap-{uuid.uuid4().hex}"
    write_partitions(rows, f"{lake.journal}/{swap_id}/rows", (PARTITION_COL,))
    held = partitions_of(read_table(spark, f"{lake.journal}/{swap_id}/rows", rows.schema))
    emptied = [value for value in partitions if value not in held]
    _record(spark, lake, swap_id, target, rows.schema.toDDL(), emptied, "staged")
    if on_stage:
        on_stage("staged")
    _swap_in(spark, lake, swap_id, target, rows.schema, emptied)
