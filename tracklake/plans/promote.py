"""Bronze → silver: flatten pending documents, upsert them, mark them promoted.

A promotion writes two tables that cannot commit together, so it keeps a
journal folder per run and moves through these stages, recording each:

``batch``      the pending bronze rows it read (its read set), materialised;
``added``      the batch's silver rows, if the upsert leaves every row of
               silver as it is, and the names of the files that silver had
               in the load dates they belong to (recorded);
``result``     otherwise the upserted silver partitions, computed from the
               batch and the silver partitions it touches (recorded);
``published``  the added rows appended to silver, or the result swapped into
               it (dynamic partition overwrite);
``staged``     the touched bronze partitions with the batch's rows marked;
``marked``     those swapped into bronze: the promotion is complete (recorded).

A run first finishes any promotion a crash interrupted after ``added`` or
``result``, from its journal: republishing the same result is idempotent, so
rows with null key parts or repeated keys are neither doubled nor rejected,
and only the journaled read set is marked, with the restart's marker time.
An append may have been stopped halfway, so added rows are then turned into
a result: the rows of the files that silver had before, and the added ones.
A run stopped earlier changed no table and is abandoned.

A result is only good as long as nobody else changes the silver partitions
it holds. So whatever writes to silver finishes open promotions first:
every promotion does, and :mod:`tracklake.plans.upkeep` does for the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.functions.control import item_count_or_zero, pending, processed_at, utc
from tracklake.operators.merge import dedupe_source, mark_rows, upsert_partition_parts
from tracklake.operators.nested import flatten_tracks
from tracklake.plans.lake import Lake, stored_bronze_schema, stored_silver_schema
from tracklake.plans.swaps import finish_swaps
from tracklake.schemas import PARTITION_COL, SILVER_KEY, struct_type
from tracklake.sources.tables import only_partitions, partitions_of, read_table, replace_partitions, write_partitions

STATE_DDL = "batch_id string, stage string, recorded_at timestamp"
STAGES = ("added", "result", "marked", "empty")


def _state_path(lake: Lake) -> str:
    return f"{lake.journal}/_state"


def _record(spark: SparkSession, lake: Lake, batch_id: str, stage: str) -> None:
    row = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(stage).alias("stage"), F.current_timestamp().alias("recorded_at"))
    row.coalesce(1).write.mode("append").json(_state_path(lake))


def journal_state(spark: SparkSession, lake: Lake) -> DataFrame:
    """Progress of every promotion: one row per batch with its furthest stage."""
    schema = struct_type(STATE_DDL)
    try:
        rows = spark.read.schema(schema).json(_state_path(lake))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.range(0).select(F.lit("").alias("batch_id"), F.array().cast("array<string>").alias("stages"))
        raise
    return rows.groupBy("batch_id").agg(F.collect_set("stage").alias("stages"))


def _interrupted(spark: SparkSession, lake: Lake) -> list[str]:
    open_ = F.arrays_overlap("stages", F.array(F.lit("added"), F.lit("result"))) & ~F.arrays_overlap("stages", F.array(F.lit("marked"), F.lit("empty")))
    # Open promotions finish before the next one starts, so there is one at most.
    return sorted(r.batch_id for r in journal_state(spark, lake).where(open_).select("batch_id").collect())


def _batch_path(lake: Lake, batch_id: str, part: str) -> str:
    return f"{lake.journal}/{batch_id}/{part}"


def _added_to_result(spark: SparkSession, lake: Lake, batch_id: str) -> None:
    """Turn the added rows of a stopped promotion into whole partitions, without what it had appended."""
    silver_schema = stored_silver_schema(spark, lake)
    added = read_table(spark, _batch_path(lake, batch_id, "added"), silver_schema)
    files = read_table(spark, _batch_path(lake, batch_id, "files"), struct_type("_file string"), partition_by=())
    current = only_partitions(read_table(spark, lake.silver, silver_schema, missing_ok=True), partitions_of(added))
    before = current.select("*", F.input_file_name().alias("_file")).join(files, "_file", "left_semi").drop("_file")
    write_partitions(before.unionByName(added), _batch_path(lake, batch_id, "result"), (PARTITION_COL,))
    _record(spark, lake, batch_id, "result")


def _publish_and_mark(
    spark: SparkSession,
    lake: Lake,
    batch_id: str,
    marker_at: datetime | None,
    on_stage: Callable[[str], None] | None,
    silver_schema: T.StructType | None = None,
    part: str = "result",
) -> None:
    # Publishing the same result again and re-staging the marks are both
    # idempotent, so only the first and the last stage need recording: a restart
    # republishes, and marks with its own time what the stop left pending.
    notify = on_stage or (lambda stage: None)
    bronze_schema = stored_bronze_schema(spark, lake)
    rows = read_table(spark, _batch_path(lake, batch_id, part), silver_schema or stored_silver_schema(spark, lake))
    if part == "added":
        write_partitions(rows, lake.silver, (PARTITION_COL,), "append")
    else:
        replace_partitions(rows, lake.silver)
    notify("published")
    staged_path = _batch_path(lake, batch_id, f"bronze-{uuid.uuid4().hex[:8]}")
    batch = read_table(spark, _batch_path(lake, batch_id, "batch"), partition_by=())
    touched = partitions_of(batch)
    current = only_partitions(read_table(spark, lake.bronze, bronze_schema), touched)
    marked = mark_rows(current, batch, processed_at(marker_at))
    write_partitions(marked, staged_path, (PARTITION_COL,))
    notify("staged")
    replace_partitions(read_table(spark, staged_path, bronze_schema), lake.bronze)
    _record(spark, lake, batch_id, "marked")
    notify("marked")


def promote_silver(
    spark: SparkSession,
    lake: Lake,
    marker_at: datetime | None = None,
    null_safe: bool = False,
    dedupe_by: Sequence[str] | None = None,
    on_stage: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Promote every pending bronze row; return counts of what this run did.

    ``marker_at`` is the promotion time given to the marked rows (the clock
    when omitted). ``null_safe`` compares silver keys with ``<=>``;
    ``dedupe_by`` keeps one source row per repeated key instead of failing.
    ``on_stage`` is called after each recorded stage, for monitoring.

    Raises :class:`~tracklake.operators.merge.AmbiguousMergeError` before
    writing any table when a repeated source key matches silver.
    """
    marker_at = utc(marker_at) if marker_at else None
    resumed = resume_interrupted(spark, lake, marker_at, on_stage)
    bronze = read_table(spark, lake.bronze, stored_bronze_schema(spark, lake), missing_ok=True)
    stats = _promote(spark, lake, pending(bronze), uuid.uuid4().hex, marker_at, null_safe, dedupe_by, on_stage)
    return {"resumed": resumed, **stats}


def resume_interrupted(
    spark: SparkSession,
    lake: Lake,
    marker_at: datetime | None,
    on_stage: Callable[[str], None] | None = None,
) -> int:
    """Finish every promotion a stop interrupted after its result was computed, and every open swap."""
    finish_swaps(spark, lake)
    batches = _interrupted(spark, lake)
    for batch_id in batches:
        if "result" not in batch_stages(spark, lake, batch_id):
            _added_to_result(spark, lake, batch_id)
        _publish_and_mark(spark, lake, batch_id, marker_at, on_stage)
    return len(batches)


def batch_stages(spark: SparkSession, lake: Lake, batch_id: str) -> set[str]:
    rows = journal_state(spark, lake).where(F.col("batch_id") == batch_id).collect()
    return set(rows[0].stages) if rows else set()


def promote_batch(
    spark: SparkSession,
    lake: Lake,
    rows: DataFrame,
    batch_id: str,
    marker_at: datetime | None = None,
    null_safe: bool = False,
    dedupe_by: Sequence[str] | None = None,
    on_stage: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Promote the given bronze rows under ``batch_id``.

    Running it again with the same id is safe: a finished batch is skipped,
    and one interrupted after its result was computed is finished from the
    journal. This makes it the unit of work of a streaming promotion, whose
    micro-batches may be replayed.
    """
    stages = batch_stages(spark, lake, batch_id)
    resume_interrupted(spark, lake, marker_at, on_stage)
    if stages:
        return {"n_pending": 0, "n_rows": 0}
    return _promote(spark, lake, rows, batch_id, marker_at, null_safe, dedupe_by, on_stage)


def _promote(
    spark: SparkSession,
    lake: Lake,
    rows: DataFrame,
    batch_id: str,
    marker_at: datetime | None,
    null_safe: bool,
    dedupe_by: Sequence[str] | None,
    on_stage: Callable[[str], None] | None,
) -> dict[str, int]:
    batch_path = _batch_path(lake, batch_id, "batch")
    rows.write.mode("overwrite").parquet(batch_path)
    batch = read_table(spark, batch_path, rows.schema, partition_by=())

    # One pass over the batch gives the guard and the touched load dates:
    # the rows flattening would give are the summed item counts.
    items = item_count_or_zero()
    summary = batch.agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.coalesce(F.sum(items), F.lit(0)).alias("n_rows"),
        F.sort_array(F.collect_set(F.when(items > 0, F.col(PARTITION_COL)))).alias("touched"),
    ).first()
    n_pending, n_rows, touched = summary.n_pending, summary.n_rows, list(summary.touched)
    if n_rows == 0:
        _record(spark, lake, batch_id, "empty")
        return {"n_pending": n_pending, "n_rows": 0}

    source = flatten_tracks(batch)
    if dedupe_by:
        source = dedupe_source(source, SILVER_KEY, dedupe_by)
    silver_schema = stored_silver_schema(spark, lake)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in silver_schema.fields if f.name not in source.columns]
    target = only_partitions(read_table(spark, lake.silver, silver_schema, missing_ok=True), touched)
    kept, written = upsert_partition_parts(target, source.select("*", *missing), SILVER_KEY, null_safe=null_safe, check=not dedupe_by)
    part = "added" if kept is None else "result"
    if kept is None:
        target.select(F.input_file_name().alias("_file")).distinct().write.mode("overwrite").parquet(_batch_path(lake, batch_id, "files"))
    write_partitions(written if kept is None else kept.unionByName(written), _batch_path(lake, batch_id, part), (PARTITION_COL,))
    _record(spark, lake, batch_id, part)
    _publish_and_mark(spark, lake, batch_id, marker_at, on_stage, silver_schema, part)
    return {"n_pending": n_pending, "n_rows": n_rows}


def _merge_definition(source: str, target: str) -> str:
    keys = ("id_playlist", "id_track", "id_album", '"partition"')
    cond = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    return f"""
WITH src AS ({source}), tgt AS ({target})
SELECT t.* FROM tgt t WHERE NOT EXISTS (SELECT 1 FROM src s WHERE {cond})
UNION ALL
SELECT s.* FROM tgt t JOIN src s ON {cond}
UNION ALL
SELECT s.* FROM src s WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE {cond})
"""


def _pending_flattened_sql() -> str:
    from tracklake.operators.nested import SILVER_SELECT

    return (
        f"SELECT {SILVER_SELECT} FROM (SELECT id, \"partition\", unnest(tracks.items) AS item "
        "FROM playlist_bronze WHERE datesilver IS NULL)"
    )


# Silver after one promotion of the pending bronze rows, by the definition of MERGE.
PROMOTE_SILVER_SQL = _merge_definition(_pending_flattened_sql(), "SELECT * FROM track_silver")

# Source keys (no null part) repeated in the pending batch and present in silver.
DUPLICATE_SOURCE_KEYS_SQL = f"""
WITH src AS ({_pending_flattened_sql()})
SELECT s.id_playlist, s.id_track, s.id_album, s."partition", s.source_rows, t.target_rows
FROM (SELECT id_playlist, id_track, id_album, "partition", count(*) AS source_rows FROM src
      WHERE id_playlist IS NOT NULL AND id_track IS NOT NULL AND id_album IS NOT NULL AND "partition" IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1) s
JOIN (SELECT id_playlist, id_track, id_album, "partition", count(*) AS target_rows FROM track_silver GROUP BY ALL) t
  USING (id_playlist, id_track, id_album, "partition")
"""
