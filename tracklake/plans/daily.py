"""The daily load end to end, and the one-pass append load.

``daily_refresh`` is the scheduled job: ingest the landing snapshot into
bronze, then promote every pending bronze row into silver, in one Spark
application with one injectable run time. Failures raise; nothing is
swallowed, so a failed upsert leaves bronze with its new partition and
every row still pending for the next run.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.functions.control import load_date, utc
from tracklake.operators.nested import flatten_tracks
from tracklake.plans.ingest import ingest_bronze
from tracklake.plans.lake import Lake
from tracklake.plans.promote import promote_silver
from tracklake.schemas import PARTITION_COL, document_schema
from tracklake.sources.landing import parse_documents, present_at
from tracklake.sources.tables import append

PROMOTION_DELAY = timedelta(minutes=10)


def daily_refresh(
    spark: SparkSession,
    lake: Lake,
    landing: DataFrame,
    run_at: datetime,
    marker_at: datetime | None = None,
    null_safe: bool = False,
    doc_schema: T.StructType | None = None,
) -> dict[str, object]:
    """Ingest at ``run_at``, then promote with marker ``marker_at`` (default: ten minutes later).

    With a ``doc_schema`` wider than bronze's, bronze gains its fields and
    silver the columns of its album fields, for this run and all later ones.
    """
    run_at = utc(run_at)
    partition = ingest_bronze(spark, lake, landing, run_at, doc_schema, null_safe)
    stats = promote_silver(spark, lake, marker_at or run_at + PROMOTION_DELAY, null_safe=null_safe)
    return {"partition": partition, **stats}


def backfill(
    spark: SparkSession,
    lake: Lake,
    landing: DataFrame,
    run_times: Iterable[datetime],
) -> list[dict[str, object]]:
    """Replay the daily refresh for several run times, oldest first.

    Each run sees the landing files written up to its own run time, so a
    late file enters on the first run after it was written.
    """
    return [daily_refresh(spark, lake, landing, t) for t in sorted(utc(t) for t in run_times)]


def load_append(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    landing: DataFrame,
    run_at: datetime,
    tz: str,
) -> str:
    """Append the landing snapshot to an unmarked bronze and its flat rows to silver.

    Landing is parsed once and the documents materialised with
    ``checkpoint``, so both appends read the same snapshot, and landing is
    read once per run. Nothing is merged: running twice doubles every row.
    """
    partition = load_date(run_at, tz)
    docs = parse_documents(present_at(landing, utc(run_at)), document_schema(), keep=())
    docs = docs.withColumn(PARTITION_COL, F.lit(partition)).checkpoint(eager=True)
    append(docs, bronze_path)
    append(flatten_tracks(docs), silver_path, (PARTITION_COL,))
    return partition
