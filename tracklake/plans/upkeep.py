"""Upkeep of a lake's silver table between promotions.

A promotion that was interrupted still holds the silver partitions it
computed, and publishes them when it is resumed. Changing silver in the
meantime would be undone by that, so each of these finishes open promotions
before it starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.lake import Lake, stored_silver_schema
from tracklake.plans.merges import upsert_into
from tracklake.plans.promote import resume_interrupted
from tracklake.schemas import SILVER_KEY
from tracklake.sources.tables import compact, delete_partitions_before


def upsert_silver(spark: SparkSession, lake: Lake, source: DataFrame, keys: Sequence[str] = SILVER_KEY,
                  marker_at: datetime | None = None) -> None:
    resume_interrupted(spark, lake, marker_at)
    upsert_into(spark, lake.silver, source, stored_silver_schema(spark, lake), keys)


def compact_silver(spark: SparkSession, lake: Lake, marker_at: datetime | None = None) -> list[str]:
    resume_interrupted(spark, lake, marker_at)
    return compact(spark, lake.silver, stored_silver_schema(spark, lake))


def expire_silver(spark: SparkSession, lake: Lake, table: str, cutoff: str, marker_at: datetime | None = None) -> list[str]:
    """Drop the load dates before ``cutoff`` from silver, registered as ``table``."""
    resume_interrupted(spark, lake, marker_at)
    return delete_partitions_before(spark, table, cutoff)
