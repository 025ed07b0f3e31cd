"""Control columns of the bronze table: load date, pending marker, source file.

Every function here is a built-in Spark expression, so it runs inside
whole-stage code generation and its value does not depend on the host
clock or the session time zone unless stated.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.schemas import DEFAULT_TIME_ZONE, FILE_COL, MARKER_COL, PARTITION_COL

MICROS_PER_DAY = 86_400_000_000


def utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def load_date(run_at: datetime, tz: str = DEFAULT_TIME_ZONE) -> str:
    """The partition a run stamps: its date in ``tz`` as yyyyMMdd."""
    return utc(run_at).astimezone(ZoneInfo(tz)).strftime("%Y%m%d")


def local_date(ts: Column, tz: str = DEFAULT_TIME_ZONE) -> Column:
    """The calendar date of instant ``ts`` in zone ``tz``, as a DATE.

    ``from_utc_timestamp`` shifts the instant by the zone's offset without
    consulting the session time zone, and the day number is taken from the
    raw microseconds, so the result is the same in every session.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def compact_date(d: Column) -> Column:
    """A DATE as a yyyyMMdd string."""
    return F.regexp_replace(d.cast("string"), "-", "")


def load_date_col(ts: Column, tz: str = DEFAULT_TIME_ZONE) -> Column:
    """Column form of :func:`load_date`: the yyyyMMdd date of ``ts`` in ``tz``."""
    return compact_date(local_date(ts, tz))


def stamp_partition(run_at: datetime | Column, tz: str = DEFAULT_TIME_ZONE) -> Column:
    """The partition value for a run time, as a column."""
    if isinstance(run_at, datetime):
        return F.lit(load_date(run_at, tz))
    return load_date_col(run_at, tz)


def null_marker() -> Column:
    """The pending marker: a typed null timestamp, never an untyped (void) null."""
    return F.lit(None).cast("timestamp")


def processed_at(run_at: datetime | None = None) -> Column:
    """The promotion marker value.

    ``current_timestamp()`` is folded to one constant per query, so every
    row one statement marks carries the same value; an injected run time
    makes reruns and tests reproducible.
    """
    if run_at is None:
        return F.current_timestamp()
    return F.lit(utc(run_at)).cast("timestamp")


def source_file() -> Column:
    """The URI of the file a row was read from, for file-based scans."""
    return F.col("_metadata.file_path")


def is_pending(marker: str = MARKER_COL) -> Column:
    return F.col(marker).isNull()


def pending(df: DataFrame, marker: str = MARKER_COL) -> DataFrame:
    """Rows not yet promoted. The IS NULL predicate reaches the Parquet scan."""
    return df.where(is_pending(marker))


def with_control_columns(
    documents: DataFrame,
    partition: str | Column,
    file_col: str = "file_path",
) -> DataFrame:
    """Add bronze's control columns to parsed landing documents.

    ``partition`` is the run's load date; the marker starts as a typed
    null; ``file_name`` is the landing file each document came from.
    """
    part = F.lit(partition) if isinstance(partition, str) else partition
    doc_cols = [c for c in documents.columns if c != file_col]
    return documents.select(
        *doc_cols,
        part.alias(PARTITION_COL),
        null_marker().alias(MARKER_COL),
        F.col(file_col).alias(FILE_COL),
    )


def item_count(items: Column | str = "tracks.items") -> Column:
    """Size of a nested array; null when the array or its parent is null."""
    col = F.col(items) if isinstance(items, str) else items
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(F.size(col))


def item_count_or_zero(items: Column | str = "tracks.items") -> Column:
    col = F.col(items) if isinstance(items, str) else items
    return F.coalesce(item_count(col), F.lit(0)).cast("bigint")
