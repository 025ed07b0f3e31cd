"""Where a lake's tables live."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.operators.nested import flatten_tracks
from tracklake.schemas import DEFAULT_TIME_ZONE, PARTITION_COL, bronze_schema_for, document_schema, silver_schema
from tracklake.sources.schema_evolution import widen
from tracklake.sources.tables import merged_schema, table_schema


@dataclass(frozen=True)
class Lake:
    """Paths of one lake: the bronze and silver tables and the promotion journal.

    ``journal`` holds, per promotion, the batch it read, its upsert result
    and its progress, so a restarted promotion finishes the interrupted
    one instead of applying it twice. Any Hadoop filesystem URI works.
    """

    bronze: str
    silver: str
    journal: str
    tz: str = DEFAULT_TIME_ZONE

    @classmethod
    def at(cls, root: str, tz: str = DEFAULT_TIME_ZONE) -> "Lake":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/_journal", tz)


def remember_schema(spark: SparkSession, lake: Lake, table: str, schema: T.StructType) -> None:
    """Keep the columns of the lake's ``table`` beside its journal, as a table without rows."""
    no_rows = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    no_rows.write.mode("overwrite").parquet(f"{lake.journal}/_schemas/{table}")


def remembered_schema(spark: SparkSession, lake: Lake, table: str) -> T.StructType | None:
    """The columns of the lake's ``table``, or None when it doesn't exist.

    Whatever adds columns remembers them, so a run opens one small file. Only
    for a table that was made elsewhere are the columns of all its files
    merged, once.
    """
    known = table_schema(spark, f"{lake.journal}/_schemas/{table}")
    if known is None:
        known = merged_schema(spark, getattr(lake, table))
        if known is not None:
            remember_schema(spark, lake, table, known)
    return known


def stored_document_schema(spark: SparkSession, lake: Lake) -> T.StructType:
    """The declared document schema with every field that bronze has gained since."""
    declared = document_schema()
    stored = remembered_schema(spark, lake, "bronze")
    if stored is None:
        return declared
    control = set(bronze_schema_for(T.StructType([])).fieldNames())
    return widen(declared, T.StructType([f for f in stored.fields if f.name not in control]))


def stored_bronze_schema(spark: SparkSession, lake: Lake) -> T.StructType:
    """Bronze's columns as they are now; files from before a field existed read it as null."""
    return bronze_schema_for(stored_document_schema(spark, lake))


def stored_silver_schema(spark: SparkSession, lake: Lake) -> T.StructType:
    """Silver's columns as they are now or will be after the next promotion.

    Every album field of bronze has its column, in album field order;
    columns that only silver has come before the load date.
    """
    flat = flatten_tracks(spark.createDataFrame([], stored_bronze_schema(spark, lake))).schema
    stored = remembered_schema(spark, lake, "silver") or silver_schema()
    own = [T.StructField(f.name, f.dataType) for f in stored.fields if f.name not in flat.fieldNames()]
    return T.StructType([f for f in flat.fields if f.name != PARTITION_COL] + own + [flat[PARTITION_COL]])
