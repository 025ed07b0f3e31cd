"""Structured Streaming over the landing zone and bronze.

Sources are file streams: new landing files (``binaryFile``) or new
listing files (Parquet rows shaped like a landing listing). Progress lives
in the query's checkpoint folder, so a restarted query resumes after the
last committed micro-batch: no file is read twice or skipped.

Sinks that change lake tables use ``foreachBatch``. Spark may replay the
last micro-batch after a failure, so every handler is idempotent by
micro-batch id:

* ingest appends, per batch, only documents whose (id, load date) bronze
  lacks; a replayed batch finds its own rows already there and, for rows
  with a null id (which never match a key), removes exact copies already
  written by the interrupted attempt;
* promotion runs :func:`~tracklake.plans.promote.promote_batch` under an
  id derived from the micro-batch id, which skips or finishes a batch the
  journal already knows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.control import item_count_or_zero, load_date_col, null_marker
from tracklake.operators.merge import new_rows
from tracklake.plans.lake import Lake
from tracklake.plans.promote import promote_batch
from tracklake.schemas import (
    BRONZE_KEY,
    DEFAULT_TIME_ZONE,
    PARTITION_COL,
    bronze_schema,
    document_schema,
    landing_schema,
    struct_type,
)
from tracklake.sources.landing import parse_documents
from tracklake.sources.tables import append, only_partitions, partitions_of, read_table


ARRIVED_COL = "_arrived_at"


def landing_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing directory as they arrive, shaped as a landing listing."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def listing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of landing-listing rows (file_path, modified_at, size_bytes, body)."""
    reader = spark.readStream.schema(landing_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of rows with a declared schema, such as appended bronze rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def arriving_documents(files: DataFrame, tz: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Bronze rows of arriving landing files, stamped with their file's arrival date."""
    docs = parse_documents(files, keep=("file_path", "modified_at"))
    return docs.select(
        *document_schema().fieldNames(),
        load_date_col(F.col("modified_at"), tz).alias(PARTITION_COL),
        null_marker().alias("datesilver"),
        F.col("file_path").alias("file_name"),
        F.col("modified_at").alias(ARRIVED_COL),
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Within one micro-batch, keep for each (id, load date) only the documents of its
    earliest-arriving file, as if files were ingested one at a time in arrival order.

    Null ids never match a key and are all kept. The earliest file per key
    is found with an aggregate, so a key spread over many files costs no
    more than a group-by.
    """
    keyed = rows.where(F.col("id").isNotNull())
    first = keyed.groupBy(*BRONZE_KEY).agg(F.min(F.struct(ARRIVED_COL, "file_name")).alias("_first"))
    kept = keyed.join(first, list(BRONZE_KEY)).where(
        (F.col(ARRIVED_COL) == F.col("_first." + ARRIVED_COL)) & (F.col("file_name") == F.col("_first.file_name"))
    ).drop("_first")
    return kept.unionByName(rows.where(F.col("id").isNull()))


def _log_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/_batches"


def _log(spark: SparkSession, checkpoint: str, batch_id: int, stage: str) -> None:
    spark.createDataFrame([(batch_id, stage)], "batch_id bigint, stage string").coalesce(1).write.mode("append").json(
        _log_path(checkpoint)
    )


def _logged(spark: SparkSession, checkpoint: str, batch_id: int) -> set[str]:
    try:
        rows = spark.read.schema("batch_id bigint, stage string").json(_log_path(checkpoint))
        return {r.stage for r in rows.where(F.col("batch_id") == batch_id).collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return set()
        raise


def _ingest_batch(spark: SparkSession, lake: Lake, checkpoint: str) -> Callable[[DataFrame, int], None]:
    schema = bronze_schema()
    keys_schema = struct_type("id string, partition string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stages = _logged(spark, checkpoint, batch_id)
        if "appended" in stages:
            return
        rows = batch.select(*schema.fieldNames(), ARRIVED_COL).persist()
        try:
            touched = partitions_of(rows)
            if not touched:
                return
            existing = only_partitions(read_table(spark, lake.bronze, schema, missing_ok=True), touched)
            fresh = first_arrivals(new_rows(existing.select(*keys_schema.fieldNames()), rows, BRONZE_KEY))
            to_write = fresh.select(*schema.fieldNames())
            if "started" in stages:
                # Replay of a batch stopped mid-append: its null-id rows (which
                # match no key) may already be there; drop those exact copies.
                already = existing.where(F.col("id").isNull()).join(
                    rows.where(F.col("id").isNull()).select("file_name", PARTITION_COL).distinct(),
                    ["file_name", PARTITION_COL],
                    "left_semi",
                )
                to_write = to_write.exceptAll(already.select(*schema.fieldNames()))
            _log(spark, checkpoint, batch_id, "started")
            append(to_write, lake.bronze, (PARTITION_COL,))
            _log(spark, checkpoint, batch_id, "appended")
        finally:
            rows.unpersist()

    return handle


def start_ingest(
    spark: SparkSession,
    lake: Lake,
    files: DataFrame,
    checkpoint: str,
    tz: str = DEFAULT_TIME_ZONE,
    available_now: bool = True,
) -> StreamingQuery:
    """Insert-only ingest of arriving landing documents into bronze."""
    writer = arriving_documents(files, tz).writeStream.foreachBatch(_ingest_batch(spark, lake, checkpoint)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def running_item_counts(files: DataFrame) -> DataFrame:
    """Items per playlist id over every document seen so far (a stateful aggregation)."""
    docs = parse_documents(files)
    return (
        docs.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("id_playlist"))
        .agg(F.sum(item_count_or_zero()).cast("bigint").alias("qtd"))
    )


def start_totals(totals: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the running totals of a stateful aggregation in a Parquet table.

    The aggregation runs in update mode, so a micro-batch carries only the
    keys whose total changed. Each batch gets a folder of its own, which a
    replay of the batch replaces; nothing else is rewritten.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_totals(spark: SparkSession, output: str, ddl: str, keys: Sequence[str]) -> DataFrame:
    """The newest total of every key in a table that :func:`start_totals` keeps."""
    written = read_table(spark, output, struct_type(f"{ddl}, batch string"), partition_by=("batch",), missing_ok=True)
    values = [c for c in written.columns if c not in (*keys, "batch")]
    newest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch").cast("long")).alias("_newest"))
    return newest.select(*keys, "_newest.*")


def start_running_counts(files: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep a running count of items per playlist; read it with :func:`read_running_counts`."""
    return start_totals(running_item_counts(files), output, checkpoint)


def read_running_counts(spark: SparkSession, output: str) -> DataFrame:
    """The playlists that have at least one item, with their counts so far."""
    return read_totals(spark, output, "id_playlist string, qtd bigint", ["id_playlist"]).where(F.col("qtd") > 0)


# A playlist arrives with items of its whole life, so an item is late only if
# it is older than any playlist: such times are placeholders.
ARRIVAL_WATERMARK = "3650 days"


def hourly_arrivals(files: DataFrame, watermark: str = ARRIVAL_WATERMARK) -> DataFrame:
    """Items counted per hour of their add time, dropping items later than the watermark.

    Event time is the item's ``added_at``; the watermark trails the newest
    add time of earlier micro-batches by ``watermark``. Hours behind it
    leave the state, so their number is bounded.
    """
    items = parse_documents(files).select(F.explode("tracks.items").alias("item"))
    events = items.select(F.to_timestamp("item.added_at").alias("added_at")).where(F.col("added_at").isNotNull())
    return (
        events.withWatermark("added_at", watermark)
        .groupBy(F.window("added_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_items"))
        .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "n_items")
    )


def start_hourly_arrivals(files: DataFrame, output: str, checkpoint: str, watermark: str = ARRIVAL_WATERMARK) -> StreamingQuery:
    """Keep the items per hour, the newest hours included; read them with :func:`read_hourly_arrivals`."""
    return start_totals(hourly_arrivals(files, watermark), output, checkpoint)


def read_hourly_arrivals(spark: SparkSession, output: str) -> DataFrame:
    return read_totals(spark, output, "hour_start timestamp, hour_end timestamp, n_items bigint", ["hour_start", "hour_end"])


def _stream_batch_id(checkpoint: str, batch_id: int) -> str:
    digest = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
    return f"stream-{digest}-{batch_id:08d}"


def start_promotion(
    spark: SparkSession,
    lake: Lake,
    pending_rows: DataFrame,
    checkpoint: str,
    marker_at: datetime | None = None,
) -> StreamingQuery:
    """Promote arriving pending bronze rows batch by batch: upsert into silver, then mark.

    A batch whose upsert is ambiguous fails the query; after the cause is
    fixed, the restarted query resumes at that batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        promote_batch(spark, lake, batch.where(F.col("datesilver").isNull()), _stream_batch_id(checkpoint, batch_id), marker_at)

    return (
        pending_rows.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
