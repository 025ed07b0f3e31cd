"""Streams that watch over the daily load: promotions that lag, and playlists that fall silent.

Both write to a table that grows by what each micro-batch finds. Progress and
state live in the query's checkpoint, so a restarted query neither repeats a
finding nor misses one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.schemas import PARTITION_COL, struct_type
from tracklake.sources.tables import read_table

# Rows of one moment may lie in neighbouring micro-batches.
WATERMARK = "1 hour"
LONGEST_LAG = "24 hours"
LOAD_HOUR = 3
DAY_MS = 86_400_000
LAG_DDL = "id string, partition string, loaded_at timestamp, promoted_at timestamp"
ALARM_DDL = "id_playlist string, last_partition string, alarm_partition string"


def scheduled_load(partition: Column | str = PARTITION_COL) -> Column:
    """When the daily load of a load date is due, in UTC; null if the value is no yyyyMMdd date."""
    value = F.col(partition) if isinstance(partition, str) else partition
    date = F.to_date(F.try_to_timestamp(F.when(value.rlike(r"^\d{8}$"), value), F.lit("yyyyMMdd")))
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400 + LOAD_HOUR * 3600)


def promotion_lag(loads: DataFrame, promotions: DataFrame, longest: str = LONGEST_LAG) -> DataFrame:
    """Every load with its promotions within ``longest``, or with none once that time is over.

    ``loads`` has id, partition and loaded_at, ``promotions`` id, partition
    and promoted_at. Event time decides when a load has waited long enough;
    from then on neither side keeps it in its state.
    """
    left = loads.withWatermark("loaded_at", WATERMARK).alias("l")
    right = promotions.withWatermark("promoted_at", WATERMARK).alias("p")
    on = ((F.col("l.id") == F.col("p.id")) & (F.col(f"l.{PARTITION_COL}") == F.col(f"p.{PARTITION_COL}"))
          & F.col("promoted_at").between(F.col("loaded_at"), F.col("loaded_at") + F.expr(f"INTERVAL {longest}")))
    return left.join(right, on, "left_outer").select("l.id", f"l.{PARTITION_COL}", "loaded_at", "promoted_at")


def _start(found: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    return (found.writeStream.outputMode("append").format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_promotion_lag(loads: DataFrame, promotions: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep how long loads waited for promotion; read it with :func:`read_promotion_lag`."""
    return _start(promotion_lag(loads, promotions), output, checkpoint)


def read_promotion_lag(spark: SparkSession, output: str) -> DataFrame:
    """One row per load with its earliest promotion and the seconds up to it, null if there was none in time."""
    found = read_table(spark, output, struct_type(LAG_DDL), missing_ok=True).groupBy("id", PARTITION_COL, "loaded_at").agg(
        F.min("promoted_at").alias("promoted_at"))
    micros = F.unix_micros("promoted_at") - F.unix_micros("loaded_at")
    return found.withColumn("lag_seconds", F.floor(micros / 1_000_000).cast("long"))


def silent_playlists(rows: DataFrame, load_dates: Sequence[str], missing: int = 2) -> DataFrame:
    """An alarm for each playlist that is missing on ``missing`` load dates in a row.

    ``load_dates`` lists all load dates in order; the stream brings them in
    that order. Load dates serve as event time, one day each, however far
    apart they are. The load dates of a playlist form a session that ends
    when ``missing`` of them have passed without it; the state is one row per
    open session, and the alarm is raised when the session closes.
    """
    place = F.array_position(F.lit(list(load_dates)), F.col(PARTITION_COL)).cast("long")
    seen = rows.select("id_playlist", F.timestamp_millis(place * DAY_MS).alias("at")).withWatermark("at", "0 seconds")
    closed = seen.groupBy("id_playlist", F.session_window("at", f"{missing} days")).agg(F.count("*"))
    alarm = (F.unix_millis("session_window.end") / DAY_MS).cast("int")
    named = lambda place: F.get(F.lit(list(load_dates)), place - 1)
    return closed.select("id_playlist", named(alarm - missing).alias("last_partition"), named(alarm).alias("alarm_partition"))


def start_silent_playlists(rows: DataFrame, load_dates: Sequence[str], output: str, checkpoint: str) -> StreamingQuery:
    """Keep the alarms raised so far in a table at ``output``; read it with :func:`read_silent_playlists`."""
    return _start(silent_playlists(rows, load_dates), output, checkpoint)


def read_silent_playlists(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, output, struct_type(ALARM_DDL), missing_ok=True)
