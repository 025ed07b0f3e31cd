"""Reports over the scheduler's run log of the daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.control import load_date_col, utc_date
from tracklake.schemas import DEFAULT_TIME_ZONE, PARTITION_COL

MANUAL_PREFIX = "manual__"


def is_manual() -> F.Column:
    return F.col("run_key").startswith(MANUAL_PREFIX)


def slot_date(logical_date: F.Column) -> F.Column:
    """The day a scheduled slot loads: its logical date plus one day."""
    return logical_date + F.expr("INTERVAL 1 DAY")


def runs_to_replay(runs: DataFrame) -> DataFrame:
    """Scheduled task slots whose latest try did not succeed, queued ones included."""
    scheduled = runs.where(~is_manual())
    slots = scheduled.groupBy("task_id", "logical_date").agg(
        F.max(F.struct("try_number", "state")).alias("latest"),
        F.count(F.lit(1)).alias("tries"),
    )
    return slots.where(F.col("latest.state") != "success").select(
        "task_id",
        "logical_date",
        utc_date(slot_date(F.col("logical_date"))).cast("string").alias("run_date"),
        F.col("latest.state").alias("last_state"),
        "tries",
    )


RUNS_TO_REPLAY_SQL = """
SELECT task_id, logical_date,
       strftime((logical_date + INTERVAL 1 DAY) AT TIME ZONE 'UTC', '%Y-%m-%d') AS run_date,
       arg_max(state, try_number) AS last_state, count(*) AS tries
FROM load_runs WHERE NOT starts_with(run_key, 'manual__')
GROUP BY task_id, logical_date
HAVING arg_max(state, try_number) <> 'success'
"""


def run_partition_dates(runs: DataFrame, tz: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """The load date each started run stamps, against the date its slot means."""
    started = runs.where(F.col("started_at").isNotNull())
    scheduled = F.when(is_manual(), F.col("logical_date")).otherwise(slot_date(F.col("logical_date")))
    return started.select(
        "run_key",
        "task_id",
        "started_at",
        load_date_col(F.col("started_at"), tz).alias("partition"),
        load_date_col(scheduled, tz).alias("scheduled_partition"),
    ).withColumn("off_by_one", F.col("partition") != F.col("scheduled_partition"))


RUN_PARTITION_DATES_SQL = """
SELECT run_key, task_id, started_at,
       strftime(started_at AT TIME ZONE 'America/Sao_Paulo', '%Y%m%d') AS "partition",
       strftime(CASE WHEN starts_with(run_key, 'manual__') THEN logical_date
                     ELSE logical_date + INTERVAL 1 DAY END AT TIME ZONE 'America/Sao_Paulo', '%Y%m%d') AS scheduled_partition,
       strftime(started_at AT TIME ZONE 'America/Sao_Paulo', '%Y%m%d') <>
       strftime(CASE WHEN starts_with(run_key, 'manual__') THEN logical_date
                     ELSE logical_date + INTERVAL 1 DAY END AT TIME ZONE 'America/Sao_Paulo', '%Y%m%d') AS off_by_one
FROM load_runs WHERE started_at IS NOT NULL
"""


def run_of_each_row(bronze: DataFrame, runs: DataFrame, tz: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Every bronze row with the job run that loaded it, or null if none fits.

    That is the last successful load started on the row's load date in zone
    ``tz``, and for a promoted row not after its promotion. A load date has a
    few runs; they are gathered into one row, so the join adds no rows, and
    each bronze row picks its own among them.
    """
    loads = runs.where("task_id = 'bronze' and state = 'success' and started_at is not null")
    by_date = loads.groupBy(load_date_col(F.col("started_at"), tz).alias(PARTITION_COL)).agg(
        F.collect_list(F.struct("started_at", "run_key")).alias("loads"))
    fitting = F.filter("loads", lambda load: F.col("datesilver").isNull() | (load["started_at"] <= F.col("datesilver")))
    return bronze.select("file_name", "id", PARTITION_COL, "datesilver").join(by_date, PARTITION_COL, "left").select(
        "file_name", "id", PARTITION_COL, "datesilver", F.array_max(fitting)["run_key"].alias("run_key"))


RUN_OF_EACH_ROW_SQL = """
SELECT file_name, id, "partition", datesilver, (
  SELECT arg_max(run_key, (started_at, run_key)) FROM load_runs r
  WHERE task_id = 'bronze' AND state = 'success' AND strftime(started_at AT TIME ZONE 'America/Sao_Paulo', '%Y%m%d') = b."partition"
    AND (b.datesilver IS NULL OR started_at <= b.datesilver)) AS run_key
FROM playlist_bronze b
"""
