"""Landing-zone jobs over a landing listing table (file_path, modified_at, size_bytes, body).

The listing is what ``list_landing`` returns for a real landing directory;
the jobs here take it from the ``landing_files`` dataset of a tables folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.control import null_marker, stamp_partition
from tracklake.operators import landing_checks
from tracklake.schemas import DEFAULT_TIME_ZONE
from tracklake.sources.landing import parse_documents, present_at, spread
from tracklake.sources.tables import load_table

# The daily run the landing reports describe: 2023-05-20 at 03:00 UTC.
LANDING_RUN_AT = datetime(2023, 5, 20, 3, 0, 0, tzinfo=timezone.utc)

# The two run times either side of a São Paulo midnight used to show stamping.
STAMP_EARLY = datetime(2023, 5, 8, 2, 59, 59, tzinfo=timezone.utc)
STAMP_LATE = datetime(2023, 5, 8, 3, 0, 0, tzinfo=timezone.utc)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(load_table(spark, tables_dir, "landing_files"), "file_path")


def documents_at(spark: SparkSession, tables_dir: str, run_at: datetime = LANDING_RUN_AT) -> DataFrame:
    """The documents a run at ``run_at`` reads, with their file paths."""
    return parse_documents(present_at(landing_files(spark, tables_dir), run_at))


def json_multiline_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.document_summary(documents_at(spark, tables_dir))


def source_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents_at(spark, tables_dir).select("id", F.col("file_path").alias("file_name"))


def stamp_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = landing_files(spark, tables_dir)
    early = F.lit(STAMP_EARLY).cast("timestamp")
    late = F.lit(STAMP_LATE).cast("timestamp")
    return files.select(
        "file_path",
        stamp_partition(early, DEFAULT_TIME_ZONE).alias("partition_early"),
        stamp_partition(late, DEFAULT_TIME_ZONE).alias("partition_late"),
    )


def null_marker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_files(spark, tables_dir).select("file_path", null_marker().alias("datesilver"))


def quarantine_malformed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty landing files set aside in a quarantine table while the rest are ingested."""
    from tracklake.jobs.lake import stage_lake
    from tracklake.plans.ingest import ingest_with_quarantine
    from tracklake.sources.tables import read_table, table_exists

    lake = stage_lake(spark, tables_dir, "quarantine", with_tables=False)
    quarantine_path = lake.bronze.rsplit("/", 1)[0] + "/quarantine"
    files = landing_files(spark, tables_dir)
    # Every file, whatever its time: the run is placed after the newest one.
    newest = files.agg(F.max("modified_at")).first()[0]
    ingest_with_quarantine(spark, lake, files, newest or LANDING_RUN_AT, quarantine_path)
    if not table_exists(spark, quarantine_path + "/files"):
        return landing_checks.quarantine(files.limit(0))
    return read_table(spark, quarantine_path + "/files").select("file_path", "reason", "modified_at", "size_bytes")


def landing_schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.schema_drift(landing_files(spark, tables_dir))


def duplicate_playlist_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.duplicate_exports(documents_at(spark, tables_dir))


def landing_arrival_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.arrival_partition(landing_files(spark, tables_dir), LANDING_RUN_AT)


def landing_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.landing_latency(landing_files(spark, tables_dir))


def landing_documents_sql(run_at: str | None = "2023-05-20 03:00:00+00") -> str:
    """CTEs ending in ``scanned``: the documents a run at ``run_at`` reads (all files when None).

    Stated in DuckDB's JSON functions: blank files give none, a file that
    is one JSON value gives the object or each array element, a JSON Lines
    file its first line, and any other text one all-null document.
    """
    present = f"WHERE modified_at <= TIMESTAMPTZ '{run_at}'" if run_at else ""
    return rf"""
f AS (SELECT file_path, modified_at, ltrim(body, chr(65279)) AS b FROM landing_files {present}),
v AS (SELECT file_path, modified_at,
             CASE WHEN trim(b, chr(32) || chr(9) || chr(10) || chr(13)) = '' THEN NULL
                  WHEN json_valid(b) THEN b
                  WHEN json_valid(split_part(b, chr(10), 1)) THEN split_part(b, chr(10), 1)
                  ELSE NULL END AS j,
             trim(b, chr(32) || chr(9) || chr(10) || chr(13)) = '' AS blank
      FROM f),
docs AS (
  SELECT file_path, modified_at, CAST(NULL AS JSON) AS d FROM v WHERE j IS NULL AND NOT blank
  UNION ALL SELECT file_path, modified_at, CAST(j AS JSON) FROM v WHERE json_type(j) = 'OBJECT'
  UNION ALL SELECT file_path, modified_at, unnest(json_extract(j, '$[*]')) FROM v WHERE json_type(j) = 'ARRAY'),
scanned AS (
  SELECT file_path, modified_at, json_extract_string(d, '$.id') AS id,
         json_extract_string(d, '$.snapshot_id') AS snapshot_id,
         CAST(json_array_length(d, '$.tracks.items') AS INTEGER) AS n_items
  FROM docs)
"""


LANDING_DOCUMENTS_SQL = landing_documents_sql()

JSON_MULTILINE_SCAN_SQL = f"WITH {LANDING_DOCUMENTS_SQL} SELECT file_path, id, snapshot_id, n_items FROM scanned"

SOURCE_FILE_SQL = f"WITH {LANDING_DOCUMENTS_SQL} SELECT id, file_path AS file_name FROM scanned"

DUPLICATE_PLAYLIST_EXPORTS_SQL = f"""
WITH {LANDING_DOCUMENTS_SQL}
SELECT id, count(*) AS n_documents, list_sort(list(DISTINCT file_path)) AS files,
       count(DISTINCT snapshot_id) = 1 AND count(snapshot_id) = count(*) AS same_snapshot
FROM scanned WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

# Quarantine reasons in DuckDB's JSON functions: blank, one complete value
# (then a document without an id), a JSON Lines file (a complete first line
# with more after it), or unparsable.
QUARANTINE_MALFORMED_FILES_SQL = r"""
WITH f AS (SELECT file_path, modified_at, size_bytes, ltrim(body, chr(65279)) AS b FROM landing_files),
c AS (SELECT *,
        CASE WHEN trim(b, chr(32) || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
             WHEN json_valid(b) THEN
               CASE WHEN json_type(b) = 'OBJECT' THEN
                      CASE WHEN coalesce(json_extract_string(b, '$.id'), '') = '' THEN 'missing_id' END
                    WHEN json_type(b) = 'ARRAY' THEN
                      CASE WHEN coalesce(list_bool_or([coalesce(json_extract_string(x, '$.id'), '') = ''
                                                       OR json_type(x) <> 'OBJECT'
                                                       for x in json_extract(b, '$[*]')]), false)
                           THEN 'missing_id' END
                    ELSE 'missing_id' END
             WHEN json_valid(split_part(b, chr(10), 1)) THEN 'trailing_data'
             ELSE 'unparsable' END AS reason
      FROM f)
SELECT file_path, reason, modified_at, size_bytes FROM c WHERE reason IS NOT NULL
"""
