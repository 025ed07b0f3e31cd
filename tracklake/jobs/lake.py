"""Jobs that write lake tables: storage operations and the daily pipelines.

Each job lays the given tables out as a lake of partitioned Parquet
datasets in a fresh folder under the session's checkpoint folder (shared
storage every executor can reach), runs the operation there, and returns
the resulting table read back by path.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.control import is_pending
from tracklake.jobs.landing import LANDING_RUN_AT, landing_files
from tracklake.jobs.reports import bronze, silver
from tracklake.operators.reports import bronze_scalars
from tracklake.plans.daily import PROMOTION_DELAY, backfill, daily_refresh, load_append
from tracklake.plans.ingest import changed_documents, ingest_bronze, landing_batch
from tracklake.plans.lake import Lake, stored_bronze_schema, stored_silver_schema
from tracklake.plans.merges import mark_all_pending
from tracklake.plans.promote import promote_silver
from tracklake.schemas import DEFAULT_TIME_ZONE, PARTITION_COL, bronze_schema, silver_schema
from tracklake.session import scratch_path
from tracklake.sources import tables
from tracklake.sources.schema_evolution import widened_document_schema

# Load dates the storage scenarios write and read.
FIRST_DAY, SECOND_DAY, THIRD_DAY = "20230507", "20230508", "20230509"
RETENTION_CUTOFF = "20230511"
MARKER_AT = LANDING_RUN_AT + PROMOTION_DELAY


def stage_lake(spark: SparkSession, tables_dir: str, name: str, with_tables: bool = True) -> Lake:
    """A fresh lake folder; with ``with_tables`` it holds the given bronze and silver."""
    lake = Lake.at(scratch_path(spark, name))
    if with_tables:
        tables.overwrite(bronze(spark, tables_dir), lake.bronze, (PARTITION_COL,))
        tables.overwrite(silver(spark, tables_dir), lake.silver, (PARTITION_COL,))
    return lake


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.bronze, bronze_schema())


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return tables.read_table(spark, lake.silver, silver_schema())


def days(df: DataFrame, *values: str) -> DataFrame:
    return tables.only_partitions(df, values)


def table_scan_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written by path, read back through the DataFrame reader and through SQL."""
    path = scratch_path(spark, "scan-path")
    tables.overwrite(silver(spark, tables_dir), path, (PARTITION_COL,))
    api = tables.read_table(spark, path, silver_schema())
    view = f"silver_{path.rsplit('-', 1)[1]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in silver_schema().fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} ({cols}) USING parquet OPTIONS (path '{path}')")
    sql = spark.sql(f"SELECT * FROM {view}")
    if tables.checksum(api) != tables.checksum(sql):
        raise AssertionError("path reads through the DataFrame API and SQL disagree")
    return api


def table_scan_named_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze registered under a catalog name and read through it."""
    root = scratch_path(spark, "scan-named")
    path = f"{root}/bronze"
    tables.overwrite(bronze(spark, tables_dir), path, (PARTITION_COL,))
    db = f"lake_{root.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
    tables.register_table(spark, f"{db}.playlists", path, bronze_schema())
    return bronze_scalars(spark.table(f"{db}.playlists"))


def append_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day's silver rows appended twice to an unpartitioned table."""
    path = scratch_path(spark, "append")
    batch = days(silver(spark, tables_dir), FIRST_DAY)
    tables.append(batch, path)
    tables.append(batch, path)
    return tables.read_table(spark, path, silver_schema(), partition_by=())


def append_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily batches appended into one directory per load date, the second day twice."""
    path = scratch_path(spark, "append-partitioned")
    s = silver(spark, tables_dir)
    for day in (FIRST_DAY, SECOND_DAY, SECOND_DAY):
        tables.append(days(s, day), path, (PARTITION_COL,))
    return tables.read_table(spark, path, silver_schema())


def overwrite_with_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table replaced, data and schema, by a narrower batch of other dates."""
    path = scratch_path(spark, "overwrite")
    s = silver(spark, tables_dir)
    tables.overwrite(days(s, "20230507", "20230508", "20230509", "20230510"), path, (PARTITION_COL,))
    narrow = days(s, "20230511", "20230512").select("id_playlist", "id_track", "name_track", "popularity_track", PARTITION_COL)
    tables.overwrite(narrow, path, (PARTITION_COL,))
    return tables.read_table(spark, path)


def register_external_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver named in databases over their paths, twice; counts through the names."""
    lake = stage_lake(spark, tables_dir, "register")
    suffix = lake.bronze.rsplit("-", 1)[1].split("/")[0]
    names = {f"bronze_{suffix}.playlists": (lake.bronze, bronze_schema()),
             f"silver_{suffix}.tracks": (lake.silver, silver_schema())}
    root = lake.bronze.rsplit("/", 1)[0]
    for _ in range(2):
        for name, (path, schema) in names.items():
            db = name.split(".")[0]
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
            tables.register_table(spark, name, path, schema)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(PARTITION_COL).alias("partitions"))
        .select(F.lit(name.split(".")[0].rsplit("_", 1)[0] + "." + name.split(".")[1]).alias("table_name"),
                "row_count", "partitions")
        for name in names
    ]
    return parts[0].unionByName(parts[1])


def delete_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A table emptied with its schema kept, then appended to."""
    path = scratch_path(spark, "delete-all")
    s = silver(spark, tables_dir)
    tables.overwrite(days(s, FIRST_DAY, SECOND_DAY), path, (PARTITION_COL,))
    tables.delete_all(spark, path, silver_schema(), (PARTITION_COL,))
    if not tables.read_table(spark, path, silver_schema()).isEmpty():
        raise AssertionError("table not empty after delete")
    tables.append(days(s, THIRD_DAY), path, (PARTITION_COL,))
    return tables.read_table(spark, path, silver_schema())


def delete_partitions_before_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention: silver partitions before the cut-off dropped, the rest untouched."""
    lake = stage_lake(spark, tables_dir, "retention", with_tables=False)
    tables.overwrite(silver(spark, tables_dir), lake.silver, (PARTITION_COL,))
    suffix = lake.silver.rsplit("-", 1)[1].split("/")[0]
    db = f"retention_{suffix}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.silver.rsplit('/', 1)[0]}/{db}.db'")
    tables.register_table(spark, f"{db}.tracks", lake.silver, silver_schema())
    tables.delete_partitions_before(spark, f"{db}.tracks", RETENTION_CUTOFF)
    return read_silver(spark, lake)


# Small files per load date when the compaction scenario lays silver out.
SMALL_FILES_PER_DAY = 8


def compact_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver appended day by day in many small files, then compacted."""
    lake = stage_lake(spark, tables_dir, "compact", with_tables=False)
    s = silver(spark, tables_dir)
    for day in tables.partitions_of(s):
        tables.write_partitions(days(s, day).repartition(SMALL_FILES_PER_DAY), lake.silver, (PARTITION_COL,), "append")
    name = "compacted_" + lake.silver.split("/")[-2].replace("-", "_")
    tables.register_table(spark, name, lake.silver, silver_schema())
    tables.compact_table(spark, name, f"{lake.silver}-files")
    return spark.table(name).select(*silver_schema().fieldNames())


def update_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending bronze row marked in one statement; only partitions with pending rows rewritten."""
    lake = stage_lake(spark, tables_dir, "update", with_tables=False)
    tables.overwrite(bronze(spark, tables_dir), lake.bronze, (PARTITION_COL,))
    mark_all_pending(spark, lake.bronze, bronze_schema(), MARKER_AT)
    return bronze_scalars(read_bronze(spark, lake))


def processed_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pending rows marked with the clock in one statement: one distinct mark, none left."""
    lake = stage_lake(spark, tables_dir, "processed-at", with_tables=False)
    tables.overwrite(bronze(spark, tables_dir), lake.bronze, (PARTITION_COL,))
    before = read_bronze(spark, lake).agg(
        F.count(F.when(is_pending(), 1)).alias("n_marked"), F.max("datesilver").alias("last_mark")
    ).first()
    mark_all_pending(spark, lake.bronze, bronze_schema(), None)
    new_mark = F.col("datesilver") > F.lit(before.last_mark) if before.last_mark else F.col("datesilver").isNotNull()
    return read_bronze(spark, lake).agg(
        F.lit(before.n_marked).cast("bigint").alias("n_marked"),
        F.countDistinct(F.when(new_mark, F.col("datesilver"))).alias("n_marks"),
        F.count(F.when(is_pending(), 1)).alias("n_null"),
    )


def ingest_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2023-05-20 03:00 UTC snapshot of landing ingested into bronze."""
    lake = stage_lake(spark, tables_dir, "ingest", with_tables=False)
    tables.overwrite(bronze(spark, tables_dir), lake.bronze, (PARTITION_COL,))
    ingest_bronze(spark, lake, landing_files(spark, tables_dir), LANDING_RUN_AT)
    return bronze_scalars(read_bronze(spark, lake))


def ingest_changed_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's documents whose snapshot differs from the playlist's newest bronze snapshot."""
    batch = landing_batch(landing_files(spark, tables_dir), LANDING_RUN_AT, DEFAULT_TIME_ZONE)
    return bronze_scalars(changed_documents(bronze(spark, tables_dir), batch))


def ingest_schema_evolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing read with the document schema widened by the fields it carries, then flattened."""
    from tracklake.operators.nested import flatten_tracks

    lake = stage_lake(spark, tables_dir, "evolution", with_tables=False)
    tables.overwrite(bronze(spark, tables_dir), lake.bronze, (PARTITION_COL,))
    files = landing_files(spark, tables_dir)
    partition = ingest_bronze(spark, lake, files, LANDING_RUN_AT, doc_schema=widened_document_schema(files))
    widened = tables.read_table(spark, lake.bronze, stored_bronze_schema(spark, lake))
    return flatten_tracks(days(widened, partition))


def daily_refresh_new_album_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after a daily run whose landing albums carry a field that no table had."""
    lake = stage_lake(spark, tables_dir, "daily-new-fields")
    files = landing_files(spark, tables_dir)
    daily_refresh(spark, lake, files, LANDING_RUN_AT, doc_schema=widened_document_schema(files))
    return tables.read_table(spark, lake.silver, stored_silver_schema(spark, lake))


def promote_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending bronze rows promoted into silver with the 03:10 marker."""
    lake = stage_lake(spark, tables_dir, "promote")
    promote_silver(spark, lake, MARKER_AT)
    return read_silver(spark, lake)


def load_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One append-only load of the landing snapshot; returns that run's silver rows."""
    root = scratch_path(spark, "load-append")
    partition = load_append(spark, f"{root}/bronze", f"{root}/silver", landing_files(spark, tables_dir),
                            LANDING_RUN_AT, DEFAULT_TIME_ZONE)
    return days(tables.read_table(spark, f"{root}/silver", silver_schema()), partition)


def daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day's ingest and promotion over the given lake."""
    lake = stage_lake(spark, tables_dir, "daily")
    daily_refresh(spark, lake, landing_files(spark, tables_dir), LANDING_RUN_AT)
    return read_silver(spark, lake)


def backfill_daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two daily runs replayed in order; late files enter on the second."""
    lake = stage_lake(spark, tables_dir, "backfill")
    backfill(spark, lake, landing_files(spark, tables_dir), [LANDING_RUN_AT, LANDING_RUN_AT + timedelta(days=1)])
    return read_silver(spark, lake)


def create_missing_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first daily run on a lake with neither bronze nor silver."""
    lake = stage_lake(spark, tables_dir, "fresh", with_tables=False)
    daily_refresh(spark, lake, landing_files(spark, tables_dir), LANDING_RUN_AT)
    return read_silver(spark, lake)


def duplicate_source_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that would make the next promotion's upsert fail."""
    from tracklake.functions.control import pending
    from tracklake.operators.merge import ambiguous_keys
    from tracklake.operators.nested import flatten_tracks
    from tracklake.schemas import SILVER_KEY

    source = flatten_tracks(pending(bronze(spark, tables_dir)))
    return ambiguous_keys(silver(spark, tables_dir), source, SILVER_KEY)


# What the storage jobs above must read back, stated over the given tables.
TABLE_SCAN_PATH_SQL = "SELECT * FROM track_silver"
COMPACT_PARTITIONS_SQL = "SELECT * FROM track_silver"
TABLE_SCAN_NAMED_SQL = """
SELECT id, snapshot_id, "partition", datesilver, file_name, CAST(len(tracks.items) AS INTEGER) AS n_items
FROM playlist_bronze
"""
APPEND_TABLE_SQL = """
SELECT * FROM track_silver WHERE "partition" = '20230507'
UNION ALL SELECT * FROM track_silver WHERE "partition" = '20230507'
"""
APPEND_PARTITIONED_SQL = """
SELECT * FROM track_silver WHERE "partition" = '20230507'
UNION ALL SELECT * FROM track_silver WHERE "partition" = '20230508'
UNION ALL SELECT * FROM track_silver WHERE "partition" = '20230508'
"""
OVERWRITE_WITH_SCHEMA_SQL = """
SELECT id_playlist, id_track, name_track, popularity_track, "partition" FROM track_silver
WHERE "partition" IN ('20230511', '20230512')
"""
REGISTER_EXTERNAL_TABLE_SQL = """
SELECT 'bronze.playlists' AS table_name, count(*) AS row_count, count(DISTINCT "partition") AS partitions
FROM playlist_bronze
UNION ALL
SELECT 'silver.tracks', count(*), count(DISTINCT "partition") FROM track_silver
"""
DELETE_ALL_SQL = """SELECT * FROM track_silver WHERE "partition" = '20230509'"""
DELETE_PARTITIONS_BEFORE_SQL = """SELECT * FROM track_silver WHERE "partition" >= '20230511'"""
UPDATE_WHERE_SQL = """
SELECT id, snapshot_id, "partition", coalesce(datesilver, TIMESTAMPTZ '2023-05-20 03:10:00+00') AS datesilver,
       file_name, CAST(len(tracks.items) AS INTEGER) AS n_items
FROM playlist_bronze
"""
PROCESSED_AT_SQL = """
SELECT count(*) FILTER (WHERE datesilver IS NULL) AS n_marked,
       CAST(CASE WHEN count(*) FILTER (WHERE datesilver IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT) AS n_marks,
       CAST(0 AS BIGINT) AS n_null
FROM playlist_bronze
"""


def _landing_documents_sql(run_at: str = "2023-05-20 03:00:00+00") -> str:
    from tracklake.jobs.landing import landing_documents_sql

    return landing_documents_sql(run_at)


# Bronze after the 2023-05-20 03:00 UTC ingest: the old rows, then each
# document whose (id, 20230520) bronze lacks.
INGEST_BRONZE_SQL = f"""
WITH {_landing_documents_sql()}
SELECT id, snapshot_id, "partition", datesilver, file_name, CAST(len(tracks.items) AS INTEGER) AS n_items
FROM playlist_bronze
UNION ALL
SELECT s.id, s.snapshot_id, '20230520', CAST(NULL AS TIMESTAMPTZ), s.file_path, s.n_items
FROM scanned s
WHERE NOT EXISTS (SELECT 1 FROM playlist_bronze b WHERE b.id = s.id AND b."partition" = '20230520')
"""

# Documents of that run whose snapshot differs from every snapshot of the
# playlist's newest bronze date (or whose id is null or new).
INGEST_CHANGED_SNAPSHOTS_SQL = f"""
WITH {_landing_documents_sql()},
newest AS (SELECT id, max("partition") AS p FROM playlist_bronze WHERE id IS NOT NULL GROUP BY id),
latest AS (SELECT DISTINCT b.id, b.snapshot_id FROM playlist_bronze b JOIN newest n ON b.id = n.id AND b."partition" = n.p)
SELECT s.id, s.snapshot_id, '20230520' AS "partition", CAST(NULL AS TIMESTAMPTZ) AS datesilver,
       s.file_path AS file_name, s.n_items
FROM scanned s
WHERE s.id IS NULL
   OR NOT EXISTS (SELECT 1 FROM newest n WHERE n.id = s.id)
   OR (EXISTS (SELECT 1 FROM newest n WHERE n.id = s.id)
       AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id AND l.snapshot_id = s.snapshot_id))
"""


_ARTISTS_JSON = '[{"href":"VARCHAR","id":"VARCHAR","name":"VARCHAR","type":"VARCHAR","uri":"VARCHAR"}]'


def landing_silver_sql(run_at: str, partition: str, album_popularity: bool = False) -> str:
    """Silver rows of the documents a run at ``run_at`` reads, stamped ``partition``.

    With ``album_popularity`` the album's popularity, which some documents
    carry, follows ``name_album`` as ``popularity_album``.
    """
    popularity = (
        "CAST(json_extract(tr, '$.album.popularity') AS BIGINT) AS popularity_album," if album_popularity else ""
    )
    docs = _landing_documents_sql(run_at)
    return f"""
WITH {docs},
items AS (SELECT json_extract(d, '$.id') AS pid, unnest(json_extract(d, '$.tracks.items[*]')) AS item FROM docs),
t AS (SELECT json_extract_string(pid, '$') AS id_playlist, json_extract(item, '$.track') AS tr FROM items)
SELECT id_playlist,
       json_extract_string(tr, '$.album.album_type') AS album_type,
       json_transform(json_extract(tr, '$.album.artists'), '{_ARTISTS_JSON}') AS artistas_album,
       json_transform(json_extract(tr, '$.album.external_urls'), '{{"spotify":"VARCHAR"}}') AS external_urls,
       json_extract_string(tr, '$.album.href') AS href_album,
       json_extract_string(tr, '$.album.id') AS id_album,
       json_extract_string(tr, '$.album.name') AS name_album,
       {popularity}
       json_extract_string(tr, '$.album.release_date') AS release_date,
       json_extract_string(tr, '$.album.release_date_precision') AS release_date_precision,
       CAST(json_extract(tr, '$.album.total_tracks') AS BIGINT) AS total_tracks,
       json_extract_string(tr, '$.album.type') AS type_album,
       json_extract_string(tr, '$.album.uri') AS uri_album,
       json_transform(json_extract(tr, '$.artists'), '{_ARTISTS_JSON}') AS artista_Track,
       CAST(json_extract(tr, '$.duration_ms') AS BIGINT) AS duration_ms,
       json_extract_string(tr, '$.external_ids.isrc') AS isrc,
       json_extract_string(tr, '$.external_urls.spotify') AS spotify,
       json_extract_string(tr, '$.href') AS href_track,
       json_extract_string(tr, '$.id') AS id_track,
       json_extract_string(tr, '$.name') AS name_track,
       CAST(json_extract(tr, '$.popularity') AS BIGINT) AS popularity_track,
       CAST(json_extract(tr, '$.track_number') AS BIGINT) AS track_number,
       json_extract_string(tr, '$.type') AS type_track,
       json_extract_string(tr, '$.uri') AS uri_track,
       '{partition}' AS "partition"
FROM t
"""


# Silver of a fresh lake after one daily run, and the rows of one append-only load.
CREATE_MISSING_TABLES_SQL = landing_silver_sql("2023-05-20 03:00:00+00", "20230520")
LOAD_APPEND_SQL = CREATE_MISSING_TABLES_SQL


def _daily_refresh_sql() -> str:
    from tracklake.plans.promote import _merge_definition, _pending_flattened_sql

    source = f"SELECT * FROM ({_pending_flattened_sql()}) UNION ALL SELECT * FROM ({CREATE_MISSING_TABLES_SQL})"
    return _merge_definition(source, "SELECT * FROM track_silver")


# Silver after the 2023-05-20 run: the pending bronze rows and the day's
# documents upserted into silver.
DAILY_REFRESH_SQL = _daily_refresh_sql()

# After the 2023-05-21 run as well: every landing file again, under 20230521,
# whose keys no earlier silver row holds.
BACKFILL_DAILY_REFRESH_SQL = (
    f"SELECT * FROM ({DAILY_REFRESH_SQL}) UNION ALL "
    f"SELECT * FROM ({landing_silver_sql('2023-05-21 03:00:00+00', '20230521')})"
)


# The run's flattened rows once the document schema gains the album popularity.
INGEST_SCHEMA_EVOLUTION_SQL = landing_silver_sql("2023-05-20 03:00:00+00", "20230520", album_popularity=True)
