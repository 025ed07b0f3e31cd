"""Storage jobs read back exactly what their SQL statements state."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tracklake.jobs import lake as jobs

CASES = [
    (jobs.table_scan_path_job, jobs.TABLE_SCAN_PATH_SQL),
    (jobs.table_scan_named_job, jobs.TABLE_SCAN_NAMED_SQL),
    (jobs.append_table_job, jobs.APPEND_TABLE_SQL),
    (jobs.append_partitioned_job, jobs.APPEND_PARTITIONED_SQL),
    (jobs.overwrite_with_schema_job, jobs.OVERWRITE_WITH_SCHEMA_SQL),
    (jobs.register_external_table_job, jobs.REGISTER_EXTERNAL_TABLE_SQL),
    (jobs.delete_all_job, jobs.DELETE_ALL_SQL),
    (jobs.delete_partitions_before_job, jobs.DELETE_PARTITIONS_BEFORE_SQL),
    (jobs.compact_partitions_job, jobs.COMPACT_PARTITIONS_SQL),
    (jobs.update_where_job, jobs.UPDATE_WHERE_SQL),
    (jobs.processed_at_job, jobs.PROCESSED_AT_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_storage_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


INGEST = [
    (jobs.ingest_bronze_job, jobs.INGEST_BRONZE_SQL),
    (jobs.ingest_changed_snapshots_job, jobs.INGEST_CHANGED_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", INGEST, ids=[c[0].__name__ for c in INGEST])
def test_ingest_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


FROM_LANDING = [
    (jobs.create_missing_tables_job, jobs.CREATE_MISSING_TABLES_SQL),
    (jobs.load_append_job, jobs.LOAD_APPEND_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", FROM_LANDING, ids=[c[0].__name__ for c in FROM_LANDING])
def test_landing_loads_match_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("job,sql", [
    (jobs.daily_refresh_job, jobs.DAILY_REFRESH_SQL),
    (jobs.backfill_daily_refresh_job, jobs.BACKFILL_DAILY_REFRESH_SQL),
], ids=["daily_refresh", "backfill_daily_refresh"])
def test_daily_runs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_schema_evolution_adds_album_popularity(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    out = jobs.ingest_schema_evolution_job(spark, tables_dir)
    cols = out.columns
    assert cols[cols.index("name_album") + 1] == "popularity_album"
    assert_same(out, duck(tables_dir), jobs.INGEST_SCHEMA_EVOLUTION_SQL)
