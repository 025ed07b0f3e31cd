"""Merges against DuckDB's MERGE INTO on random keys with nulls and repeats, and plan shape."""

from __future__ import annotations

import contextlib
import io
import os

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracklake.operators.merge import AmbiguousMergeError, dedupe_source, mark_rows, merge_insert_only, upsert, upsert_partitions

KEY = st.one_of(st.none(), st.integers(0, 3))
ROW = st.tuples(KEY, KEY, st.integers(0, 99))
ROWS = st.lists(ROW, max_size=12)
SCHEMA = "k1 int, k2 int, v int"
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def duck_merge(target, source, null_safe, insert_only=False):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t ({SCHEMA})")
    con.execute(f"CREATE TABLE s ({SCHEMA})")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?, ?)", source)
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    matched = "" if insert_only else "WHEN MATCHED THEN UPDATE SET v = s.v "
    con.execute(
        f"MERGE INTO t USING s ON t.k1 {eq} s.k1 AND t.k2 {eq} s.k2 "
        f"{matched}WHEN NOT MATCHED THEN INSERT VALUES (s.k1, s.k2, s.v)"
    )
    return sorted(con.execute("SELECT * FROM t").fetchall(), key=repr)


def spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("null_safe", [False, True])
@SETTINGS
@given(target=ROWS, source=ROWS)
def test_upsert_equals_merge_into(spark, null_safe, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    try:
        want = duck_merge(target, source, null_safe)
    except duckdb.Error:
        with pytest.raises(AmbiguousMergeError):
            spark_rows(upsert(t, s, ["k1", "k2"], null_safe=null_safe))
        return
    assert spark_rows(upsert(t, s, ["k1", "k2"], null_safe=null_safe)) == want


@pytest.mark.parametrize("null_safe", [False, True])
@SETTINGS
@given(target=ROWS, source=ROWS)
def test_insert_only_equals_merge_into(spark, null_safe, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    want = duck_merge(target, source, null_safe, insert_only=True)
    assert spark_rows(merge_insert_only(t, s, ["k1", "k2"], null_safe=null_safe)) == want


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flatten_has_no_exchange_and_no_python(spark, sf001):
    from tracklake.jobs.reports import flatten_tracks_job

    plan = plan_of(flatten_tracks_job(spark, sf001))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "Generate" in plan


def test_pending_filter_reaches_the_scan(spark, sf001):
    from tracklake.jobs.reports import filter_pending_job

    plan = plan_of(filter_pending_job(spark, sf001))
    assert "PushedFilters: [IsNull(datesilver)]" in plan


def test_merge_target_reads_only_touched_partitions(spark, sf001, scratch):
    from tracklake.schemas import silver_schema
    from tracklake.sources.tables import only_partitions, overwrite, read_table

    path = os.path.join(scratch, "silver")
    overwrite(spark.read.parquet(os.path.join(sf001, "track_silver.parquet")), path, ("partition",))
    target = only_partitions(read_table(spark, path, silver_schema()), ["20230518"])
    plan = plan_of(target)
    assert "PartitionFilters: [isnotnull(partition" in plan and "20230518" in plan
    keys = only_partitions(read_table(spark, path, silver_schema()), ["20230518"]).select("id_playlist", "id_track")
    assert "ReadSchema: struct<id_playlist:string,id_track:string>" in plan_of(keys)


def test_marking_shuffles_no_documents(spark):
    schema = "id string, text string, datesilver int"
    # Made-up rows: "b" was read once and is there twice, "c" arrived late, "d" was marked before.
    table = spark.createDataFrame([("a", "x", None), ("b", "x", None), ("b", "x", None), ("c", "x", None), (None, "x", None), ("d", "x", 1)], schema)
    read = table.where("id = 'a' or id is null").unionByName(table.where("id = 'b'").limit(1))
    assert spark_rows(mark_rows(table, read, F.lit(2), "datesilver")) == sorted(
        [("a", "x", 2), ("b", "x", 2), ("b", "x", None), ("c", "x", None), (None, "x", 2), ("d", "x", 1)], key=repr)
    whole = mark_rows(table, table.where("datesilver is null"), F.lit(2), "datesilver")
    assert "hashpartitioning" not in plan_of(whole)


@pytest.mark.parametrize("null_safe", [False, True])
def test_first_rows_of_a_load_date_are_not_joined(spark, null_safe):
    keys, schema = ("k", "partition"), "k int, partition string, v int"
    target = spark.createDataFrame([(1, "1", 0), (1, "1", 0), (None, "1", 0), (2, "1", 0)], schema)
    source = spark.createDataFrame([(1, "1", 5), (None, "1", 5), (1, "2", 5), (1, "2", 6), (None, "2", 5), (3, None, 5)], schema)
    merged = upsert_partitions(target, source, keys, null_safe)
    assert spark_rows(merged) == spark_rows(upsert(target, source, keys, null_safe))
    assert "Join" not in plan_of(upsert_partitions(target.where("k = 7"), source, keys, null_safe))


@pytest.mark.parametrize("null_safe", [False, True])
def test_upsert_shuffles_no_rows(spark, null_safe):
    target = [(1, 1, 0), (1, 1, 0), (2, None, 0), (3, 1, 0), (4, 1, 0)]
    source = [(1, 1, 5), (2, None, 5), (3, 1, 5), (9, 1, 5)]
    # Most keys of the target are replaced, then few.
    for rows in (target, target + [(k, 2, 0) for k in range(9)]):
        merged = upsert(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(source, SCHEMA), ["k1", "k2"], null_safe)
        assert spark_rows(merged) == duck_merge(rows, source, null_safe)
        assert "hashpartitioning" not in plan_of(merged)


def test_deduping_groups_only_repeated_keys(spark):
    rows = spark.createDataFrame([(1, 1, 0), (1, 1, 7), (2, None, 3), (2, None, 2), (3, 1, 0)], SCHEMA)
    chosen = dedupe_source(rows, ["k1", "k2"], ["v"])
    assert spark_rows(chosen) == sorted([(1, 1, 7), (2, None, 3), (3, 1, 0)], key=repr)
    assert "LeftSemi" in plan_of(chosen)
