"""Landing reader and landing checks."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, normalize
from tracklake.functions.control import item_count
from tracklake.jobs import landing as jobs
from tracklake.sources.landing import list_landing, parse_documents, present_at, read_json_documents


def write_landing(tables_dir: str, root: str) -> str:
    """Lay out a landing listing as real files under ``root``, keeping relative paths."""
    table = pq.read_table(os.path.join(tables_dir, "landing_files.parquet")).to_pylist()
    for row in table:
        rel = row["file_path"].split("/landing/", 1)[1]
        path = os.path.join(root, "landing", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(row["body"])
    return os.path.join(root, "landing")


def relative(col):
    return F.regexp_extract(col, r"/landing/(.*)$", 1)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_parsed_bodies_equal_spark_multiline_reader(spark, request, scratch, tables):
    tables_dir = request.getfixturevalue(tables)
    landing_dir = write_landing(tables_dir, scratch)
    from_files = read_json_documents(spark, landing_dir)
    from_table = parse_documents(spark.read.parquet(os.path.join(tables_dir, "landing_files.parquet")))
    cols = lambda df: df.select(relative("file_path").alias("f"), "id", "snapshot_id", item_count().alias("n"),
                                F.to_json("owner").alias("o"), F.to_json("tracks").alias("t"))
    a = sorted((normalize(r) for r in cols(from_files).collect()), key=repr)
    b = sorted((normalize(r) for r in cols(from_table).collect()), key=repr)
    assert a == b


def test_binary_listing_matches_table(spark, sf001, scratch):
    landing_dir = write_landing(sf001, scratch)
    listed = list_landing(spark, landing_dir).select(relative("file_path").alias("f"), "size_bytes", "body")
    table = spark.read.parquet(os.path.join(sf001, "landing_files.parquet")).select(
        relative("file_path").alias("f"), "size_bytes", "body"
    )
    assert sorted(listed.collect()) == sorted(table.collect())


def test_declared_schema_reads_empty_directory_as_zero_rows(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert read_json_documents(spark, empty).count() == 0
    with pytest.raises(Exception):
        read_json_documents(spark, empty, declared=False).count()


# Made-up landing bodies for the test, one per rule.
BODIES = {
    "object": '{"id": "a", "snapshot_id": "s1", "tracks": {"items": [{"track": null}, {"track": {"id": "t"}}]}}',
    "array": '[{"id": "b"}, {"id": "c"}]',
    "jsonl": '{"id": "d"}\n{"id": "e"}\n',
    "empty": "",
    "blank": "  \n ",
    "broken": '{"id": "f", "tracks": {"items": [',
    "bom": '﻿{"id": "g"}',
    "no_id": '[{"id": "h"}, {"name": "x"}]',
    "empty_id": '{"id": ""}',
}


def bodies_frame(spark):
    rows = [(f"file:/lake/landing/{k}.json", datetime(2023, 5, 1, tzinfo=timezone.utc), len(v.encode()), v)
            for k, v in BODIES.items()]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes bigint, body string")


def test_document_rules(spark):
    docs = parse_documents(bodies_frame(spark))
    got = sorted(((r.file_path.rsplit("/", 1)[1], r.id, r.n) for r in
                  docs.select("file_path", "id", item_count().alias("n")).collect()), key=repr)
    assert got == sorted([
        ("object.json", "a", 2), ("array.json", "b", None), ("array.json", "c", None), ("jsonl.json", "d", None),
        ("broken.json", None, None), ("bom.json", "g", None), ("no_id.json", "h", None), ("no_id.json", None, None),
        ("empty_id.json", "", None),
    ], key=repr)


def test_present_at_keeps_files_written_by_run_time(spark):
    files = bodies_frame(spark)
    assert present_at(files, datetime(2023, 4, 30, tzinfo=timezone.utc)).count() == 0
    assert present_at(files, datetime(2023, 5, 1, tzinfo=timezone.utc)).count() == len(BODIES)


def test_stamp_values_do_not_depend_on_session_zone(spark, sf001):
    before = sorted(jobs.stamp_partition_job(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = sorted(jobs.stamp_partition_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert {(r.partition_early, r.partition_late) for r in before} == {("20230507", "20230508")}


def test_duplicate_exports_equal_brute_force(spark, sf001):
    docs = jobs.documents_at(spark, sf001).select("id", "file_path", "snapshot_id").collect()
    by_id: dict = {}
    for d in docs:
        if d.id is not None:
            by_id.setdefault(d.id, []).append(d)
    want = sorted((
        (i, len(v), tuple(sorted({d.file_path for d in v})),
         len({d.snapshot_id for d in v}) == 1 and all(d.snapshot_id is not None for d in v))
        for i, v in by_id.items() if len(v) >= 2
    ), key=repr)
    got = sorted((normalize(r) for r in jobs.duplicate_playlist_exports_job(spark, sf001).collect()), key=repr)
    assert got == want
    assert want, "the tables hold playlists exported twice"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["json_multiline_scan", "source_file", "duplicate_playlist_exports"])
def test_landing_documents_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, tables_dir), duck(tables_dir), getattr(jobs, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quarantine_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(jobs.quarantine_malformed_files_job(spark, tables_dir), duck(tables_dir),
                jobs.QUARANTINE_MALFORMED_FILES_SQL)


def test_blank_files_hold_no_documents_to_infer_a_schema_from(spark):
    from tracklake.sources.schema_evolution import document_texts, inferred_schema

    bodies = ["", " \n", '{"id": "a", "new": 1}', '[{"id": "b"}, {"id": "c"}]', '{"id": ']
    files = spark.createDataFrame([(body,) for body in bodies], "body string")
    assert sorted(r.doc for r in document_texts(files).collect()) == ['{"id":"a","new":1}', '{"id":"b"}', '{"id":"c"}']
    assert inferred_schema(files).fieldNames() == ["id", "new"]
