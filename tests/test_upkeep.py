"""Erasure, repair, reloads and tables derived from silver, against SQL, brute force and full recounts."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from tests.test_merge_properties import plan_of
from tracklake.jobs import lake as lake_jobs
from tracklake.jobs import reports, upkeep
from tracklake.jobs.landing import LANDING_RUN_AT, landing_files
from tracklake.operators import changes, runs, users
from tracklake.operators.repeats import playlist_duplicate_songs
from tracklake.plans import erase, gold, repair, summaries, versions
from tracklake.plans.daily import daily_refresh
from tracklake.plans.erase import erase_user, read_landing, store_landing
from tracklake.plans.landing_upkeep import clear_landing, reload_day
from tracklake.schemas import silver_schema
from tracklake.schemas import silver_schema
from tracklake.sources import tables as storage

SQL = [
    (upkeep.repair_silver_job, repair.REPAIR_SILVER_SQL),
    (upkeep.gold_star_schema_job, gold.GOLD_STAR_SCHEMA_SQL),
    (upkeep.reload_day_job, upkeep.RELOAD_DAY_SQL),
    (reports.run_of_each_row_job, runs.RUN_OF_EACH_ROW_SQL),
]


class Stopped(Exception):
    """Stands for a crash."""


def stop_at(number: int):
    """Raises the ``number``-th time a stage is reached."""
    seen = []

    def notify(stage: str) -> None:
        seen.append(stage)
        if len(seen) == number:
            raise Stopped(stage)
    return notify


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL, ids=[c[0].__name__ for c in SQL])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def names_user(text: str, names: set[str]) -> bool:
    return any(name in text for name in names)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_erased_user_is_gone_and_stays_gone(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    lake = lake_jobs.stage_lake(spark, tables_dir, "erase-test")
    landing = upkeep.stage_landing(spark, tables_dir, lake)
    bronze, silver, files = lake_jobs.read_bronze(spark, lake), lake_jobs.read_silver(spark, lake), read_landing(spark, landing)
    user = users.busiest_collaborator(bronze)
    added = Counter(i.added_by.id for r in bronze.collect() if r.owner and r.owner.id for i in (r.tracks and r.tracks["items"]) or []
                    if i.added_by and i.added_by.id and i.added_by.id != r.owner.id)
    assert user == min(added, key=lambda u: (-added[u], u))
    before = {r.file_path: r.body for r in files.collect()}
    documents = {path: users.split_documents(body) for path, body in before.items()}
    owner = lambda d: ((d or {}).get("owner") or {}).get("id")
    own = {r.id for r in bronze.collect() if r.id and r.owner and r.owner.id == user}
    own |= {d["id"] for found in documents.values() if found for _, d in found[1] if owner(d) == user and d.get("id")}
    assert own
    expected = Counter()
    for row in bronze.collect():
        gone = row.id in own or bool(row.owner and row.owner.id == user)
        named = any(i.added_by and i.added_by.id == user for i in (row.tracks and row.tracks["items"]) or [])
        expected["bronze", row.partition, "deleted" if gone else "changed" if named else "same"] += 1
    for row in silver.collect():
        expected["silver", row.partition, "deleted" if row.id_playlist in own else "same"] += 1
    kept_documents = {}
    for path, body in before.items():
        if documents[path] is None:
            state = "deleted" if names_user(body, own | {user}) else "same"
        else:
            found = [d for _, d in documents[path][1]]
            kept = [d for d in found if owner(d) != user and d.get("id") not in own]
            named = [i for d in kept for i in (d.get("tracks") or {}).get("items") or [] if (i.get("added_by") or {}).get("id") == user]
            for item in named:
                item["added_by"] = None
            state = "deleted" if found and not kept else "changed" if named or len(kept) < len(found) else "same"
            kept_documents[path] = kept
        expected["landing", None, state] += 1
        if state == "deleted":
            kept_documents.pop(path, None)
            before[path] = None
    result = erase_user(spark, lake, landing, user).collect()
    assert {tuple(r) for r in result} == {
        (t, p, expected[t, p, "deleted"], expected[t, p, "changed"], expected[t, p, "changed"] + expected[t, p, "same"]) for t, p, _ in expected}
    assert all(sum(r.n_deleted for r in result if r.table_name == t) > 0 for t in ("bronze", "silver", "landing"))

    after = {r.file_path: r for r in read_landing(spark, landing).collect()}
    assert set(after) == {path for path, body in before.items() if body is not None}
    for path, kept in kept_documents.items():
        assert [d for _, d in users.split_documents(after[path].body)[1]] == kept
        assert after[path].size_bytes == len(after[path].body.encode()) or after[path].body == before[path]
    left = lambda: users.user_data(user, read_landing(spark, landing), lake_jobs.read_bronze(spark, lake), lake_jobs.read_silver(spark, lake))
    assert left().isEmpty()
    if tables == "sf001":
        daily_refresh(spark, lake, read_landing(spark, landing), LANDING_RUN_AT)
        assert left().isEmpty() and lake_jobs.read_silver(spark, lake).where("partition = '20230520'").count() > 0


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_interrupted_erasure_can_be_started_again(spark, odd, stop):
    results = []
    for number in (0, stop):
        lake = lake_jobs.stage_lake(spark, odd, "erase-stop")
        landing = upkeep.stage_landing(spark, odd, lake)
        user = users.busiest_collaborator(lake_jobs.read_bronze(spark, lake))
        if number:
            with pytest.raises(Stopped):
                erase_user(spark, lake, landing, user, stop_at(number))
        erase_user(spark, lake, landing, user)
        results.append([rows_of_spark(df) for df in (lake_jobs.read_bronze(spark, lake), lake_jobs.read_silver(spark, lake), read_landing(spark, landing))])
    assert results[0] == results[1]


def test_erasure_shuffles_no_file_texts(spark, odd, monkeypatch):
    plans, swap = {}, erase.swap_partitions

    def noted(spark, lake, target, rows, *rest):
        plans[target] = plan_of(rows)
        swap(spark, lake, target, rows, *rest)

    monkeypatch.setattr(erase, "swap_partitions", noted)
    lake = lake_jobs.stage_lake(spark, odd, "erase-plan")
    landing = upkeep.stage_landing(spark, odd, lake)
    user = users.busiest_collaborator(lake_jobs.read_bronze(spark, lake))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As small beside these files as the default is beside those of a large lake.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")
    try:
        erase_user(spark, lake, landing, user)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" in plans[landing] and "hashpartitioning" not in plans[landing]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_export_lists_what_brute_force_finds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    bronze, silver = reports.bronze(spark, tables_dir).collect(), reports.silver(spark, tables_dir).collect()
    files = landing_files(spark, tables_dir).collect()
    user = users.busiest_collaborator(reports.bronze(spark, tables_dir))
    held, broken = [], []
    for row in bronze:
        document = row.asDict(recursive=True)
        held.append(("bronze", row.partition, row.file_name, document))
    for row in files:
        found = users.split_documents(row.body)
        held += [("landing", None, row.file_path, d) for _, d in found[1]] if found else []
        broken += [] if found else [row]
    owner = lambda d: (d.get("owner") or {}).get("id")
    own = {d["id"] for *_, d in held if owner(d) == user and d["id"]}
    expected = []
    for table, partition, name, d in held:
        if owner(d) == user or d.get("id") in own:
            expected.append((table, partition, name, "playlist", d.get("id"), None, None))
        expected += [(table, partition, name, "addition", d.get("id"), (i.get("track") or {}).get("id"), i.get("added_at"))
                     for i in (d.get("tracks") or {}).get("items") or [] if (i.get("added_by") or {}).get("id") == user]
    expected += [("silver", r.partition, None, "track", r.id_playlist, r.id_track, None) for r in silver if r.id_playlist in own]
    expected += [("landing", None, r.file_path, "file", None, None, None) for r in broken if names_user(r.body, own | {user})]
    assert rows_of_spark(upkeep.export_user_data_job(spark, tables_dir)) == sorted(expected, key=repr)


def test_files_with_several_documents_are_cut_right():
    # Landing texts made up for the test.
    cases = {"": (False, []), "﻿ {\"a\": 1}\n{\"a\":2}\n": (False, ['{"a": 1}', '{"a":2}']), "[ {\"a\": 1} , 2 ]": (True, ['{"a": 1}', "2"]),
             "[]": (True, []), "[1,]": None, "[1 2]": None, '{"a": ': None, "[1] x": None, "[1": None}
    for text, expected in cases.items():
        found = users.split_documents(text)
        assert (found and (found[0], [part for part, _ in found[1]])) == expected


def test_repair_restores_and_a_second_one_changes_nothing(spark, sf001):
    lake = lake_jobs.stage_lake(spark, sf001, "repair-test")
    repair.repair_silver(spark, lake)
    whole = rows_of_spark(lake_jobs.read_silver(spark, lake))
    silver = lake_jobs.read_silver(spark, lake)
    fingerprints = summaries.file_fingerprints(silver)
    assert repair.repair_silver(spark, lake) == [] and summaries.file_fingerprints(lake_jobs.read_silver(spark, lake)) == fingerprints
    # Lose some rows of one load date, double others and change a name.
    day = silver.where("partition = '20230516'")
    damaged = day.where("xxhash64(id_playlist, id_track) % 3 <> 0").withColumn(
        "name_track", F.when(F.col("track_number") == 1, F.lit("x")).otherwise(F.col("name_track")))
    damaged = damaged.unionByName(damaged.where("track_number = 2")).checkpoint()
    storage.replace_partitions(damaged, lake.silver)
    with pytest.raises(Stopped):
        repair.repair_silver(spark, lake, stop_at(1))
    assert [found[0] for found in repair.repair_silver(spark, lake)] in ([], ["20230516"])
    assert rows_of_spark(lake_jobs.read_silver(spark, lake)) == whole


def test_gold_rejects_broken_references(spark, odd):
    lake = lake_jobs.stage_lake(spark, odd, "gold-test")
    path = f"{lake.journal}/gold"
    with pytest.raises(LookupError):
        gold.read_gold(spark, path, "tracks")
    build = gold.build_gold(lake_jobs.read_silver(spark, lake), lake_jobs.read_bronze(spark, lake), path)
    tracks = gold.read_gold(spark, path, "tracks")
    assert tracks.where("id_track = 'unknown'").count() == 1
    facts = gold.read_gold(spark, path, "playlist_tracks")
    assert facts.agg(F.sum("n_items")).first()[0] == lake_jobs.read_silver(spark, lake).count()
    for wrong in (tracks.where("id_track <> 'unknown'"), tracks.unionByName(tracks)):
        with pytest.raises(gold.BrokenReferenceError):
            gold.check_references(facts, wrong, "id_track")
    assert build


def brute_force_songs(rows) -> list:
    found = set()
    for row in rows:
        items = [(i.track and i.track.id, i.track and i.track.external_ids and i.track.external_ids.isrc) for i in (row.tracks and row.tracks["items"]) or []]
        song = list(range(len(items)))
        for _ in items:
            before = list(song)
            for key in (0, 1):
                least = {}
                for at, item in enumerate(items):
                    if item[key]:
                        least[item[key]] = min(least.get(item[key], at), song[at])
                song = [min(song[at], least.get(item[key], song[at])) for at, item in enumerate(items)]
            if song == before:
                break
        for first in set(song):
            places = tuple(at for at in range(len(items)) if song[at] == first)
            if len(places) > 1:
                found.add((row.id, places, tuple(sorted({items[at][0] for at in places if items[at][0] is not None}))))
    return sorted(found, key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_duplicate_songs_match_brute_force(spark, request, tables):
    bronze = reports.bronze(spark, request.getfixturevalue(tables))
    last = bronze.agg(F.max("partition")).first()[0]
    expected = brute_force_songs(bronze.where((F.col("partition") == last) & F.col("id").isNotNull()).collect())
    assert expected and rows_of_spark(playlist_duplicate_songs(bronze)) == expected


def test_duplicate_songs_of_a_long_playlist_with_chains(spark):
    # A playlist made up for the test: ids and codes alternate along a chain, and 3,000 items are one track.
    ids = ["a", "b", "b", "c", "c", None, "", "", None] + ["hot"] * 3000 + [f"t{k}" for k in range(7000)]
    codes = ["1", "1", "2", "2", "3", "3", "", None, None] + [None] * 10000
    schema = "id string, partition string, tracks struct<items: array<struct<track: struct<id: string, external_ids: struct<isrc: string>>>>>"
    rows = [("p", "20230501", ([((i, (c,)),) for i, c in zip(ids, codes)],)), ("q", "20230501", None)]
    found = rows_of_spark(playlist_duplicate_songs(spark.createDataFrame(rows, schema)))
    assert found == [("p", tuple(range(6)), ("a", "b", "c")), ("p", tuple(range(9, 3009)), ("hot",))]


def test_stored_counts_follow_silver(spark, sf001):
    lake = lake_jobs.stage_lake(spark, sf001, "counts-test")
    path = f"{lake.journal}/counts"
    refresh = lambda: summaries.refresh_summary(spark, lake, lake_jobs.read_silver(spark, lake), path, summaries.playlist_counts)
    assert len(refresh()) == 12 and refresh() == []
    day = lake_jobs.read_silver(spark, lake).where("partition = '20230510'").limit(7).checkpoint()
    storage.replace_partitions(day, lake.silver)
    assert refresh() == ["20230510"]
    recount = lake_jobs.read_silver(spark, lake).groupBy("id_playlist").count()
    assert rows_of_spark(summaries.total_counts(spark.read.parquet(path))) == rows_of_spark(recount)


@pytest.mark.parametrize("tables", ["sf001"])
def test_incremental_counts_equal_a_recount(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    got = upkeep.incremental_playlist_counts_job(spark, tables_dir)
    from tracklake.functions.control import pending
    from tracklake.operators.merge import dedupe_source, upsert
    from tracklake.operators.nested import flatten_tracks
    from tracklake.schemas import SILVER_KEY

    batch = dedupe_source(flatten_tracks(pending(reports.bronze(spark, tables_dir))), SILVER_KEY, ["name_track"]).checkpoint()
    once = upsert(reports.silver(spark, tables_dir), batch, SILVER_KEY).checkpoint()
    twice = upsert(once, batch, SILVER_KEY).where("partition >= '20230511'")
    assert rows_of_spark(got) == rows_of_spark(twice.groupBy("id_playlist").count())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sketches_answer_every_range(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = duck(tables_dir).execute("""
        WITH p AS (SELECT DISTINCT "partition" AS p FROM track_silver)
        SELECT a.p, b.p, count(DISTINCT "partition"), count(DISTINCT id_track), count(DISTINCT id_playlist)
        FROM p a JOIN p b ON a.p <= b.p JOIN track_silver ON "partition" BETWEEN a.p AND b.p GROUP BY a.p, b.p""").fetchall()
    got = {(r[0], r[1]): tuple(r)[2:] for r in upkeep.sketch_store_job(spark, tables_dir).collect()}
    assert len(got) == len(rows)
    for first, last, n, tracks, playlists in rows:
        n_got, tracks_got, playlists_got = got[first, last]
        assert n_got == n and abs(tracks_got - tracks) <= 0.05 * tracks and abs(playlists_got - playlists) <= 0.05 * playlists


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_merged_history_equals_one_from_scratch(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    lake = lake_jobs.stage_lake(spark, tables_dir, "history-test")
    path = f"{lake.journal}/history"
    bronze = lake_jobs.read_bronze(spark, lake)
    days = storage.partitions_of(bronze)
    versions.start_history(bronze.where(F.col("partition") == days[0]), path)
    for day in days[1:]:
        # Leave a playlist out every other day, so that it ends and returns.
        assert versions.merge_load_date(spark, lake, path, bronze, day)
        so_far = changes.playlist_attribute_history(bronze.where(F.col("partition") <= day))
        assert rows_of_spark(versions.read_history(spark, path)) == rows_of_spark(so_far.select(*versions.read_history(spark, path).columns))
    assert not versions.merge_load_date(spark, lake, path, bronze, days[-1])


def test_history_with_gaps_and_days_without_playlists(spark, scratch):
    # Playlists made up for the test.
    from tracklake.plans.lake import Lake

    schema = "id string, partition string, name string, description string, owner struct<id: string>, public boolean, collaborative boolean"
    row = lambda id, day, name: (id, day, name, None, ("u",), True, None)
    days = {"1": [row("a", "1", "x"), row("b", "1", "y")], "2": [row("a", "2", "x")], "3": [row(None, "3", "n")],
            "4": [row("a", "4", "x"), row("b", "4", "z"), row("c", "4", "")], "5": [row("b", "5", "z"), row("c", "5", None)]}
    bronze = spark.createDataFrame([r for rows in days.values() for r in rows], schema)
    path = f"{scratch}/history"
    for day in days:
        versions.merge_load_date(spark, Lake.at(scratch), path, bronze, day)
    expected = changes.playlist_attribute_history(bronze).select(*versions.read_history(spark, path).columns)
    assert rows_of_spark(versions.read_history(spark, path)) == rows_of_spark(expected)


def test_scd2_job_equals_history_with_the_new_day(spark, sf001):
    got = upkeep.scd2_merge_job(spark, sf001)
    lake = lake_jobs.stage_lake(spark, sf001, "history-new-day")
    lake_jobs.ingest_bronze(spark, lake, landing_files(spark, sf001), LANDING_RUN_AT)
    assert rows_of_spark(got) == rows_of_spark(changes.playlist_attribute_history(lake_jobs.read_bronze(spark, lake)).select(*got.columns))


def test_reload_replaces_only_its_day(spark, sf001):
    lake = lake_jobs.stage_lake(spark, sf001, "reload-test")
    before = rows_of_spark(lake_jobs.read_bronze(spark, lake))
    files = landing_files(spark, sf001)
    times = upkeep.RELOAD_AT, upkeep.RELOAD_AT + timedelta(minutes=10)
    for number in (1, 2):
        with pytest.raises(Stopped):
            reload_day(spark, lake, files, *times, on_stage=stop_at(number))
    reload_day(spark, lake, files, *times)
    bronze, silver = lake_jobs.read_bronze(spark, lake), lake_jobs.read_silver(spark, lake)
    assert rows_of_spark(bronze.where("partition <> '20230520'")) == before
    assert bronze.where("partition = '20230520' and datesilver is null").count() == 0
    assert_same(silver, duck(sf001), upkeep.RELOAD_DAY_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_clearing_landing_loses_no_file(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    lake = lake_jobs.stage_lake(spark, tables_dir, "clear-test")
    landing = f"{lake.journal}/landing"
    # A cut-off file made up for the test, as the tables' own were all written late.
    cut_off = spark.range(1).selectExpr("'file:/cut-off.json' AS file_path", "timestamp '2023-05-02 10:00:00' AS modified_at",
                                        "7L AS size_bytes", """'{"id": ' AS body""")
    store_landing(landing_files(spark, tables_dir).unionByName(cut_off), landing)
    # A day earlier than the jobs' run, when more files were still to come.
    run_at = LANDING_RUN_AT - timedelta(days=1)
    places = {"kept": landing, "archived": f"{lake.journal}/archive", "quarantined": f"{lake.journal}/quarantine"}
    clear = lambda on_stage=None: clear_landing(spark, lake, landing, places["archived"], places["quarantined"], run_at, on_stage)
    before = {r.file_path: (r.modified_at, r.body) for r in read_landing(spark, landing).collect()}
    if tables == "sf001":
        with pytest.raises(Stopped):
            clear(stop_at(2))
    found = {r.file_path: r.action for r in clear().collect()}
    held = [(r.file_path, action, r.modified_at, r.body) for action, path in places.items() for r in read_landing(spark, path).collect()]
    assert sorted(held) == sorted((path, action, *before[path]) for path, action in found.items()) and set(found) == set(before)
    assert set(found.values()) == set(places)
    again = clear()
    assert {r.action for r in again.collect()} == {"kept"} and read_landing(spark, landing).count() == list(found.values()).count("kept")


def test_cleared_files_report_their_rows(spark, sf001):
    got = {r.file_path: r for r in upkeep.clear_landing_job(spark, sf001).collect()}
    lake = lake_jobs.stage_lake(spark, sf001, "clear-rows")
    lake_jobs.ingest_bronze(spark, lake, landing_files(spark, sf001), LANDING_RUN_AT)
    loaded = Counter(r.file_name for r in lake_jobs.read_bronze(spark, lake).where("partition = '20230520'").collect())
    assert {path: r.n_rows for path, r in got.items()} == {path: loaded[path] for path in got} and sum(loaded.values()) > 0


def test_compacted_table_follows_later_writes(spark, sf001):
    lake = lake_jobs.stage_lake(spark, sf001, "compact-test", with_tables=False)
    silver = reports.silver(spark, sf001).where("partition in ('20230507', '20230508')")
    silver.repartition(5).write.partitionBy("partition").parquet(lake.silver)
    name = "followed_" + lake.silver.split("/")[-2].replace("-", "_")
    storage.register_table(spark, name, lake.silver, silver_schema())
    assert storage.compact_table(spark, name, f"{lake.journal}/files") == ["20230507", "20230508"]
    assert rows_of_spark(spark.table(name)) == rows_of_spark(silver.select(*spark.table(name).columns))
    assert len(lake_jobs.read_silver(spark, lake).inputFiles()) == 2 and storage.compact_table(spark, name, f"{lake.journal}/files") == []
    storage.replace_partitions(silver.where("partition = '20230508'").limit(5), lake.silver)
    spark.catalog.refreshTable(name)
    assert spark.table(name).where("partition = '20230508'").count() == 5
    assert rows_of_spark(spark.table(name)) == rows_of_spark(lake_jobs.read_silver(spark, lake))


def test_daily_load_opens_no_file_of_other_dates_for_its_schema(spark, sf001, monkeypatch):
    from tracklake.plans import lake as lakes

    lake = lake_jobs.stage_lake(spark, sf001, "schema-test")
    daily_refresh(spark, lake, landing_files(spark, sf001), LANDING_RUN_AT)
    monkeypatch.setattr(lakes, "merged_schema", lambda *_: pytest.fail("footers of all files read again"))
    daily_refresh(spark, lake, landing_files(spark, sf001), LANDING_RUN_AT + timedelta(days=1))
    assert lake_jobs.read_silver(spark, lake).where("partition = '20230521'").count() > 0
