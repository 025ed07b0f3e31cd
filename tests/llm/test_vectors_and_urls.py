"""Vector groups against all pairs, and url rules against plain string matching."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import Groups
from tracklake.llm import embedding_join, url_filter
from tracklake.llm.components import components


def made_up_vectors(seed: int) -> dict[int, list[float] | None]:
    rng = np.random.default_rng(seed)
    found = {}
    for centre in rng.normal(size=(25, 12)):
        for k in range(rng.integers(1, 12)):
            found[len(found) * 2] = (rng.uniform(0.1, 50) * (centre + rng.normal(size=12) * 0.07 * k)).tolist()
    copies = {1001: found[4], 1003: [x * 1e-30 for x in found[4]]}
    return found | copies | {1005: None, 1007: [0.0] * 12, 1009: [float("nan")] * 12, 1011: [1.0, None] * 6, 1013: [1.0] * 3, 1015: []} | {
        2001 + 2 * k: [1.0, 2.0, 3.0 + k % 3 * 0.01] for k in range(10)}


@pytest.mark.parametrize("block", [8192, 20])
def test_vector_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_join, "BLOCK", block)
    found = made_up_vectors(3)
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in found.items()
              if v and None not in v and np.isfinite(v).all() and any(v)}
    groups, links = Groups(found), dict.fromkeys(found, 0)
    for a in usable:
        for b in usable:
            if a != b and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.95:
                links[a] += 1
                groups.join(a, b)
    rows = spark.createDataFrame([(k, v, "x") for k, v in found.items()], "vec_id long, embedding array<double>, node string")
    got = {r.vec_id: r for r in embedding_join.vector_groups(rows).collect()}
    assert {k: (r.n_links, r.component_id, r.kept) for k, r in got.items()} == {
        k: (links[k], groups.of(k), groups.of(k) == k) for k in found}
    assert sum(links.values()) > 50


def test_blocks_out_of_reach_never_meet(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK", 20)
    rng = np.random.default_rng(5)
    rows = [(k, (np.eye(8)[k % 8] + rng.normal(size=8) * 0.02).tolist()) for k in range(400)]
    single = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("8 AS size", "*")
    reach = embedding_join.link_distance(0.95)
    planted = embedding_join.deal_and_plant(single, reach)
    blocks = {r.block: r.vectors for r in planted.groupBy("block").agg(F.collect_set(F.col("vec_id") % 8).alias("vectors")).collect()}
    pairs = {(r.a, r.b) for r in embedding_join.pairs_in_reach(planted, reach).collect()}
    assert {(a, b) for a in blocks for b in blocks if a <= b and set(blocks[a]) & set(blocks[b])} <= pairs
    assert len(pairs) < len(blocks) * (len(blocks) + 1) / 4


def test_no_vectors(spark):
    assert embedding_join.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(7, 120), (5, 5), (300, 299), (299, 300)]
    groups = Groups({x for link in links for x in link})
    for a, b in links:
        groups.join(a, b)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {x: groups.of(x) for x in groups.above if groups.of(x) != x}


def test_long_hosts_are_judged_by_their_end(spark):
    hosts = {1: "a." * 500_000 + "net", 2: "a." * 500_000 + "org", 3: "b" * 1_000_000, 4: "x.example.net", 5: ".", 6: "a" * 30 + "net"}
    pages = spark.createDataFrame([(k, f"http://{host}/en/") for k, host in hosts.items()], "page_id long, url string")
    got = {r.page_id: r.rule for r in url_filter.filter_urls(pages).collect()}
    assert got == {1: "net/", 2: None, 3: None, 4: "example.net/en/", 5: None, 6: None}


def test_longest_url_rule_wins(spark):
    urls = {
        1: ("HTTPS://Sub.Example.NET/en/x?q#f", "sub.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        3: ("http://example.net", "example.net", "", None, "allow"),
        4: ("http://notexample.com/de/a", "notexample.com", "/de/a", None, "allow"),
        5: ("x://a.example.com/de/a://b", "a.example.com", "/de/a://b", "example.com/de/", "block"),
        6: ("mailto:x", "", "", None, "allow"), 7: (None, "", "", None, "allow"), 8: ("", "", "", None, "allow"),
        9: ("http://org/fr/", "org", "/fr/", "org/fr/", "allow"), 10: ("http://a.net?x=/", "a.net", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u[0], "h") for k, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.filter_urls(pages).collect()}
    assert got == {k: u[1:] for k, u in urls.items()}
    assert url_filter.filter_urls(pages.limit(0)).count() == 0
