"""The artist co-credit graph: connected components and PageRank.

Nodes are artist ids credited on silver rows. Two artists are linked when
they share a track's artist array, or when one is an album artist and the
other a track artist of the same row.

Both algorithms iterate joins over the edge list; every few rounds the
state is checkpointed to the session's checkpoint folder, so lineage
stays short and a lost executor costs at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 5


def _ids(col: str) -> F.Column:
    return F.filter(F.transform(F.coalesce(F.col(col), F.array()), lambda a: a["id"]), lambda x: x.isNotNull())


def credit_sets(silver: DataFrame) -> DataFrame:
    """Distinct (track artist ids, album artist ids) arrays of silver rows."""
    return silver.select(_ids("artista_Track").alias("t"), _ids("artistas_album").alias("a")).distinct()


def artist_nodes(credits: DataFrame) -> DataFrame:
    return credits.select(F.explode(F.concat("t", "a")).alias("node")).distinct()


def spanning_edges(credits: DataFrame) -> DataFrame:
    """Edges with the same connectivity as the co-credit graph, linear in the arrays.

    Every artist of a row is linked to the row's smallest track artist,
    which is linked to every other track artist and every album artist of
    the row, instead of all pairs.
    """
    with_hub = credits.where(F.size("t") > 0).select(F.array_min("t").alias("hub"), F.concat("t", "a").alias("all"))
    return with_hub.select(F.col("hub").alias("src"), F.explode("all").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()


def co_credit_edges(credits: DataFrame) -> DataFrame:
    """The exact undirected co-credit edges, each once as (src < dst).

    Pairs are formed within one row's arrays only, whose length is bounded
    by the number of artists a track credits, after rows sharing the same
    arrays were deduplicated.
    """
    tracks = credits.select(F.array_distinct("t").alias("t")).distinct()
    same_track = tracks.select(F.explode("t").alias("x"), "t").select("x", F.explode("t").alias("y"))
    album_track = credits.select(F.explode(F.array_distinct("a")).alias("x"), "t").select("x", F.explode("t").alias("y"))
    pairs = same_track.unionByName(album_track).where(F.col("x") != F.col("y"))
    return pairs.select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Each round takes the smallest label among a node and its neighbours,
    then jumps each label to its own label's label; labels only decrease,
    and the fixpoint gives every component its minimum id.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for round_no in range(1, max_rounds + 1):
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "label")
        hooked = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else jumped.persist()
        old = labels.select("node", F.col("label").alias("old"))
        changed = jumped.join(old, "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels.unpersist()
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def artist_components(silver: DataFrame) -> DataFrame:
    credits = credit_sets(silver)
    labels = connected_components(artist_nodes(credits), spanning_edges(credits))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id_artist"), F.col("label").alias("component"), "component_size"
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """PageRank over an undirected edge list (each edge counts both ways).

    A node without edges spreads its rank uniformly over all nodes, so the
    ranks keep summing to one. In an undirected graph those are exactly
    the isolated nodes, which receive nothing but the uniform share and so
    all hold the same rank; their total follows a scalar recurrence the
    driver computes without touching the data. Each round is then one
    join and one aggregation, run lazily; every few rounds the ranks are
    checkpointed and the largest change is checked, stopping once no rank
    moves by more than ``tol``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    graph = nodes.join(degree, "node", "left").select("node", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint()
    counts = graph.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("deg") == 0, 1)).alias("iso")).first()
    n, isolated = counts.n, counts.iso
    if n == 0:
        return graph.select("node", F.lit(0.0).alias("rank"))
    out_edges = both.join(degree.withColumnRenamed("node", "src"), "src").select("src", "dst", "deg").checkpoint()
    ranks = graph.select("node", F.lit(1.0 / n).alias("rank"))
    dangling = isolated / n
    for round_no in range(1, max_rounds + 1):
        flow = (
            out_edges.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        dangling = isolated * base
        new = ranks.join(flow, "node", "left").select(
            "node",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        if round_no % CHECKPOINT_EVERY:
            ranks = new.select("node", "rank")
            continue
        new = new.checkpoint()
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("node", "rank")
        if delta is None or delta <= tol:
            return ranks
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")


def artist_pagerank(silver: DataFrame) -> DataFrame:
    credits = credit_sets(silver)
    ranks = pagerank(artist_nodes(credits), co_credit_edges(credits))
    return ranks.select(F.col("node").alias("id_artist"), "rank")
