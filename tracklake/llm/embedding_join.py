"""Near-duplicate vectors: an exact join on cosine similarity by cover trees.

Vectors are scaled to length one, where a cosine is a distance. They are
dealt into blocks around the nearest of some pivots, and each block gets a
cover tree: nested levels of centres whose radii halve from level to level.
Two blocks that lie too far apart for any link never meet. Each other pair is
one task that walks the two trees together and parts two nodes when their
centres are farther apart than their covering radii and the linking distance
together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.components import components
from tracklake.llm.text import stored

MIN_COSINE = 0.95
# Vectors of one block: what a task holds is at most two of them.
BLOCK = 8192
# Vectors that all others are dealt by, at most; which ones they are changes the work, never the links.
PIVOTS = 256
# Covers start at this radius; wider ones can hardly ever be parted.
RADII = (0.4, 0.2, 0.1)
# Pairs looked at together.
PAIRS = 1 << 18


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    flat = (pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values).flatten()
    vectors = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """For each vector the number of a centre within ``radius``; centres are farther than that from each other."""
    least = 1 - radius * radius / 2
    owner = np.full(len(vectors), -1)
    centres = np.empty(0, np.int64)
    for start in range(0, len(vectors), 512):
        block = vectors[start:start + 512]
        free = np.ones(len(block), bool)
        if len(centres):
            cosines = block @ vectors[centres].T
            near = cosines.argmax(1)
            free = cosines[np.arange(len(block)), near] < least
            owner[start + np.flatnonzero(~free)] = centres[near[~free]]
        among = block @ block.T >= least
        for k in np.flatnonzero(free).tolist():
            if owner[start + k] < 0:
                own = np.flatnonzero(among[k] & (owner[start:start + len(block)] < 0))
                owner[start + own] = start + k
                owner[start + k] = start + k
        centres = np.flatnonzero(owner[:start + len(block)] == np.arange(start + len(block)))
    return owner


def link_distance(min_cosine: float) -> float:
    """How far apart linked unit vectors are at most, with room for rounding."""
    return math.sqrt(2 - 2 * min_cosine) + 1e-6


def choose_pivots(single: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Unit vectors by their length, the first ``number`` by the hash of their ids."""
    rows = single.orderBy(F.xxhash64("vec_id"), "vec_id").limit(number).select("size", "embedding").toArrow()
    sizes = rows.column("size").to_numpy()
    return {size: unit_vectors(rows.filter(pa.array(sizes == size)).column("embedding")) for size in np.unique(sizes).tolist()}


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0))


def nearest_pivots(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each vector with the ``cell`` of its nearest pivot; lengths without a pivot have one cell."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        sizes, cells = rows.column("size").to_numpy(), np.zeros(len(rows), np.int32)
        for size in set(pivots).intersection(sizes.tolist()):
            own = np.flatnonzero(sizes == size)
            cells[own] = distances(unit_vectors(rows.column("embedding").take(pa.array(own))), pivots[size]).argmin(1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])


def extent(vectors: np.ndarray, cell: int, pivots: np.ndarray | None, reach: float) -> dict:
    """How far a block goes from its own pivot, and how near it comes to those of the cells it may have links with.

    Of two linked vectors, neither is nearer to its own pivot than to the
    other's by more than twice the linking distance.
    """
    if pivots is None:
        return {"cell": cell, "far": 0.0, "near": [{"cell": cell, "distance": 0.0}]}
    away = distances(vectors, pivots)
    own = away[:, cell]
    met = np.flatnonzero((away - own[:, None]).min(0) <= 2 * reach)
    near = zip(met.tolist(), away[:, met].min(0).tolist())
    return {"cell": cell, "far": float(own.max()), "near": [{"cell": other, "distance": distance} for other, distance in near]}


EXTENT = pa.struct([("cell", pa.int32()), ("far", pa.float64()),
                    ("near", pa.list_(pa.struct([("cell", pa.int32()), ("distance", pa.float64())])))])


def plant(rows: pa.Table, pivots: dict[int, np.ndarray], reach: float) -> pa.Table:
    """One block's cover tree: for each vector its centre at every level, widest first. The first row has the block's extent."""
    rows = rows.sort_by("vec_id")
    vectors = unit_vectors(rows.column("embedding"))
    size, cell = rows.column("size")[0].as_py(), rows.column("cell")[0].as_py()
    extents = [extent(vectors, cell, pivots.get(size), reach)] + [None] * (len(rows) - 1)
    kept, above = np.arange(len(vectors)), []
    for radius in reversed(RADII):
        own = cover(vectors[kept], radius)
        place = np.empty(len(vectors), np.int64)
        place[kept] = kept[own]
        above.insert(0, place[above[0]] if above else place)
        kept = np.unique(kept[own])
    centres = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(above, 1).ravel(), pa.int32()), len(RADII)).cast(pa.list_(pa.int32()))
    return pa.table({"size": rows.column("size"), "block": rows.column("block"), "vec_id": rows.column("vec_id"),
                     "embedding": rows.column("embedding"), "centres": centres, "extent": pa.array(extents, EXTENT)})


def deal_and_plant(single: DataFrame, reach: float) -> DataFrame:
    """The vectors in blocks of about ``BLOCK`` around their nearest pivots, with each block's cover tree and extent."""
    pivots = choose_pivots(single, min(PIVOTS, math.ceil(single.count() / BLOCK)))
    vector = f"vec_id long, embedding {single.schema['embedding'].dataType.simpleString()}"
    dealt = single.select("size", "vec_id", "embedding").mapInArrow(lambda rows: nearest_pivots(rows, pivots), f"size int, {vector}, cell int")
    # Cells with more vectors than a block holds are dealt into several.
    parts = dealt.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    blocks = dealt.join(parts, ["size", "cell"]).withColumn("block", F.col("cell") + PIVOTS * part).drop("parts")
    return stored(blocks.groupBy("size", "block").applyInArrow(
        lambda rows: plant(rows, pivots, reach), f"size int, block long, {vector}, centres array<int>, "
        "extent struct<cell int, far double, near array<struct<cell int, distance double>>>"), "cover-trees")


def pairs_in_reach(planted: DataFrame, reach: float) -> DataFrame:
    """The pairs ``a`` <= ``b`` of blocks between which links are possible, each block with itself included."""
    extents = planted.where("extent is not null").select("size", "block", "extent.*")
    near = extents.select("size", "block", F.explode("near").alias("near")).select("size", "block", "near.*")
    others = extents.select("size", F.col("block").alias("other"), "cell", "far")
    met = near.join(others, ["size", "cell"]).where(F.col("distance") <= F.col("far") + reach)
    # Both blocks must come near enough to the other.
    return met.groupBy("size", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).agg(
        F.count("*").alias("sides")).where("sides = 2 or a = b").drop("sides")


class CoverTree:
    """Per level the centres, their covering radii and their children one level below."""

    def __init__(self, vectors: np.ndarray, centres: np.ndarray):
        self.vectors, self.levels = vectors, []
        below = np.arange(len(vectors))
        for column in range(centres.shape[1] - 1, -1, -1):
            own = centres[:, column]
            nodes, place = np.unique(own, return_inverse=True)
            reach = np.zeros(len(nodes))
            np.maximum.at(reach, place, np.sqrt(((vectors - vectors[own]) ** 2).sum(1)))
            parents = place[below]
            order = np.argsort(parents, kind="stable")
            heads = np.searchsorted(parents[order], np.arange(len(nodes) + 1))
            self.levels.insert(0, (nodes, reach, order, heads))
            below = nodes
        self.levels.append((np.arange(len(vectors)), np.zeros(len(vectors)), None, None))


def linked(left: CoverTree, right: CoverTree, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of vectors with at least this cosine, by walking both trees down together."""
    reach = link_distance(min_cosine)
    (nodes, far, _, _), (nodes2, far2, _, _) = left.levels[0], right.levels[0]
    stack = []
    coarse = right.vectors[nodes2].astype(np.float32).T
    for start in range(0, len(nodes), 1024):
        part = slice(start, start + 1024)
        cosines = left.vectors[nodes[part]].astype(np.float32) @ coarse
        room = (far[part, None] + far2[None, :] + reach).astype(np.float32)
        a, b = np.nonzero(2 - 2 * cosines <= room * room + np.float32(1e-4))
        stack.append((0, start + a, b))
    while stack:
        level, a, b = stack.pop()
        if level == len(RADII):
            cosines = np.einsum("ij,ij->i", left.vectors[a], right.vectors[b])
            yield a[cosines >= min_cosine], b[cosines >= min_cosine]
            continue
        (_, _, order, heads), (_, _, order2, heads2) = left.levels[level], right.levels[level]
        ours, theirs = heads[a + 1] - heads[a], heads2[b + 1] - heads2[b]
        ends = np.cumsum(ours * theirs)
        first = 0
        while first < len(a):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, "right")))
            part, first = slice(first, last), last
            counts = ours[part] * theirs[part]
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            wide = np.repeat(theirs[part], counts)
            x = order[np.repeat(heads[a[part]], counts) + at // wide]
            y = order2[np.repeat(heads2[b[part]], counts) + at % wide]
            (nodes, far, _, _), (nodes2, far2, _, _) = left.levels[level + 1], right.levels[level + 1]
            for k in range(0, len(x), PAIRS):
                u, v = x[k:k + PAIRS], y[k:k + PAIRS]
                apart = np.sqrt(((left.vectors[nodes[u]] - right.vectors[nodes2[v]]) ** 2).sum(1))
                near = apart <= far[u] + far2[v] + reach
                stack.append((level + 1, u[near], v[near]))


def join_blocks(rows: pa.Table, min_cosine: float = MIN_COSINE) -> pa.Table:
    """Per vector of two blocks its number of links between them, and the smallest vector they lead to."""
    rows = rows.sort_by([("block", "ascending"), ("vec_id", "ascending")])
    ids, blocks = rows.column("vec_id").to_numpy(), rows.column("block").to_numpy()
    vectors = unit_vectors(rows.column("embedding"))
    centres = np.stack(rows.column("centres").to_numpy())
    split = int((blocks == blocks[0]).sum())
    within = rows.column("a")[0] == rows.column("b")[0]
    left = CoverTree(vectors[:split], centres[:split])
    right = left if within else CoverTree(vectors[split:], centres[split:])
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in linked(left, right, min_cosine):
        a, b = (a[a != b], b[a != b]) if within else (a, b + split)
        np.add.at(links, a, 1)
        if not within:
            np.add.at(links, b, 1)
        while len(a):
            # Point both roots at the smaller one until all pairs agree.
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    found = np.flatnonzero(links)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return pa.table({"vec_id": pa.array(ids[found]), "links": pa.array(links[found]), "lowest": pa.array(least[root[found]])})


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row vec_id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine in double precision is at least
    ``min_cosine``. A vector that is null, empty or all zero, or holds a null
    or a value that isn't finite, links with nothing, nor do vectors of
    different lengths. Rows that repeat a vec_id count as one vector, the
    smallest of them; a null vec_id has no links and is kept. Other columns
    are not read.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", bad)
    single = vectors.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    single = stored(single.withColumn("size", F.size("embedding")), "vectors")
    reach = link_distance(min_cosine)
    planted = deal_and_plant(single, reach)
    ends = pairs_in_reach(planted, reach).withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    dealt = planted.drop("extent").join(ends, ["size", "block"])
    joined = stored(dealt.groupBy("size", "a", "b").applyInArrow(
        lambda rows: join_blocks(rows, min_cosine), "vec_id long, links long, lowest long"), "vector-links")
    roots = components(joined.select(F.col("vec_id").alias("u"), F.col("lowest").alias("v")))
    counts = joined.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(roots, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's links and its group of near-duplicates."""
    return vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
