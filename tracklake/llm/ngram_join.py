"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two documents that are similar enough share many of the shingles with the
smallest hashes of either. So each document looks up those shingles, learns
the first document that has each of them, and is compared only with the
documents that share such first holders. The comparison walks signature
trees: a node holds the combined bitmap of its documents' shingles and the
range of their sizes, and two nodes are parted as soon as those leave no
room for the overlap that a link needs. Documents already connected aren't
compared again, so large groups of copies cost little.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.components import components
from tracklake.llm.exchange import LEAST, NO_ID, Answers, Questions, chunk_count, converse, look_up
from tracklake.llm.hashing import groups, mixed, word_hashes, word_windows
from tracklake.llm.text import documents, stored

SHINGLE = 5
# The similarity that links two documents, in percent.
PERCENT = 75
# Documents of one leaf of a signature tree, and nodes of one node above.
LEAF, FANOUT = 32, 8
# A bitmap has at most two to this power bits; beyond that it parts fewer documents.
MAP_BITS = 13
# Documents, and bytes of their shingles, compared in one task; larger groups are compared block by block.
GROUP, GROUP_BYTES = 20_000, 1 << 27

SETS, SHINGLES = LEAST, LEAST + 1


def shingle_sets(texts: pa.ChunkedArray, size: int = SHINGLE) -> list[np.ndarray]:
    """Per text its distinct shingles' hashes in ascending order; a text with fewer words has one, of all of them."""
    words, bounds = word_hashes(texts, lower=True)
    windows = word_windows(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            own = np.sort(windows[start:end - size + 1])
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            sets.append(own[new])
        else:
            sets.append(word_windows(words[start:end], end - start) + np.uint64(end - start) if end > start else words[:0])
    return sets


def prefix(shingles: np.ndarray) -> np.ndarray:
    """The third of the shingles with the smallest hashes.

    Of its n shingles a document shares all but a quarter with any that is
    similar enough. So of the first third, both see at least a twelfth of
    the smaller one's shingles in common, which is n / 16 or more.
    """
    return shingles[:-(-len(shingles) // 3)]


def homes_of(owners: np.ndarray, homes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which documents go to which homes, from each shared shingle's owner and home.

    A document that shares fewer shingles than any link needs has no home.
    What a link needs is spread over at most as many homes as the document
    has, so one of them has its average share or more, for both documents;
    homes with less are left out.
    """
    order = np.lexsort((homes, owners))
    owners, homes = owners[order], homes[order]
    heads = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (homes[1:] != homes[:-1]))) if len(owners) else owners
    counts = np.diff(np.append(heads, len(owners)))
    owners, homes = owners[heads], homes[heads]
    need = np.maximum(1, sizes // 16)
    enough = np.bincount(owners, counts, len(sizes)) >= need
    number = np.bincount(owners, minlength=len(sizes))
    kept = enough[owners] & (counts * number[owners] >= need[owners])
    return owners[kept], homes[kept]


class Chunk:
    """One chunk's documents, equal shingle sets standing for one document."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("doc_id").to_numpy()
        self.sets = shingle_sets(table.column("text"))
        self.prints = np.array([int(mixed(np.array([s.sum() ^ np.uint64(len(s))], np.uint64))[0]) for s in self.sets], np.uint64)
        self.filled = np.array([len(s) > 0 for s in self.sets], bool)
        self.print_keys, self.print_ids, _ = groups(self.prints[self.filled], self.ids[self.filled])

    def tokens(self, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The prefix shingles of the documents that are the first with their set, and whose they are."""
        chosen = np.flatnonzero(self.filled & (firsts == self.ids))
        parts = [prefix(self.sets[k]) for k in chosen.tolist()]
        return (np.concatenate(parts) if parts else np.empty(0, np.uint64),
                np.repeat(chosen, [len(p) for p in parts]).astype(np.int64))


def ask_for_holders(table: pa.Table, _: Answers | None, questions: Questions) -> None:
    chunk = Chunk(table)
    questions.ask(SETS, chunk.print_keys, chunk.print_ids)
    tokens, owners = chunk.tokens(look_up(chunk.print_keys, chunk.print_ids, chunk.prints, chunk.ids))
    keys, least, _ = groups(tokens, chunk.ids[owners])
    questions.ask(SHINGLES, keys, least)


def place_documents(table: pa.Table, answers: Answers) -> pa.Table:
    """Each document with the first one that has the same shingles, and the homes where it may meet similar ones."""
    chunk = Chunk(table)
    here = look_up(chunk.print_keys, chunk.print_ids, chunk.prints, chunk.ids)
    firsts = look_up(answers.keys(SETS), answers.values(SETS), chunk.prints, here)
    tokens, owners = chunk.tokens(firsts)
    keys, least, most = groups(tokens, chunk.ids[owners])
    homes = look_up(answers.keys(SHINGLES), answers.values(SHINGLES), tokens, look_up(keys, least, tokens, chunk.ids[owners]))
    shared = look_up(keys, (least != most).astype(np.int64), tokens, np.zeros(len(tokens), np.int64)) > 0
    shared |= look_up(answers.keys(SHINGLES), np.ones(len(answers.keys(SHINGLES)), np.int64), tokens, np.zeros(len(tokens), np.int64)) > 0
    sizes = np.array([len(s) for s in chunk.sets], np.int64)
    met: dict[int, list[int]] = {}
    for owner, home in zip(*(x.tolist() for x in homes_of(owners[shared], homes[shared], sizes))):
        met.setdefault(owner, []).append(home)
    places = [met.get(k, []) for k in range(len(chunk.ids))]
    return pa.table({
        "doc_id": pa.array(chunk.ids, pa.int64()),
        "n_shingles": pa.array(sizes),
        "first": pa.array(firsts, pa.int64()),
        "homes": pa.array(places, pa.list_(pa.int64())),
        "shingles": pa.array([chunk.sets[k].tobytes() if p else None for k, p in enumerate(places)], pa.binary()),
    })


PLACED = "doc_id long, n_shingles long, first long, homes array<long>, shingles binary"


class SignatureTree:
    """Documents in order of size, under nodes with combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], width: int):
        sizes = np.array([len(s) for s in sets])
        maps = np.concatenate([self._maps(sets[k:k + 1024], width) for k in range(0, len(sets), 1024)])
        # Shingles that fall on one bit: the overlap may exceed the common bits by so many.
        slack = sizes - np.bitwise_count(maps).sum(1)
        self.levels = [(maps, sizes, sizes, slack, np.arange(len(sets) + 1))]
        step = LEAF
        while len(self.levels) == 1 or len(self.levels[-1][0]) > 1:
            maps, low, high, slack, _ = self.levels[-1]
            heads = np.arange(0, len(maps), step)
            self.levels.append((np.bitwise_or.reduceat(maps, heads), np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads),
                                np.maximum.reduceat(slack, heads), np.append(heads, len(maps))))
            step = FANOUT

    @staticmethod
    def _maps(sets: list[np.ndarray], width: int) -> np.ndarray:
        bits = np.zeros((len(sets), width), bool)
        bits[np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets) & np.uint64(width - 1)] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def possible(self, other: SignatureTree, level: int, mine: np.ndarray, theirs: np.ndarray, percent: int) -> np.ndarray:
        """For pairs of nodes of one level, whether their largest possible overlap is enough for a link."""
        maps, low, high, slack, _ = self.levels[level]
        maps2, low2, high2, slack2, _ = other.levels[level]
        room = np.minimum(high[mine], high2[theirs])
        need = np.maximum(percent * np.maximum(low[mine], low2[theirs]) * (100 + percent),
                          100 * percent * (low[mine] + low2[theirs]))
        fits = 100 * (100 + percent) * room >= need
        if fits.any():
            common = np.bitwise_count(maps[mine[fits]] & maps2[theirs[fits]]).sum(1) + np.minimum(slack[mine[fits]], slack2[theirs[fits]])
            fits[fits] = 100 * (100 + percent) * common >= need[fits]
        return fits


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def connect(sets: list[np.ndarray], percent: int = PERCENT, split: int | None = None) -> np.ndarray:
    """For each of the sets the number of the first one it is connected with by links.

    With ``split``, only sets before that place are compared with those after.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    root = np.arange(len(sets))

    def link_pairs(mine: np.ndarray, theirs: np.ndarray) -> None:
        while len(mine):
            apart = root[mine] != root[theirs]
            mine, theirs = mine[apart], theirs[apart]
            # One partner for each document at a time: a found link settles many of the rest.
            _, now = np.unique(mine, return_index=True)
            for a, b in zip(mine[now].tolist(), theirs[now].tolist()):
                if root[a] != root[b] and similar(sets[a], sets[b], percent):
                    low, high = sorted((root[a], root[b]))
                    root[root == high] = low
            rest = np.ones(len(mine), bool)
            rest[now] = False
            mine, theirs = mine[rest], theirs[rest]

    if len(sets) == 2:
        link_pairs(np.array([0]), np.array([1]))
        return root
    sides = [order] if split is None else [order[order < split], order[order >= split]]
    if not all(map(len, sides)):
        return root
    width = 1 << min(MAP_BITS, max(9, (2 * max(map(len, sets))).bit_length()))
    trees = [SignatureTree([sets[k] for k in side], width) for side in sides]
    left, right = trees[0], trees[-1]
    left_ids, right_ids = sides[0], sides[-1]
    depth = max(len(left.levels), len(right.levels)) - 1
    for tree in trees:
        while len(tree.levels) <= depth:
            tree.levels.append((*tree.levels[-1][:4], np.array([0, 1])))
    stack = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, mine, theirs = stack.pop()
        fits = left.possible(right, level, mine, theirs, percent)
        mine, theirs = mine[fits], theirs[fits]
        if level == 0:
            link_pairs(left_ids[mine], right_ids[theirs])
            continue
        for a, b in zip(mine.tolist(), theirs.tolist()):
            ours = np.arange(*left.levels[level][4][a:a + 2])
            others = np.arange(*right.levels[level][4][b:b + 2])
            if level == 1 and len(np.unique(np.append(root[left_ids[ours]], root[right_ids[others]]))) == 1:
                continue
            pairs = np.repeat(ours, len(others)), np.tile(others, len(ours))
            if left is right:
                once = pairs[0] < pairs[1] if level == 1 else pairs[0] <= pairs[1]
                pairs = pairs[0][once], pairs[1][once]
            stack.append((level - 1, *pairs))
    return root


def link_groups(rows: pa.Table, percent: int = PERCENT) -> pa.Table:
    """Links that connect the similar documents of each group; several groups may share a task."""
    rows = rows.sort_by([("home", "ascending"), ("a", "ascending"), ("b", "ascending"), ("side", "ascending"), ("doc_id", "ascending")])
    ids, sides = rows.column("doc_id").to_numpy(), rows.column("side").to_numpy()
    key = np.stack([rows.column(c).to_numpy() for c in ("home", "a", "b")])
    heads = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
    found: list[tuple[int, int]] = []
    for start, end in zip(heads.tolist(), [*heads[1:].tolist(), len(ids)]):
        if end - start > 1:
            split = int((sides[start:end] == 0).sum())
            root = connect(sets[start:end], percent, split if key[1, start] != key[2, start] else None)
            moved = np.flatnonzero(root != np.arange(end - start))
            found += zip(ids[start + moved].tolist(), ids[start + root[moved]].tolist())
    return pa.table({"u": pa.array([u for u, _ in found], pa.int64()), "v": pa.array([v for _, v in found], pa.int64())})


def similarity_links(placed: DataFrame, group: int = GROUP, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Links between different shingle sets: enough of them to connect all that are similar.

    Groups beyond ``group`` documents or ``group_bytes`` of shingles are
    dealt into blocks by id. Each pair of blocks is a comparison with its own
    rows, so none holds more than two blocks; small groups share a task.
    """
    met = placed.where("shingles is not null").select("doc_id", "shingles", F.explode("homes").alias("home"))
    blocks = F.ceil(F.greatest(F.count("*") / group, F.sum(F.octet_length("shingles")) / group_bytes)).cast("int")
    sizes = met.groupBy("home").agg(F.least(blocks, F.count("*")).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = met.join(sizes, "home").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "home", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "doc_id", "shingles", "blocks")
    key = F.xxhash64("home", "a", "b")
    task = F.when(F.col("blocks") == 1, F.pmod(key, F.lit(4 * chunk_count(placed)))).otherwise(key)
    return pairs.groupBy(task.alias("task")).applyInArrow(lambda rows: link_groups(rows), "u long, v long")


def without_id(docs: DataFrame) -> tuple[DataFrame, int]:
    """The rows with a null doc_id as ``row``, each with a ``key`` of its own, and the last number below the keys.

    Keys are the last numbers up to ``NO_ID``, in the order of the rows, so
    that these rows come after all others. They are stored: a row has the
    same key wherever it is read.
    """
    rows = stored(docs.where("doc_id is null").select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")),
                  "rows-without-id")
    # The upper bits of a place are its partition, the lower 33 the row's number in it.
    part = F.shiftright("place", 33)
    counts = sorted(rows.groupBy(part.alias("part")).count().collect())
    last_id = NO_ID - sum(n for _, n in counts)
    starts = accumulate((n for _, n in counts), initial=last_id + 1)
    table = docs.sparkSession.createDataFrame([(p, start) for (p, _), start in zip(counts, starts)], "part long, start long")
    keyed = rows.join(F.broadcast(table), part == F.col("part"))
    return keyed.select("row", (F.col("start") + F.col("place").bitwiseAND(F.lit(2**33 - 1))).alias("key")), last_id


def linked(docs: DataFrame, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row's shingle count by id or key, and the components of their links."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").unionByName(
        others.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    placed = stored(converse(texts, [ask_for_holders], place_documents, PLACED), "shingle-sets")
    same = placed.where("first != doc_id").select(F.col("doc_id").alias("u"), F.col("first").alias("v"))
    return placed, components(similarity_links(placed).unionByName(same))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to.

    A-Z are lower-cased and words end at ASCII white space. Documents link
    when their sets of five-word shingles have a Jaccard similarity of 0.75
    or more; one with fewer words has a single shingle of all its words.
    Null, empty and blank texts have none and link with nothing. Each row
    with a null doc_id is a document of its own that comes after all others;
    linked with none that has an id, its component_id is null. Rows that
    repeat an id are returned once each. Other columns are not read.
    """
    others, last_id = without_id(docs.select("doc_id", "text"))
    placed, roots = linked(docs, others)
    joined = placed.select("doc_id", "n_shingles").join(roots, placed.doc_id == roots.node, "left")
    known = lambda c: F.when(F.col(c) <= last_id, F.col(c))
    return joined.select(known("doc_id").alias("doc_id"), "n_shingles",
                         F.coalesce(known("component"), known("doc_id")).alias("component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id.

    Rows without an id count as later than all others, in their own order.
    """
    others, _ = without_id(docs)
    _, roots = linked(docs, others)
    gone = roots.select(F.col("node").alias("doc_id")).distinct()
    return docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").select(*docs.columns).unionByName(
        others.join(gone, F.col("key") == gone.doc_id, "left_anti").select("row.*"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of shingles and its group of near-duplicates."""
    return near_duplicate_groups(documents(spark, tables))
