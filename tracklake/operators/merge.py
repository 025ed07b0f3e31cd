"""Keyed merges expressed as joins: insert-only, upsert, update, mark.

These functions return the rows to write; :mod:`tracklake.plans` decides
which partitions they rewrite. The semantics follow SQL ``MERGE``:

* keys compare with ``=`` by default, so a row with a null key part never
  matches and is always inserted; ``null_safe=True`` compares with
  ``<=>`` instead;
* every target row matched by a source row takes that row's values, so
  repeated target rows all change and all remain;
* a target row matched by two source rows is ambiguous and fails the
  merge before anything is written.

Skew: when keys compare with ``=`` a row with a null key part can never
match, but hashing it by that key would send every such row to one task.
Its first join-key column is salted with a value unique to the row and
unlike any real key instead, so those rows spread evenly and the source is
read in one pass. Repeated keys are counted with a map-side combined
aggregation and replicated with ``array_repeat`` instead of being
multiplied by a join. An upsert does the same with hashes of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.schemas import MARKER_COL, PARTITION_COL, SILVER_KEY
from tracklake.sources.tables import only_partitions, partitions_of, stored


# Prefix of the salt given to keys with a null part; no real key starts with it.
NEVER_MATCHES = "\u0000"


class AmbiguousMergeError(RuntimeError):
    """Several source rows match one target row."""


def keys_complete(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _join_keys(df: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool) -> DataFrame:
    """``df`` with its keys copied to ``prefix0..n`` for joining.

    With ``=`` keys, a row whose key has a null part gets, in place of its
    first key, a value unique to the row that no real key can equal: it
    still matches nothing, and no longer hashes with all the other nulls.
    """
    cols = []
    for i, k in enumerate(keys):
        col = F.col(k)
        if i == 0 and not null_safe:
            salt = F.concat(F.lit(NEVER_MATCHES), F.monotonically_increasing_id().cast("string"))
            col = F.when(keys_complete(keys), col.cast("string")).otherwise(salt)
        cols.append(col.alias(f"{prefix}{i}"))
    return df.select("*", *cols)


def _key_frame(df: DataFrame, keys: Sequence[str], prefix: str, null_safe: bool) -> DataFrame:
    """Distinct keys that can match: complete ones for ``=``, all for ``<=>``."""
    rows = df if null_safe else df.where(keys_complete(keys))
    cols = [
        (F.col(k).cast("string") if i == 0 and not null_safe else F.col(k)).alias(f"{prefix}{i}")
        for i, k in enumerate(keys)
    ]
    return rows.select(*cols).distinct()


def _on(keys: Sequence[str], left: str, right: str, null_safe: bool) -> Column:
    pairs = [(F.col(f"{left}{i}"), F.col(f"{right}{i}")) for i in range(len(keys))]
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) if null_safe else l == r for l, r in pairs])


def _anti(left: DataFrame, right_keys: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """Rows of ``left`` whose key is not among ``right_keys`` (one pass over ``left``)."""
    cols = left.columns
    probe = _join_keys(left, keys, "_l", null_safe)
    build = _key_frame(right_keys, keys, "_r", null_safe)
    return probe.join(build, _on(keys, "_l", "_r", null_safe), "left_anti").select(*cols)


def new_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Source rows whose key is not in the target (insert-only merge).

    Source rows are not deduplicated: every unmatched one is inserted.
    """
    return _anti(source, target.select(*keys), keys, null_safe)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """The target after an insert-only merge: unchanged rows plus new ones."""
    return target.unionByName(new_rows(target, source, keys, null_safe).select(*target.columns))


def _matchable(df: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    return df if null_safe else df.where(keys_complete(keys))


def repeated_keys(df: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keys occurring more than once, with their row count ``n``."""
    return _matchable(df, keys, null_safe).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def ambiguous_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Source keys that repeat and also match the target: the merge would fail on them.

    Columns: the keys, ``source_rows`` and ``target_rows``.
    """
    src = repeated_keys(source, keys, null_safe).withColumnRenamed("n", "source_rows")
    tgt = _matchable(target, keys, null_safe).groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    if not null_safe:
        return src.join(tgt, list(keys), "inner")
    t = tgt.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "target_rows")
    cond = reduce(lambda a, b: a & b, [src[k].eqNullSafe(t[f"_t_{k}"]) for k in keys])
    return src.join(t, cond, "inner").select(*keys, "source_rows", "target_rows")


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> None:
    """Raise before writing when a target row would match several source rows."""
    bad = ambiguous_keys(target, source, keys, null_safe)
    if not bad.isEmpty():
        sample = [tuple(r[k] for k in keys) for r in bad.limit(5).collect()]
        raise AmbiguousMergeError(f"source keys repeat and match the target, e.g. {sample}")


def key_hashes(keys: Sequence[Column], null_safe: bool = True) -> list[Column]:
    """Two 64-bit hashes, ``_h0`` and ``_h1``, that stand for a key, so that only they are shuffled.

    Unless ``null_safe``, a key with a null part has no second hash, so it
    matches nothing, and a first one of its own, so such rows spread evenly.
    """
    nulls = F.concat(*[k.isNull().cast("int").cast("string") for k in keys])
    first, second = [F.xxhash64(F.lit(seed), nulls, *keys) for seed in (0, 1)]
    if not null_safe:
        complete = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
        first, second = F.when(complete, first).otherwise(F.monotonically_increasing_id()), F.when(complete, second)
    return [first.alias("_h0"), second.alias("_h1")]


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key (nulls equal) occurs once, and those whose key repeats.

    The repeated keys are stored, so Spark knows how few they are and needn't
    shuffle the rows to tell them apart.
    """
    hashed = df.select("*", *key_hashes([F.col(k) for k in keys]))
    counted = hashed.groupBy("_h0", "_h1").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = stored(counted.select("_h0", "_h1"), "repeated-keys")
    return tuple(hashed.join(repeated, ["_h0", "_h1"], how).select(*df.columns) for how in ("left_anti", "left_semi"))


def upsert_parts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    null_safe: bool = False,
    check: bool = True,
) -> tuple[DataFrame | None, DataFrame]:
    """What :func:`upsert` keeps of the target, and the rows it writes.

    The first is None if every target row stays as it is. Then the rows to
    write need only be appended.

    One pass over the hashed keys of both sides settles what becomes of each
    target key: ``kept``, ``replaced`` or, if it repeats, ``copied``. Whole
    rows then meet only the keys that are the exception on their side. As
    these are stored, Spark knows how few they are and can broadcast them.
    """
    cols = target.columns
    src = source.select(*cols)
    hashed = target.select("*", *key_hashes([F.col(k) for k in keys], null_safe))
    given = src.select("*", *key_hashes([F.col(k).cast(target.schema[k].dataType) for k in keys], null_safe))
    sides = [rows.where("_h1 is not null").select("_h0", "_h1", F.lit(t).alias("_t"), F.lit(1 - t).alias("_s")) for rows, t in ((hashed, 1), (given, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy("_h0", "_h1").agg(F.sum("_t").alias("_copies"), F.sum("_s").alias("_given"))
    fate = F.when(F.col("_given") == 0, "kept").when(F.col("_copies") == 1, "replaced").otherwise("copied")
    fates = stored(counts.where("_copies > 0").withColumn("_fate", fate), "merge-keys", ("_fate",))
    # One row per fate.
    found = {row[0]: row for row in fates.groupBy("_fate").agg(F.count(F.lit(1)).alias("n"), F.max("_given").alias("most")).collect()}
    n_kept, n_replaced, n_copied = [found[name].n if name in found else 0 for name in ("kept", "replaced", "copied")]
    if check and any(row.most > 1 for row in found.values()):
        check_unambiguous(target, source, keys, null_safe)

    if not n_replaced + n_copied:
        return None, src
    met = lambda rows, which: rows.join(fates.where(which).select("_h0", "_h1", "_copies"), ["_h0", "_h1"], "left")
    if n_kept < n_replaced + n_copied:
        kept = met(hashed, F.col("_fate") == "kept").where("_copies is not null or _h1 is null").select(*cols)
    else:
        kept = met(hashed, F.col("_fate") != "kept").where("_copies is null").select(*cols)
    if not n_copied:
        return kept, src
    times = F.array_repeat(F.lit(0), F.coalesce(F.col("_copies"), F.lit(1)).cast("int"))
    written = met(given, F.col("_fate") == "copied").select(*cols, F.explode(times).alias("_n"))
    return kept, written.select(*cols)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    null_safe: bool = False,
    check: bool = True,
) -> DataFrame:
    """The target after ``MERGE … WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *``.

    Equal to: target rows with no matching source row, plus each source
    row repeated once per target row it matches (once if it matches none).
    With ``check`` the ambiguity test runs first and raises.
    """
    kept, written = upsert_parts(target, source, keys, null_safe, check)
    return (target if kept is None else kept).unionByName(written)


def upsert_partition_parts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    null_safe: bool = False,
    check: bool = True,
) -> tuple[DataFrame | None, DataFrame]:
    """As :func:`upsert_parts`, for a target whose rows all have a load date.

    Source rows of load dates that the target lacks match nothing if the
    load date is part of the key. They are taken as they are, so a day's
    first load is neither joined nor shuffled.
    """
    if PARTITION_COL not in keys:
        return upsert_parts(target, source, keys, null_safe, check)
    held = partitions_of(target)
    first = source.where(~F.coalesce(F.col(PARTITION_COL).isin(held), F.lit(False))).select(*target.columns)
    if not held:
        return None, first
    kept, written = upsert_parts(target, only_partitions(source, held), keys, null_safe, check)
    return kept, source.select(*target.columns) if kept is None else written.unionByName(first)


def upsert_partitions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    null_safe: bool = False,
    check: bool = True,
) -> DataFrame:
    """As :func:`upsert`, for a target whose rows all have a load date."""
    kept, written = upsert_partition_parts(target, source, keys, null_safe, check)
    return (target if kept is None else kept).unionByName(written)


def dedupe_source(
    source: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    prefer: Sequence[str] = ("name_track", "uri_track", "duration_ms"),
) -> DataFrame:
    """One row per key (nulls equal): the greatest by ``prefer``, then by the rest.

    Only rows whose key repeats are grouped. A ``max`` over a struct ordered
    by the preference columns is a plain aggregate, so partial aggregation
    runs before the shuffle and a key repeated millions of times costs one
    row per map task, not one task.
    """
    single, several = split_repeated(source, keys)
    rest = [c for c in source.columns if c not in prefer]
    order = [*prefer, *rest]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    chosen = several.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) for c in source.columns]
    )
    return single.unionByName(chosen)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE … SET col = value WHERE condition`` as a projection."""
    return df.select(
        *[
            F.when(condition, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def mark_rows(df: DataFrame, read: DataFrame, value: Column, marker: str = MARKER_COL) -> DataFrame:
    """Set ``marker`` on the still-pending rows that are in ``read``, and on no others.

    A row is known by all its columns, its source file among them, so one
    that arrived after the read stays pending even if its key is null or
    equals a key that was read. Of several equal rows only as many are
    marked as were read. Columns that only ``df`` has play no part, as rows
    may have gained null ones since.

    Rows are whole documents, so only their hashes are shuffled and stored;
    Spark then knows how small that table is and can broadcast it.
    """
    known = key_hashes([F.col(c) for c in sorted(c for c in read.columns if c != marker)])
    waiting = df.where(F.col(marker).isNull()).select("*", *known)
    copies = read.select(*known).groupBy("_h0", "_h1").agg(F.count(F.lit(1)).alias("_copies"))
    present = waiting.groupBy("_h0", "_h1").agg(F.count(F.lit(1)).alias("_present"))
    found = copies.join(present, ["_h0", "_h1"]).select("_h0", "_h1", "_copies", (F.col("_present") > F.col("_copies")).alias("_partly"))
    found = stored(found, "read-rows")

    joined = waiting.join(found, ["_h0", "_h1"], "left")
    partly = F.coalesce(F.col("_partly"), F.lit(False))
    marked = joined.where(~partly).withColumn(marker, F.when(F.col("_copies").isNotNull(), value))
    if not found.where("_partly").isEmpty():
        place = F.row_number().over(Window.partitionBy("_h0", "_h1").orderBy("_h0"))
        some = joined.where(partly).withColumn("_place", place)
        some = some.withColumn(marker, F.when(F.col("_place") <= F.col("_copies"), value))
        marked = marked.unionByName(some.select(*marked.columns))
    return df.where(F.col(marker).isNotNull()).unionByName(marked.select(*df.columns))


def mark_keys(
    df: DataFrame,
    read_keys: DataFrame,
    value: Column,
    keys: Sequence[str] = ("id", "partition"),
    marker: str = MARKER_COL,
) -> DataFrame:
    """Set ``marker`` on still-pending rows whose key is among ``read_keys``.

    Keys compare null-safely: a pending row with a null id that a run read
    is marked too. ``read_keys`` is made distinct first, so the join never
    multiplies rows.
    """
    flags = read_keys.select(*[F.col(k).alias(f"_m_{k}") for k in keys]).distinct().withColumn("_hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(flags[f"_m_{k}"]) for k in keys])
    joined = df.join(flags, cond, "left")
    hit = F.col("_hit").isNotNull() & F.col(marker).isNull()
    return joined.select(
        *[F.when(hit, value).otherwise(F.col(c)).alias(c) if c == marker else F.col(c) for c in df.columns]
    )
