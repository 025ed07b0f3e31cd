"""Reading and writing lake tables: partitioned Parquet datasets by path.

The lake has no transactional table format, so every mutation is one of
Spark's own writes:

* append: new files beside the old ones; nothing existing is touched;
* dynamic partition overwrite: only the partition directories present in
  the written frame are replaced (the basis of merges and updates);
* static overwrite: the whole path is replaced (create-or-replace, delete).

Partition values are always read back as strings: a load date such as
``20230507`` must never turn into an integer.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.schemas import PARTITION_COL
from tracklake.session import scratch_path


class SchemaMismatchError(ValueError):
    """An append whose columns or types differ from the table's."""


class UnsafeWriteError(ValueError):
    """A write that would destroy data it still needs or was not asked to touch."""


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _path_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def _as_string_partitions(schema: T.StructType, partition_by: Sequence[str]) -> T.StructType:
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name in partition_by else f
        for f in schema.fields
    ]
    return T.StructType(fields)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (PARTITION_COL,),
    merge_schema: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a table by path.

    With a declared ``schema`` no footer is inspected and columns come back
    in the declared order. Without one, the schema is taken from the files
    and partition columns are forced to strings. ``merge_schema`` unions
    the columns of all files, so rows written before a column existed read
    it as null. ``missing_ok`` turns a missing path into an empty table of
    ``schema``.
    """
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    try:
        if schema is None:
            inferred = reader.parquet(path).schema
            present = [c for c in partition_by if c in inferred.fieldNames()]
            df = reader.schema(_as_string_partitions(inferred, present)).parquet(path)
            data_cols = [c for c in inferred.fieldNames() if c not in present]
            return df.select(*data_cols, *present)
        df = reader.schema(schema).parquet(path)
        return df.select(*schema.fieldNames())
    except AnalysisException as err:
        if missing_ok and schema is not None and _path_missing(err):
            return spark.createDataFrame([], schema)
        raise


def _nothing_stored(err: AnalysisException) -> bool:
    return _path_missing(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if _nothing_stored(err):
            return False
        raise


def _schema_of(spark: SparkSession, path: str, partition_by: Sequence[str], merge_schema: bool) -> T.StructType | None:
    try:
        return read_table(spark, path, partition_by=partition_by, merge_schema=merge_schema).schema
    except AnalysisException as err:
        if _nothing_stored(err):
            return None
        raise


def table_schema(spark: SparkSession, path: str, partition_by: Sequence[str] = ()) -> T.StructType | None:
    """The stored schema of a table, or None when nothing is stored there."""
    return _schema_of(spark, path, partition_by, merge_schema=False)


def merged_schema(spark: SparkSession, path: str, partition_by: Sequence[str] = (PARTITION_COL,)) -> T.StructType | None:
    """The columns of all files of a table together, or None when nothing is stored there."""
    return _schema_of(spark, path, partition_by, merge_schema=True)


def _balanced(df: DataFrame, partition_by: Sequence[str], rebalance: bool) -> DataFrame:
    """Group rows by partition value before a partitioned write, when the caller asks for it.

    Many tasks each holding rows of many load dates would write tasks ×
    dates small files. REBALANCE lets adaptive execution split a large load
    date over several tasks and merge small ones, so each directory gets a
    few well-sized files (a plain repartition by date would send a whole day
    to one task). A frame whose tasks each hold few dates, as a daily load or
    a table in date order, writes few files as it is and is spared the shuffle.
    """
    return df.hint("rebalance", *partition_by) if partition_by and rebalance else df


# Partitions a task writes side by side; if it meets more, Spark sorts the rest of its rows first.
OPEN_PARTITIONS = 16
# What an open file holds in memory at most: its row group, and of each column a page.
FILE_BUFFERS = {"parquet.block.size": 32 << 20, "parquet.page.size": 256 << 10}


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite", overwrite_mode: str = "static") -> None:
    """Write a table partitioned by load date, or by whatever ``partition_by`` names, without sorting its rows.

    By default each task sorts its rows by partition, so as to have one file
    open at a time. Rows take many times as much room there as in the files,
    so a large task spills them to disk. Load dates are few, so a task can
    keep a file open for each instead.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(max(OPEN_PARTITIONS, int(before))))
    try:
        writer = df.write.mode(mode).options(partitionOverwriteMode=overwrite_mode, **FILE_BUFFERS)
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, before)


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written to scratch and read back: it is computed once, and Spark knows how large it is."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def widens(old: T.DataType, new: T.DataType) -> bool:
    """True when ``new`` is ``old`` with struct fields added, at any depth."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        new_fields = {f.name: f.dataType for f in new.fields}
        return all(f.name in new_fields and widens(f.dataType, new_fields[f.name]) for f in old.fields)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return widens(old.elementType, new.elementType)
    return old == new


def _check_append_schema(existing: T.StructType, incoming: T.StructType, merge_schema: bool) -> None:
    old = {f.name: f.dataType for f in existing.fields}
    new = {f.name: f.dataType for f in incoming.fields}
    changed = [
        n for n in new
        if n in old and old[n] != new[n] and not (merge_schema and widens(old[n], new[n]))
    ]
    missing = [n for n in old if n not in new]
    added = [n for n in new if n not in old]
    if changed or missing or (added and not merge_schema):
        raise SchemaMismatchError(
            f"append rejected: changed types {changed}, missing columns {missing}, "
            f"new columns {added} (merge_schema={merge_schema})"
        )


def append(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    merge_schema: bool = False,
    rebalance: bool = False,
) -> None:
    """Append rows, without deduplication, after checking the table's schema.

    A frame whose columns or types differ from the stored table is
    rejected rather than written; ``merge_schema`` admits new columns,
    which earlier rows then read as null.
    """
    spark = df.sparkSession
    existing = table_schema(spark, path, partition_by)
    if existing is not None:
        _check_append_schema(existing, df.schema, merge_schema)
        if not merge_schema:
            df = df.select(*existing.fieldNames())
    if partition_by:
        write_partitions(_balanced(df, partition_by, rebalance), path, partition_by, "append")
    else:
        df.write.mode("append").parquet(path)


def _location(uri: str) -> tuple[str, str, str]:
    """(scheme, authority, path) of a path or URI; a bare path is a local file."""
    parts = urlparse(uri)
    if not parts.scheme:
        return ("file", "", os.path.abspath(uri))
    return (parts.scheme, parts.netloc, parts.path.rstrip("/") or "/")


def _reads_from(df: DataFrame, path: str) -> bool:
    scheme, authority, root = _location(path)
    for f in df.inputFiles():
        s, a, p = _location(f)
        if s == scheme and (a == authority or not a or not authority) and (p == root or p.startswith(root + "/")):
            return True
    return False


def checksum(df: DataFrame) -> tuple:
    """An order-free fingerprint of a frame's rows: count and sums of a row hash.

    Equal multisets of rows give equal fingerprints; computing it is one
    pass with map-side partial sums, no shuffle of the rows themselves.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("s1"),
        F.sum((h % 1_000_003).cast("decimal(38,0)") * (h % 999_983).cast("decimal(38,0)")).alias("s2"),
    ).first()
    return (row.n, row.s1, row.s2)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = False) -> None:
    """Create or replace a table, data and schema together.

    A static overwrite deletes the target before its input is read, so a
    frame that reads from an existing target is refused instead of losing
    data.
    """
    if table_exists(df.sparkSession, path) and _reads_from(df, path):
        raise UnsafeWriteError(f"overwrite of {path} from a frame that reads it")
    if partition_by:
        write_partitions(_balanced(df, partition_by, rebalance), path, partition_by)
    else:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = (PARTITION_COL,), rebalance: bool = False
) -> None:
    """Rewrite exactly the partitions present in ``df``; leave all others as they are.

    Dynamic partition overwrite writes into a staging folder and swaps in
    only the touched partition directories at commit, so ``df`` may read
    the table it rewrites. The frame must hold every surviving row of each
    partition it touches. Without partition columns a dynamic overwrite
    would replace the whole table, so that is refused.
    """
    if not partition_by:
        raise UnsafeWriteError("replace_partitions needs a partitioned target")
    write_partitions(_balanced(df, partition_by, rebalance), path, partition_by, overwrite_mode="dynamic")


def delete_all(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Empty a table and keep its schema: a static overwrite with no rows.

    Reading it afterwards with the declared schema gives zero rows.
    """
    overwrite(spark.createDataFrame([], schema), path, partition_by)


def partitions_of(df: DataFrame, column: str = PARTITION_COL) -> list[str]:
    """The distinct values of a partition column.

    Load dates number one per day, so this list stays small however large
    the table; it feeds partition pruning through ``isin``.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def only_partitions(df: DataFrame, values: Iterable[str], column: str = PARTITION_COL) -> DataFrame:
    """Restrict a table scan to some partitions (pruned at file listing)."""
    return df.where(F.col(column).isin(list(values)))


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (PARTITION_COL,),
) -> None:
    """Idempotently name data at ``path`` as an external table ``db.table``.

    Creates the database and the table only if absent, never moves or
    copies data, and recovers partitions so every existing load date is
    visible through the name at once.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet {parts} LOCATION '{path}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def delete_partitions_before(spark: SparkSession, table: str, cutoff: str, column: str = PARTITION_COL) -> list[str]:
    """Retention: drop the partitions of a registered table older than ``cutoff``.

    Each old partition is emptied by a static partition overwrite with no
    rows, which Spark applies to that directory alone; partitions at or
    after the cut-off keep their files. Returns the dropped values.
    """
    values = [
        r[0]
        for r in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]
    dropped = []
    data_schema = T.StructType([f for f in spark.table(table).schema.fields if f.name != column])
    empty = f"_empty_{abs(hash(table)) % 10**9}"
    spark.createDataFrame([], data_schema).createOrReplaceTempView(empty)
    for spec in values:
        value = spec.split("=", 1)[1]
        if value < cutoff:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{value}') SELECT * FROM {empty}")
            dropped.append(value)
    spark.catalog.dropTempView(empty)
    if dropped:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS "
                  + ", ".join(f"PARTITION (`{column}` = '{v}')" for v in dropped))
    spark.catalog.refreshTable(table)
    return dropped


def files_per_partition(spark: SparkSession, path: str, schema: T.StructType, column: str = PARTITION_COL) -> DataFrame:
    """Number of data files and bytes per partition value, from file metadata only."""
    df = read_table(spark, path, schema)
    return (
        df.select(column, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b"))
        .distinct()
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("b").alias("bytes"))
    )


def compact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (PARTITION_COL,),
    max_files: int = 1,
) -> list[str]:
    """Rewrite the partitions holding more than ``max_files`` files into a few larger ones, row for row.

    Only those partitions are read and rewritten; REBALANCE sizes the
    output tasks by data volume per partition value. The new files are
    written to scratch first, then a dynamic overwrite swaps each partition
    in at commit: a failure there leaves a whole copy in scratch. A reader
    may see a partition missing at that moment; :func:`compact_table` has no
    such gap. Returns the compacted partition values.
    """
    column = partition_by[0]
    counts = files_per_partition(spark, path, schema, column)
    # One row per partition value: a bounded list for partition pruning.
    todo = sorted(r[0] for r in counts.where(F.col("files") > max_files).select(column).collect())
    if todo:
        table = only_partitions(read_table(spark, path, schema, partition_by), todo, column)
        staged = scratch_path(spark, "compact")
        write_partitions(_balanced(table, partition_by, rebalance=True), staged, partition_by)
        replace_partitions(read_table(spark, staged, schema, partition_by), path, partition_by)
    return todo


def compact_table(spark: SparkSession, table: str, location: str, column: str = PARTITION_COL, max_files: int = 1) -> list[str]:
    """Compact a registered table without a moment in which those who read it by name miss or double a row.

    Each partition with more than ``max_files`` files is first rewritten to a
    new folder under ``location``, and the catalog is pointed at that. Then
    the same rows replace the partition where the table lives, and the
    catalog is pointed back, so whatever writes to the table by path is seen
    by name as before. If a stop leaves partitions elsewhere, the next
    compaction brings them back. Returns the compacted partition values.
    """
    base = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type.rstrip("/")
    rows = spark.table(table)
    away = ~F.contains(F.col("f"), F.lit(f"{_location(base)[2]}/{column}="))
    files = rows.select(column, F.col("_metadata.file_path").alias("f")).distinct().groupBy(column).agg(
        F.count("*").alias("n"), F.bool_or(away).alias("away"))
    # One row per partition value.
    todo = sorted(r[0] for r in files.where((F.col("n") > max_files) | F.col("away")).select(column).collect())
    if todo:
        new = f"{location.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
        write_partitions(_balanced(only_partitions(rows, todo, column), (column,), rebalance=True), new, (column,))
        for place in (new, base):
            if place == base:
                replace_partitions(read_table(spark, new, rows.schema, (column,)), base, (column,))
            for value in todo:
                spark.sql(f"ALTER TABLE {table} PARTITION (`{column}` = '{value}') SET LOCATION '{place}/{column}={value}'")
            spark.catalog.refreshTable(table)
    return todo
