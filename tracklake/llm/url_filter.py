"""Allowing and blocking pages by url rules.

Rules are kept as a sorted array of 64-bit digests of their hosts, written
once to the shared checkpoint folder and memory-mapped by every Python
worker, so the workers of a machine share one copy and a list of many
millions of rules costs little memory. Hosts and their parent domains are
looked up by vectorised binary search; a hit counts only after the stored
strings themselves agree.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.llm.text import lower_ascii
from tracklake.session import scratch_path

# Verdict, host, path: a rule covers its host, all subdomains, and the paths that start with its own.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text)


def digest_file(rules: Sequence[tuple[str, str, str]]) -> bytes:
    """The rules as one array of (host digest, place in the strings, length), sorted by digest, and the strings.

    Layout: number of rules, the array, then ``host/path`` strings each led
    by ``+`` for allow or ``-`` for block. Rules of one host stand together,
    the longest path first.
    """
    ordered = sorted(set(rules), key=lambda r: (digest(r[1]), r[1], -len(r[2]), r[2], r[0]))
    texts = [(("+" if verdict == "allow" else "-") + host + path).encode() for verdict, host, path in ordered]
    table = np.zeros((len(ordered), 4), dtype=np.uint64)
    table[:, 0] = [digest(host) for _, host, _ in ordered]
    table[:, 2] = [len(t) for t in texts]
    table[:, 1] = np.cumsum(table[:, 2], dtype=np.uint64) - table[:, 2]
    table[:, 3] = [len(host.encode()) for _, host, _ in ordered]
    out = io.BytesIO()
    out.write(np.uint64(len(ordered)).tobytes() + table.tobytes() + b"".join(texts))
    return out.getvalue()


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Write bytes to the shared checkpoint folder and have every executor fetch them; returns the name to open."""
    folder = scratch_path(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{folder.rsplit('/', 1)[-1]}.bin")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


class RuleFile:
    """A memory-mapped digest file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        n = int(data[:8].view(np.uint64)[0])
        self.table = data[8:8 + 32 * n].view(np.uint64).reshape(n, 4)
        self.strings = data[8 + 32 * n:]
        self.digests = self.table[:, 0]
        self.longest_host = int(self.table[:, 3].max()) if n else 0

    def longest(self, host: str, path: str, first: int, last: int) -> str | None:
        """Of the rules first to last, the longest that really has this host and fits the path."""
        for place, length, host_length in self.table[first:last, 1:].tolist():
            text = self.strings[place:place + length].tobytes().decode()
            own_host = text[1:].encode()[:host_length].decode()
            if own_host == host and path.startswith(text[1 + len(own_host):]):
                return text
        return None


def judge_hosts(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Adds the rule that decides each (host, path), led by + or -, or null."""
    rules = RuleFile(SparkFiles.get(name))
    for batch in batches:
        hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
        domains, owners = [], []
        for row, host in enumerate(hosts):
            # Longer domains than any rule's can't match, so they aren't cut out of a long host.
            spare = len(host) - rules.longest_host
            at = 0 if spare <= 0 else host.find(".", spare - 1) + 1 or -1
            while at >= 0 and host:
                domains.append(host[at:])
                owners.append(row)
                at = host.find(".", at) + 1 or -1
        keys = np.fromiter(map(digest, domains), dtype=np.uint64, count=len(domains))
        first = np.searchsorted(rules.digests, keys, "left")
        last = np.searchsorted(rules.digests, keys, "right")
        found: list[str | None] = [None] * len(hosts)
        for k in np.flatnonzero(last > first).tolist():
            row = owners[k]
            text = rules.longest(domains[k], paths[row], int(first[k]), int(last[k]))
            if text and (found[row] is None or len(text) > len(found[row])):
                found[row] = text
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "found"])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, otherwise: str = "allow") -> DataFrame:
    """Each page's host and path, the longest rule that fits, and the verdict.

    The host stands after the first ``://``, with A-Z lower-cased; the path
    follows up to ``?`` or ``#``. A null url, or one without ``://``, has an
    empty host and path, so no rule fits it. Pages without a rule get the
    verdict ``otherwise``. Repeated rows are judged alike; columns other
    than page_id and url are not read.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    name = share_file(pages.sparkSession, digest_file(rules), "url-rules")
    judged = parts.mapInArrow(lambda batches: judge_hosts(batches, name), T.StructType([*parts.schema, T.StructField("found", T.StringType())]))
    verdict = F.when(F.col("found").startswith("+"), "allow").when(F.col("found").startswith("-"), "block")
    return judged.select("page_id", "host", "path", F.substring("found", 2, 2**31 - 1).alias("rule"),
                         F.coalesce(verdict, F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"))
