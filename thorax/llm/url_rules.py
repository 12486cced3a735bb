"""Judging urls by nested host and path rules with a sorted sweep."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thorax.session import ship_package, stored

CLOSE, OPEN, URL = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (letters A-Z lower-cased) and path of a url; both are empty if it is
    null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """Labels from right to left, each followed by a dot: ``a.example.net``
    gives ``net.example.a.``, so that a host and its subdomains share a prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id",
               default: str = "allow") -> DataFrame:
    """Give every row the longest rule that fits its url, and its verdict.

    ``rules`` has ``rule``, a host and a path such as ``example.net/en/``, and
    ``verdict``. A rule fits its host and all subdomains where the url's path
    starts with the rule's; without a fitting rule the verdict is ``default``.
    Returns ``id_col, host, path, rule, verdict`` for every row, repeated rows
    and null urls included. Rules without a slash get an empty path, null rules
    are ignored, and of equally long rules the first in text order wins.

    A rule is the interval of all reversed hosts that start with its own. Urls
    and the two ends of every interval are sorted together over the cluster, and
    one pass over each partition keeps the stack of intervals that are open. The
    stack at the start of a partition follows from the ends in the partitions
    before it, so rules are never copied to all tasks, and equal hosts may
    spread over several partitions.
    """
    ship_package(pages.sparkSession)
    host, path = url_parts(F.col(url_col))
    urls = pages.select(reversed_host(host).alias("key"), F.lit(URL).alias("kind"), F.col(id_col).alias("id"),
                        host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
                        F.lit(None).cast("string").alias("verdict"))
    parts = rules.where("rule IS NOT NULL").select(
        "rule", "verdict", F.substring_index("rule", "/", 1).alias("host")).distinct()
    prefix = reversed_host(F.col("host"))
    ends = parts.select(
        F.explode(F.array(F.struct(prefix.alias("key"), F.lit(OPEN).alias("kind")),
                          # '/' follows '.', so this key is beyond all that start with the prefix
                          F.struct(F.regexp_replace(prefix, "\\.$", "/").alias("key"), F.lit(CLOSE).alias("kind")))
                  ).alias("end"),
        "host", F.expr("substring(rule, length(host) + 1)").alias("path"), "rule", "verdict")
    ends = ends.select("end.key", "end.kind", F.lit(None).cast("bigint").alias("id"), "host", "path", "rule", "verdict")
    events = stored(urls.unionByName(ends).repartitionByRange("key", "kind", "id", "rule")
                    .sortWithinPartitions("key", "kind", "id", "rule"))

    def left_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closed, opened = 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["kind"] == OPEN:
                    opened.append({k: row[k] for k in ("path", "rule", "verdict")})
                elif opened:
                    opened.pop()
                else:
                    closed += 1
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "closed": closed, "opened": opened}], change_schema)

    rule_type = pa.struct([("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])
    change_schema = pa.schema([("part", pa.int32()), ("closed", pa.int32()), ("opened", pa.list_(rule_type))])
    changes = events.where(F.col("kind") < URL).mapInArrow(
        left_open, "part int, closed int, opened array<struct<path: string, rule: string, verdict: string>>")
    stack: list[dict] = []
    open_at: dict[int, list[dict]] = {}
    for change in sorted(changes.collect(), key=lambda r: r["part"]):
        open_at[change["part"]] = stack
        stack = stack[:len(stack) - change["closed"]] + [r.asDict() for r in change["opened"]]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active = list(open_at.get(TaskContext.get().partitionId(), ()))
        for batch in batches:
            rows: list[list] = [[] for _ in range(5)]
            for row in batch.to_pylist():
                if row["kind"] == CLOSE:
                    active.pop()
                elif row["kind"] == OPEN:
                    active.append(row)
                else:
                    fits = [r for r in active if row["path"].startswith(r["path"])]
                    best = min(fits, key=lambda r: (-len(r["rule"]), r["rule"]), default=None)
                    judged = (best["rule"], best["verdict"]) if best else (None, default)
                    for column, value in zip(rows, (row["id"], row["host"], row["path"], *judged)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, [pa.int64()] + [pa.string()] * 4)],
                [id_col, "host", "path", "rule", "verdict"])

    return events.mapInArrow(sweep, f"`{id_col}` bigint, host string, path string, rule string, verdict string")
