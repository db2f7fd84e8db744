"""URL filtering by a sort-merge range join between URLs and host/path rules.

Hosts are keyed by their labels in reverse, so that a host and all of its
subdomains form one interval of the key order.  Every task sorts its own URLs
by that key and sweeps them together with the sorted rules, keeping a stack of
the rules whose interval is open.  Nothing is shuffled.  The rules are a list
that the caller holds in memory already; it travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths there that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for NULL or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse, each ended by a dot: ``a.example.org`` gives ``org.example.a.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenHost:
    """Rules of one host: the interval's key prefix and the verdicts by path."""

    def __init__(self, key: str):
        self.key = key
        self.by_path: dict[str, Rule] = {}
        self.lengths: list[int] = []

    def add(self, rule: Rule) -> None:
        self.by_path.setdefault(rule.path, rule)
        self.lengths = sorted(set(map(len, self.by_path)), reverse=True)

    def longest(self, path: str) -> Rule | None:
        return next((self.by_path[path[:n]] for n in self.lengths if path[:n] in self.by_path), None)


def _intervals(rules: list[Rule]) -> list[_OpenHost]:
    hosts: dict[str, _OpenHost] = {}
    for rule in rules:
        key = ".".join(reversed(rule.host.split("."))) + "."
        hosts.setdefault(key, _OpenHost(key)).add(rule)
    return [hosts[key] for key in sorted(hosts, key=str.encode)]


def sweep(urls: Iterator[tuple[str, str]], rules: list[Rule]) -> Iterator[Rule | None]:
    """The longest rule that fits each (host key, path); the keys must come in byte order."""
    waiting = iter(_intervals(rules))
    coming = next(waiting, None)
    stack: list[_OpenHost] = []
    for key, path in urls:
        while coming and coming.key.encode() <= key.encode():
            while stack and not coming.key.startswith(stack[-1].key):
                stack.pop()
            stack.append(coming)
            coming = next(waiting, None)
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        fitting = filter(None, (host.longest(path) for host in reversed(stack)))
        yield max(fitting, key=lambda rule: len(rule.text), default=None)


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = ALLOW, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row (page_id, url, host, path, rule, verdict) per row of ``pages``.

    The longest fitting rule decides; of two equally long ones, that of the
    longer host; of two verdicts for the same host and path, the first listed.
    Without a fitting rule, ``rule`` is NULL and ``verdict`` the default.
    """
    keyed = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    ).withColumn("key", host_key(F.col("host")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def urls() -> Iterator[tuple[str, str]]:
            for batch in filter(len, batches):
                held.append(batch)
                yield from zip(batch.column("key").to_pylist(), batch.column("path").to_pylist())

        found: list[Rule | None] = []
        for rule in sweep(urls(), rules):
            found.append(rule)
            if len(found) == held[0].num_rows:
                batch = held.pop(0)
                columns = [batch.column(i) for i in range(4)]
                columns += [pa.array([r and r.text for r in found], pa.string()), pa.array([r.verdict if r else default for r in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "host", "path", "rule", "verdict"])
                found = []

    schema = keyed.drop("key").schema.add("rule", "string").add("verdict", "string")
    return keyed.sortWithinPartitions("key").mapInArrow(judge, schema)
