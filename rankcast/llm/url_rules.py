"""Allow and block rules for urls, found by a sorted sweep over reversed hosts.

With its labels reversed, a host is a prefix of all its subdomains:
``example.com`` becomes ``com.example.`` and ``www.example.com`` becomes
``com.example.www.``. A rule for a host then covers one interval of the sorted
keys, and intervals either nest or lie apart. Urls and rules are sorted
together over the cluster, and each task sweeps its range once with a stack of
the rules that are active there. Neither side is ever held as a whole, and the
urls of a very frequent host are spread over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EVENT = ["part", "key", "is_url", "page_id", "host", "path", "rule", "verdict"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot; empty for an empty host."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class ActiveRules:
    """The rules of all hosts that the sweep is inside of, the innermost host last."""

    def __init__(self) -> None:
        self.part: int | None = None
        self.hosts: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []

    def move_to(self, part: int, key: str) -> None:
        if part != self.part:
            self.part, self.hosts = part, []
        while self.hosts and not key.startswith(self.hosts[-1][0]):
            self.hosts.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.hosts or self.hosts[-1][0] != key:
            self.hosts.append((key, {}, set()))
        _, rules, lengths = self.hosts[-1]
        lengths.add(len(path))
        rules[path] = min((rule, verdict), rules.get(path, (rule, verdict)), key=lambda r: (r[1] != "block", r))

    def judge(self, path: str) -> tuple[str | None, str | None]:
        for _, rules, lengths in reversed(self.hosts):
            for length in sorted(lengths, reverse=True):
                if length <= len(path) and path[:length] in rules:
                    return rules[path[:length]]
        return None, None


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each url of the sorted rows with the rule that decides on it."""
    active = ActiveRules()
    last, found = None, (None, None)
    for batch in batches:
        rules, verdicts = [], []
        for part, key, is_url, path, rule, verdict in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "is_url", "path", "rule", "verdict")), strict=True):
            if not is_url:
                active.move_to(part, key)
                active.add(key, path, rule, verdict)
                last = None
                continue
            if (part, key, path) != last:
                active.move_to(part, key)
                last, found = (part, key, path), active.judge(path)
            rules.append(found[0])
            verdicts.append(found[1])
        urls = batch.filter(batch.column("is_url"))
        yield pa.RecordBatch.from_arrays([*(urls.column(c) for c in ("page_id", "host", "path")), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rule and verdict for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``rule``, a host with or without a path (``example.com/en/``),
    and ``verdict``, ``allow`` or ``block``. A rule fits its host and all
    subdomains if the url's path starts with the rule's; without a path it fits
    any, and without a host every host. Of several, the one with the longest
    host decides, then the one with the longest path, then a block. Urls that no
    rule fits get the verdict ``otherwise`` and a null rule. A url that is null
    or has no ``://`` has an empty host and path. Repeated rows and rows with a
    null ``page_id`` are judged like others; null rules are left out.
    """
    named = rules.where("rule is not null and verdict is not null").select(F.col("rule").cast("string"), F.col("verdict").cast("string")).distinct()
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    starts = named.select(host_key(host).alias("key"), F.lit(False).alias("is_url"), F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), host.alias("host"), F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"), "rule", "verdict")
    url = F.col("url").cast("string")
    none = F.lit(None).cast("string")
    urls = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    urls = urls.select(host_key(F.col("host")).alias("key"), F.lit(True).alias("is_url"), "page_id", "host", "path", none.alias("rule"), none.alias("verdict"))
    order = ["key", "is_url", "path", F.xxhash64("page_id")]
    ranges = urls.union(starts).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranges = written(ranges.select(EVENT), "url-ranges")
    # Rules that began in an earlier range and still hold at the start of this one: those of the first host and its parents.
    first = ranges.groupBy("part").agg(F.min("key").alias("first"))
    parents = F.expr("transform(sequence(0, size(split(first, '[.]')) - 1), n -> if(n = 0, '', concat(substring_index(first, '.', n), '.')))")
    held = first.select("part", F.explode(parents).alias("key")).join(starts, "key").select(EVENT)
    swept = ranges.union(held).repartition("part").sortWithinPartitions("part", "key", "is_url", "path")
    kind = pages.schema["page_id"].dataType.simpleString()
    found = swept.mapInArrow(sweep, f"page_id {kind}, host string, path string, rule string, verdict string")
    return found.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
