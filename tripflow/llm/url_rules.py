"""Allow and block rules for pages by host and path, joined as ranges.

A host's labels written from the last to the first make a key under which a
domain and all its subdomains are one interval.  Pages and rules are dealt out
by ranges of that key and sorted; one sweep over each range keeps the rules
whose interval is open on a stack and reads each page's rules off it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\x01"  # after each label; lower than any character kept in a key


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    labels = F.reverse(F.split(F.translate(host, "\x00\x01\x02", "\x03\x03\x03"), r"\."))
    return F.concat(F.array_join(labels, END), F.lit(END))


def _bounds(keyed: DataFrame, parts: int, most: int = 4096) -> list[str]:
    """Keys that cut the rows into about ``parts`` even ranges, from at most ``most`` rows picked by hash."""
    draw = F.xxhash64("page_id", "key")
    picked = keyed.groupBy(F.pmod(draw, F.lit(most)).alias("cell")).agg(F.min(F.struct(draw.alias("draw"), "key")).alias("row"))
    keys = sorted(row.key for row in picked.select("row.key").collect())
    return [keys[len(keys) * i // parts] for i in range(1, parts)] if keys else []


def _ranges(bounds: list[str]):
    """For each key the first and last range it may lie in; a key that fills several ranges may use them all."""
    cuts = np.array([bound.encode() for bound in bounds], dtype=object)

    @F.pandas_udf("first int, last int")
    def ranges(keys: pd.Series) -> pd.DataFrame:
        encoded = np.array([key.encode() for key in keys], dtype=object)
        return pd.DataFrame({"first": np.searchsorted(cuts, encoded, "left"), "last": np.searchsorted(cuts, encoded, "right")})

    return ranges


class Sweep:
    """Rules whose host interval holds the current key, outermost first."""

    def __init__(self) -> None:
        self.part = None
        self.open: list[tuple[str, str, dict[str, str]]] = []  # key prefix, host, verdict by path

    def move(self, part: int, key: str) -> None:
        if part != self.part:
            self.part, self.open = part, []
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self.open or self.open[-1][0] != key or self.open[-1][1] != host:
            self.open.append((key, host, {}))
        paths = self.open[-1][2]
        paths[path] = min(paths.get(path, verdict), verdict)

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        best, verdict = None, None
        for _, domain, paths in self.open:
            if host != domain and not host.endswith("." + domain):
                continue
            for size in {len(start) for start in paths}:
                start = path[:size]
                if start in paths and len(start) == size and len(domain) + size >= len(best or ""):
                    best, verdict = domain + start, paths[start]
        return best, verdict


def apply_rules(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, the rule that decided and its verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains when the path of
    the url starts with its own; of several the longest text wins, of those the longest host, and of equal rules the first
    verdict in order.  Pages without a fitting rule get ``otherwise`` and a null rule.  Null urls
    have an empty host and path.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = keyed.withColumn("key", host_key(F.col("host")))
    ranges = _ranges(_bounds(keyed, parts))
    spread = F.pmod(F.xxhash64("page_id", "path"), F.col("r.last") - F.col("r.first") + 1)
    page_rows = keyed.withColumn("r", ranges("key")).select(
        (F.col("r.first") + spread).cast("int").alias("part"), "key", F.lit(1).alias("kind"),
        "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"),
    )
    last_key = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("\x02"))
    rule_rows = (
        rules.where("host is not null and path is not null and verdict is not null")
        .withColumn("key", host_key(F.col("host")))
        .select("*", ranges("key").alias("r"), ranges(last_key).alias("s"))
        .select(
            F.explode(F.sequence("r.first", "s.last")).alias("part"), "key", F.lit(0).alias("kind"),
            F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", "verdict",
        )
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Sweep()
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in ("part", "key", "kind", "host", "path", "verdict")}
            found = []
            for part, key, kind, host, path, verdict in zip(*columns.values()):
                state.move(part, key)
                if kind:
                    found.append(state.longest(host, path))
                else:
                    state.add(key, host, path, verdict)
            of_page = pa.compute.filter(batch, pa.compute.equal(batch.column("kind"), 1))
            yield pa.RecordBatch.from_arrays(
                [
                    *(of_page.column(name) for name in ("page_id", "host", "path")),
                    pa.array([rule for rule, _ in found], pa.string()),
                    pa.array([verdict or otherwise for _, verdict in found], pa.string()),
                ],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    page_type = pages.schema["page_id"].dataType.simpleString()
    return (
        page_rows.unionByName(rule_rows)
        .repartition(parts, "part")
        .sortWithinPartitions("part", "key", "kind", "host")
        .mapInArrow(sweep, f"page_id {page_type}, host string, path string, rule string, verdict string")
    )
