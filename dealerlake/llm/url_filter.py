"""Allow and block rules for URLs, applied by a sorted sweep.

A host read from its end ("org/example/blog/") puts a domain directly before
all its subdomains, so a rule's host is an interval of sorted hosts.  Pages
and rules are dealt to parts of this order; each part is swept once, with a
stack of the rules whose intervals are open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LAST = chr(0x10FFFF)
_EVENT = "part int, key string, is_page boolean, id long, host string, path string, rule string, verdict string"
_EVENT_SCHEMA = pa.schema([("part", pa.int32()), ("key", pa.string()), ("is_page", pa.bool_()), ("id", pa.int64()), *((c, pa.string()) for c in ("host", "path", "rule", "verdict"))])


def host_of(url: Column) -> Column:
    """Lower-cased host; empty for null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a slash."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def boundaries(keys: DataFrame, parts: int, per_part: int = 40) -> list[str]:
    """Keys that cut the order into about equal parts, from a sample of at most ``parts * per_part`` rows.

    They only balance the work: any boundaries give the same result.
    """
    sample = keys.select(F.substring("key", 1, 200).alias("key")).orderBy(F.xxhash64("key", "id")).limit(parts * per_part).toLocalIterator()
    ordered = sorted(r.key for r in sample)
    return [ordered[len(ordered) * i // parts] for i in range(1, parts)] if ordered else []


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rule and verdict for each page: (id, host, path, rule, verdict).

    ``rules`` has host, path and verdict.  A rule fits a URL whose host is the
    rule's or a subdomain of it and whose path starts with the rule's path; the longest
    fitting rule wins, the one with the longer host if two are equally long, and the last verdict by name if a rule has
    several.  URLs that no rule fits, null ones among them, get ``otherwise``.
    """
    url = F.col(url_col).cast("string")
    visits = pages.select(F.col(id_col).cast("long").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    visits = visits.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\0"), F.col("path")))
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = spark.sparkContext.broadcast(boundaries(visits, parts))

    def place_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A page goes to the part of its key; a key so common that it spans parts is spread over them."""
        for batch in batches:
            found = []
            for i, key in enumerate(batch.column(3).to_pylist()):
                lo, hi = bisect_left(cuts.value, key), bisect_right(cuts.value, key)
                found.append(lo + i % (hi - lo + 1))
            n = len(batch)
            empty = pa.nulls(n, pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column(3), pa.array([True] * n), *batch.columns[:3], empty, empty], schema=_EVENT_SCHEMA)

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A rule goes to every part that its interval touches: one, unless a boundary lies within its host."""
        for batch in batches:
            rows = [
                dict(r, part=part, is_page=False, rule=r["host"] + r["path"])
                for r in batch.to_pylist() for part in range(bisect_left(cuts.value, r["key"]), bisect_right(cuts.value, r["key"] + _LAST) + 1)
            ]
            yield pa.RecordBatch.from_pylist(rows, _EVENT_SCHEMA)

    named = rules.where("host is not null and host <> '' and verdict is not null").select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    events = visits.mapInArrow(place_pages, _EVENT).union(named.withColumn("key", host_key(F.col("host"))).mapInArrow(place_rules, _EVENT))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, active = None, []
        for batch in batches:
            rows = []
            for event in zip(*(c.to_pylist() for c in batch.columns)):
                if event[0] != part:
                    part, active = event[0], []
                key = event[1]
                while active and not key.startswith(active[-1][0]):
                    active.pop()
                _, _, is_page, page, host, path, rule, verdict = event
                if is_page:
                    fits = [(len(r), len(k), v, r) for k, p, r, v in active if path.startswith(p)]
                    *_, verdict, rule = max(fits, default=(otherwise, None))
                    rows.append((page, host, path, rule, verdict))
                else:
                    active.append((key, path, rule, verdict))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (pa.int64(), *[pa.string()] * 4))], ["id", "host", "path", "rule", "verdict"])

    return events.repartition(parts, "part").sortWithinPartitions("part", "key", "is_page").mapInArrow(sweep, "id long, host string, path string, rule string, verdict string")
