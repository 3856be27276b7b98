"""Allow and block rules for urls by a sort-merge range join.

A host with its labels reversed is a key that begins with the key of every domain above it, so a rule
covers an interval of the sorted urls. Urls are cut into ranges of about equal size, rules go to each
range that their interval meets, and every task sweeps over one sorted range with a stack of the rules
whose intervals are open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Urls looked at to choose where ranges begin, for each range. They steer the balance, not the result.
SAMPLED_PER_RANGE = 40
_LABEL_END = "\x00"
_AFTER_ALL = "\U0010ffff"


def host_of(url: str | Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str | Column) -> Column:
    """Labels in reverse order, each closed by a NUL: ``com.example.www.`` for www.example.com."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _LABEL_END), F.lit(_LABEL_END))


class _Open:
    """Rules of one domain by path, while the sweep is inside its interval."""

    def __init__(self, key: str) -> None:
        self.key = key
        self.by_path: dict[str, tuple[int, int, bool, str, str]] = {}
        self.lengths: list[int] = []

    def add(self, path: str, rule: str, verdict: str) -> None:
        # The longest rule wins, of equally long ones that for the longer host, then blocking.
        rank = (len(rule), len(self.key), verdict == BLOCK, rule, verdict)
        self.by_path[path] = max(rank, self.by_path.get(path, rank))
        if len(path) not in self.lengths:
            self.lengths.append(len(path))

    def best(self, path: str):
        fits = (self.by_path.get(path[:n]) for n in self.lengths if n <= len(path))
        return max((rank for rank in fits if rank), default=None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by range and key, rules before the urls of the same key."""
    stack: list[_Open] = []
    place = None
    for batch in batches:
        rules: list[str | None] = []
        verdicts: list[str | None] = []
        urls: list[int] = []
        columns = (batch.column(c).to_pylist() for c in ("range", "key", "path", "rule", "verdict"))
        for i, (at, key, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
            if at != place:
                stack, place = [], at
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1].key != key:
                    stack.append(_Open(key))
                stack[-1].add(path, rule, verdict)
                continue
            winner = max((rank for rank in (open_.best(path) for open_ in stack) if rank), default=None)
            urls.append(i)
            rules.append(winner[3] if winner else None)
            verdicts.append(winner[4] if winner else None)
        yield pa.record_batch(
            [batch.column("url").take(pa.array(urls, pa.int64())), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=["url", "rule", "verdict"],
        )


def _range_of(bounds: list[str]):
    """Ranges for a span of keys. Of the ranges that a frequent key fills alone, a number picks one."""

    def find(low: pa.Array, high: pa.Array, pick: pa.Array) -> pa.Array:
        out = []
        for a, b, n in zip(low.to_pylist(), high.to_pylist(), pick.to_pylist(), strict=True):
            first, last = bisect_left(bounds, a), bisect_right(bounds, b)
            out.append([first, last] if n is None else [first + n % (last - first + 1)] * 2)
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(find, "array<int>")


def judge(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (url).

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all subdomains if
    the url's path begins with the rule's. The longest rule that fits decides, else ``default``, with a
    null ``rule``. A url that is null or has no ``://`` has an empty host and path, which only a rule
    for the empty host would fit. Rules with a null are left out. Repeated rows each get their verdict.
    Columns of ``pages`` with the names of the added ones are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict")
    urls = pages.select(F.struct("*").alias("page"), host_of("url").alias("host"), path_of("url").alias("path"))
    urls = urls.select("page", "host", "path", F.concat(host_key("host"), "path").alias("key"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows whose hash is low enough are a random sample, of about the same size for any number of rows.
    share = min(1.0, n * SAMPLED_PER_RANGE / max(1, pages.count()))
    picked = urls.where(F.pmod(F.xxhash64("page"), F.lit(1 << 40)) < int(share * (1 << 40))).select("key")
    sample = sorted(row["key"] for row in picked.collect())
    bounds = [sample[i * len(sample) // n] for i in range(1, n)] if sample else []
    range_of = _range_of(bounds)
    number = F.pmod(F.xxhash64("page"), F.lit(1 << 30))
    url_rows = urls.select(
        range_of("key", "key", number)[0].alias("range"),
        "key",
        "path",
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"),
        F.struct("page", "host", "path").alias("url"),
    )
    first = host_key("host")
    rule_rows = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(
            first.alias("key"),
            "path",
            F.concat("host", "path").alias("rule"),
            "verdict",
            range_of(first, F.concat(first, F.lit(_AFTER_ALL)), F.lit(None).cast("bigint")).alias("span"),
        )
        .select(
            F.explode(F.sequence(F.col("span")[0], F.col("span")[1])).alias("range"),
            "key",
            "path",
            "rule",
            "verdict",
            F.lit(None).cast(url_rows.schema["url"].dataType).alias("url"),
        )
    )
    kind = url_rows.schema["url"].dataType.simpleString()
    judged = (
        url_rows.unionByName(rule_rows)
        .repartition(n, "range")
        .sortWithinPartitions("range", "key", F.asc_nulls_last("rule"))
        .mapInArrow(_sweep, f"url {kind}, rule string, verdict string")
    )
    return judged.select(
        *[F.col("url.page").getField(c).alias(c) for c in pages.columns],
        F.col("url.host").alias("host"),
        F.col("url.path").alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
