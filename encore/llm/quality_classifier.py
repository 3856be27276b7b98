"""Hierarchical empirical Bayes quality classifier.

A document's own evidence is the log-likelihood ratio of its pattern, estimated from labelled documents. The pattern
holds warning signs, such as many symbols or repeated lines, and how far the words themselves are those of good or of
bad documents. Word weights come from one half of the labelled documents and patterns are judged on the other half, so
that words seen once do not count as proof. Its site adds a prior: the share of good documents under its path, shrunk toward
that of its host, which is shrunk toward the whole corpus. Sparse sites thus lean on the levels above
them. Everything is estimated by grouped aggregation over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.measures import measures
from encore.llm.words import lower_cased, slices, words_of

#: Warning signs, as SQL conditions over the measurements ``m``. A document's pattern is the set it shows.
SIGNS = [
    "10 * m.n_symbols > m.n_words",
    "100 * m.n_capitals > 30 * m.n_letters",
    "100 * m.n_repeat_words > 40 * m.n_words",
    "100 * m.n_dup_lines > 40 * m.n_lines",
    "100 * m.n_stutters > 15 * m.n_words",
    "100 * m.n_distinct_words < 40 * m.n_words",
]
#: Mean weight of a document's words, as log-likelihood ratio, that separates the levels of the pattern.
WORD_LEVELS = (-1.0, -0.3, 0.3)
PATTERNS = 2 ** len(SIGNS) * (len(WORD_LEVELS) + 1)
#: Words share this many weights by their hash.
WEIGHTS = 2**16
#: Labelled documents that word weights are estimated from, about; a random sample where there are more.
WORD_SAMPLE = 200_000
#: Labelled documents that a pattern's prior guess, the product of the rates of its signs and level, counts for.
GUESS_WEIGHT = 1.0
#: Documents that the level above counts for in a site's share of good documents.
SITE_WEIGHT = 20.0


@dataclass(frozen=True)
class Evidence:
    """``ratios[p]``: log-likelihood ratio of pattern ``p``; ``good``: share of good documents."""

    ratios: tuple[float, ...]
    good: float


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the weight number of each distinct word of each text, A-Z lower-cased."""
    w = lower_cased(words_of(texts))
    keys = w.rows * WEIGHTS + (w.hashes() % np.uint64(WEIGHTS)).astype(np.int64)
    return np.divmod(np.unique(keys), WEIGHTS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Good and bad documents with each word, for all rows of a task."""
    counts = np.zeros((2, WEIGHTS), dtype=np.int64)
    for batch in batches:
        for part in slices(batch):
            text, bucket = _buckets(part.column("text"))
            good = np.asarray(part.column("good").cast(pa.int8()))[text]
            np.add.at(counts, (good, bucket), 1)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(held), *map(pa.array, counts[:, held])], names=["bucket", "bad", "good"])


def _verdicts(labels: DataFrame) -> DataFrame:
    """``(doc_id, good)`` of labelled documents."""
    known = labels.where("doc_id is not null and quality is not null")
    return known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))


def _for_words() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(2)) == 0


def word_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of the words of ``docs`` (doc_id, text), by the number of their hash.

    They come from half of the labelled documents, ``WORD_SAMPLE`` at most but for chance. Rare words weigh little."""
    judged = _verdicts(labels).where(_for_words())
    share = min(1.0, WORD_SAMPLE / max(1, judged.count()))
    sample = judged.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample has a fixed size, so its ids go to the texts, not the texts to the ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good")
    counts = texts.mapInArrow(_count_words, "bucket bigint, bad bigint, good bigint").groupBy("bucket")
    bad, good = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for row in counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect():  # WEIGHTS at most
        bad[row.bucket], good[row.bucket] = row.bad, row.good
    n_bad, n_good = (max(1.0, float(n)) for n in (bad.max(), good.max()))
    # Each class has one more document for every word, in which the word is as frequent as overall.
    overall = (bad + good + 1e-9) / (n_bad + n_good)
    return np.log(((good + 2 * overall) / (n_good + 2)) / ((bad + 2 * overall) / (n_bad + 2))).astype(np.float32)


def _word_level(weights: np.ndarray, text: Column) -> Column:
    """0 for the words of bad documents, up to ``len(WORD_LEVELS)`` for those of good ones."""

    def run(texts: pa.Array) -> pa.Array:
        levels = []
        for part in slices(pa.record_batch([texts], names=["text"])):
            row, bucket = _buckets(part.column(0))
            n = np.bincount(row, minlength=len(part))
            mean = np.bincount(row, weights=weights[bucket], minlength=len(part)) / np.maximum(n, 1)
            levels.append(np.searchsorted(WORD_LEVELS, mean))
        return pa.array(np.concatenate(levels) if levels else [], pa.int32())

    return F.arrow_udf(run, "int")(text)


def with_pattern(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "pattern") -> DataFrame:
    """Add each document's pattern, a number under ``PATTERNS``: its warning signs and the level of its words.

    A document without text has no signs and middling words."""
    column = F.col(f"`{text}`")
    row = docs.select(F.struct("*").alias("doc"), measures(column).alias("m"), _word_level(weights, column).alias("level"))
    pattern = F.col("level") * 2 ** len(SIGNS)
    for bit, sign in enumerate(SIGNS):
        pattern = pattern + F.when(F.expr(sign), F.lit(1 << bit)).otherwise(0)
    return row.select("doc", pattern.alias(name)).select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns if c != name], name
    )


def fit(patterns: DataFrame, labels: DataFrame) -> Evidence:
    """Estimate the evidence from ``patterns`` (doc_id, pattern) and ``labels`` (doc_id, quality 0 or 1).

    Labels without an id or quality are left out; several labels of one document count by their mean,
    a mean of one half as good. The half of them that gave the word weights has no say here. Without labels of either kind no pattern speaks for or against a text.
    """
    judged = _verdicts(labels).where(~_for_words())
    counts = patterns.select("doc_id", "pattern").join(judged, "doc_id").groupBy("pattern", "good").count()
    seen = {(row["pattern"], row["good"]): row["count"] for row in counts.collect()}  # 2 * PATTERNS at most

    def shares(good: bool) -> list[float]:
        total = sum(n for (_, g), n in seen.items() if g == good)
        rates = [
            (sum(n for (p, g), n in seen.items() if g == good and p >> bit & 1) + 0.5) / (total + 1)
            for bit in range(len(SIGNS))
        ]
        levels = [
            (sum(n for (p, g), n in seen.items() if g == good and p >> len(SIGNS) == level) + 0.5) / (total + 2)
            for level in range(len(WORD_LEVELS) + 1)
        ]
        guess = [
            levels[p >> len(SIGNS)] * math.prod(r if p >> bit & 1 else 1 - r for bit, r in enumerate(rates))
            for p in range(PATTERNS)
        ]
        return [
            (seen.get((p, good), 0) + GUESS_WEIGHT * guess[p]) / (total + GUESS_WEIGHT) for p in range(PATTERNS)
        ]

    n_good = sum(n for (_, g), n in seen.items() if g)
    ratios = tuple(math.log(g / b) for g, b in zip(shares(True), shares(False), strict=True))
    return Evidence(ratios, (n_good + 1) / (sum(seen.values()) + 2))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def classify(
    docs: DataFrame, evidence: Evidence, host: str = "source", path: str = "lang", counted: DataFrame | None = None
) -> DataFrame:
    """Add ``quality`` (probability that a document is good) and ``kept`` (one half or more).

    ``docs`` has a column ``pattern``; ``counted`` may name a stored table of the same rows without the
    texts, from which sites are counted. ``host`` and ``path`` name the two levels of a site; documents
    without one form a site of their own. A document does not count in its own prior. Repeated rows
    each count.
    """
    base = math.log(evidence.good / (1 - evidence.good))
    ratios = F.array(*[F.lit(r) for r in evidence.ratios])
    likely = F.array(*[F.lit(1 / (1 + math.exp(-r - base))) for r in evidence.ratios])
    sites = (
        (docs if counted is None else counted).groupBy(F.col(host).alias("site_host"), F.col(path).alias("site_path"), "pattern")
        .count()
        .groupBy("site_host", "site_path")
        .agg(F.sum("count").alias("path_n"), F.sum(F.col("count") * likely[F.col("pattern")]).alias("path_good"))
    )
    hosts = sites.groupBy(F.col("site_host").alias("h")).agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    sites = sites.join(hosts, F.col("h").eqNullSafe(F.col("site_host"))).select(
        "site_host", "site_path", F.struct("path_n", "path_good", "host_n", "host_good").alias("site")
    )
    own = likely[F.col("doc.pattern")]
    of_host = (F.col("site.host_good") - own + SITE_WEIGHT * evidence.good) / (F.col("site.host_n") - 1 + SITE_WEIGHT)
    of_path = (F.col("site.path_good") - own + SITE_WEIGHT * of_host) / (F.col("site.path_n") - 1 + SITE_WEIGHT)
    score = ratios[F.col("doc.pattern")] + _logit(of_path)
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(
            sites,
            F.col(f"doc.{host}").eqNullSafe(F.col("site_host")) & F.col(f"doc.{path}").eqNullSafe(F.col("site_path")),
        )
        .select(
            *[F.col(f"doc.{c}") for c in docs.columns if c not in ("quality", "kept")],
            (1 / (1 + F.exp(-score))).alias("quality"),
            (score >= 0).alias("kept"),
        )
    )
