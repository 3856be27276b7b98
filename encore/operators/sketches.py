"""Approximate aggregates with bounded error and bounded memory.

* distinct listeners: HLL sketches (``hll_sketch_agg``, lgK 14, about 0.8% standard error); small
  sets stay in the sketch's exact list mode, so counts below a few hundred are exact;
* quantiles: Spark's Greenwald-Khanna ``percentile_approx`` with rank error 1/accuracy;
* heavy hitters: Misra-Gries summaries per partition (a fixed number of counters), merged by
  summing; a token's estimate undercounts it by at most N / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.records import valid_plays
from encore.session import ensure_rdd_checkpoint_dir

HLL_LG_K = 14
QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 2_000


def approx_listeners(plays: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(artist_id, approx_listeners)`` from one HLL sketch per artist, merged map-side."""
    return (
        valid_plays(plays)
        .groupBy("artist_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_listeners"))
    )


def approx_quantiles(
    values: DataFrame, column: str, quantiles: list[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``(quantile, <column>)`` rows: each value is an element of ``column`` whose rank is within
    ``n / accuracy`` of ``ceil(q * n)``."""
    picked = values.agg(
        F.percentile_approx(column, quantiles, accuracy).alias("v")
    )
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    return picked.select(F.explode(F.arrays_zip(q.alias("quantile"), F.col("v").alias(column))).alias("z")).select(
        F.col("z.quantile").alias("quantile"), F.col(f"z.{column}").alias(column)
    )


def _misra_gries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            seen = batch["word"].value_counts(dropna=True)
            total += int(seen.sum())
            summary = summary.add(seen, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {"word": summary.index.astype(object), "est": summary.values.astype("int64"), "tokens": 0}
        )
        yield pd.DataFrame({"word": [None], "est": [0], "tokens": [total]})

    return summarise


def heavy_hitters(words: DataFrame, share: float = 0.01, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Tokens holding at least ``share`` of all tokens, with approximate counts.

    Every token with count >= share * N is returned; none below share * N - N / (counters + 1);
    each ``approx_n`` is within N / (counters + 1) of the true count.
    """
    summaries = words.select("word").mapInPandas(
        _misra_gries(counters), "word string, est long, tokens long"
    )
    ensure_rdd_checkpoint_dir(words.sparkSession)
    # At most (partitions x counters) rows: small enough to materialise once and reuse.
    merged = (
        summaries.groupBy("word")
        .agg(F.sum("est").alias("est"), F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    n = merged.agg(F.sum("tokens")).first()[0] or 0
    threshold = n * share - n / (counters + 1)
    return merged.where(F.col("word").isNotNull() & (F.col("est") >= F.lit(threshold))).select(
        "word", F.col("est").alias("approx_n")
    )
