"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size`` times. Documents stand in a
line, ordered by size, and their expected copies are summed up along it. One random offset per source
shifts the line; a document enters the mix once for each integer that falls into its stretch. So a
source meets its target closely, and no document is taken more often than its expected copies rounded
up. DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (source, source_size).

    Sources in order of code points, null last, take ``weights`` in turn and split ``share`` times the
    total by them. No target passes ``most`` times its source's size; what is left over goes to the
    others by weight until none is above. The table has a row per source, so one task orders it.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", turn[(F.row_number().over(by_name) - 1) % len(weights)]).withColumn(
        "limit", F.col("source_size") * F.lit(float(most))
    )
    # Sources fill up in order of limit / weight. If those before a source are full, the others get
    # ``level`` per unit of weight; the level is right where it is highest.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def sample(
    sized: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    splits: int = 64,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times the mix takes the row) to ``sized``.

    ``sized`` has source, size and ``order`` (a number that settles the place among rows of like size);
    it is read several times, so it should be a stored table. Rows without words, and sources without
    any, are never taken. Repeated rows each have a place of their own. Reruns with one seed agree.
    ``splits`` cuts each size class of a source so that no task has to order a large source alone. Other columns stay
    as they are; any with the name of an added one are replaced.
    """
    others = [c for c in sized.columns if c not in ("source", "size", "order", "source_size", "target", "copies")]
    # Other columns travel under numbers, so that their names clash with none used here.
    sized = sized.select("source", "size", "order", *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    sources = targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    )
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * 8)).otherwise(-1)
    block = F.struct(size_class.alias("class"), F.pmod("order", F.lit(splits)).alias("part"))
    placed = sized.withColumn("block", block)
    line = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("source", "block")
        .count()
        .withColumn("before", F.coalesce(F.sum("count").over(line), F.lit(0)))
        .join(
            sources.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source"))
        )
        .select(F.struct("source", "block").alias("at"), "before", "source_size", "target")
    )
    within = Window.partitionBy("source", "block").orderBy("order", "size")
    end = F.col("before") + F.col("rank")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(end * each + offset) - F.floor((end - 1) * each + offset)
    return (
        placed.withColumn("rank", F.row_number().over(within))
        .withColumn("at", F.struct("source", "block"))
        .join(starts, "at")
        .withColumn("copies", F.when(F.col("size") > 0, crossed).otherwise(0).cast("bigint"))
        .select(
            "source", "size", "order", *[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], "source_size", "target", "copies"
        )
    )
