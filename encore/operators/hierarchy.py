"""The category tree: parent links, ancestor closure, rollups and cycles.

A link runs from a category record's id to its parent when the parent is itself a record id. The
closure is built breadth first: each round extends only the pairs found in the previous round by
one link and keeps those not seen before, so a pair's distance is its fewest links and cycles stop
the search instead of looping. Every round's new pairs are checkpointed to the shared checkpoint
folder, which keeps lineage flat and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.catalogue import category_records, goods_records, records_by_id, whole_number
from encore.session import ensure_rdd_checkpoint_dir


def parent_links(categories: DataFrame) -> DataFrame:
    """Distinct ``(category_id, parent_id)`` links whose parent is a record id."""
    records = category_records(categories)
    ids = records.select(F.col("category_id").alias("parent_id")).distinct()
    return (
        records.select("category_id", "parent_id")
        .distinct()
        .join(ids, "parent_id", "left_semi")
        .select("category_id", "parent_id")
    )


def ancestry(categories: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(category_id, ancestor_id, distance)`` for every ancestor reachable by one or more links."""
    spark = categories.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    links = parent_links(categories).checkpoint()
    step = links.select(F.col("category_id").alias("via"), F.col("parent_id").alias("next_id"))
    frontier = links.select(
        "category_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("distance")
    )
    found = frontier
    distance = 1
    while max_rounds is None or distance < max_rounds:
        distance += 1
        extended = (
            frontier.join(step, frontier.ancestor_id == step.via)
            .select("category_id", F.col("next_id").alias("ancestor_id"))
            .distinct()
            .join(found.select("category_id", "ancestor_id"), ["category_id", "ancestor_id"], "left_anti")
            .withColumn("distance", F.lit(distance))
            .checkpoint()
        )
        if extended.isEmpty():
            break
        found = found.unionByName(extended).checkpoint()
        frontier = extended
    return found.select("category_id", "ancestor_id", F.col("distance").cast("int").alias("distance"))


def parent_cycles(categories: DataFrame) -> DataFrame:
    """Categories that reach themselves, with the fewest links that do so."""
    return (
        ancestry(categories)
        .where(F.col("category_id") == F.col("ancestor_id"))
        .select("category_id", F.col("distance").alias("cycle_length"))
    )


def with_descendants(categories: DataFrame) -> DataFrame:
    """``(category_id, member_id)``: each category with itself and every category below it, once each."""
    below = ancestry(categories).select(
        F.col("ancestor_id").alias("category_id"), F.col("category_id").alias("member_id")
    )
    itself = category_records(categories).select("category_id", F.col("category_id").alias("member_id"))
    return below.unionByName(itself).distinct()


def rollup_counts(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category id: goods keyed to it and goods keyed to it or any of its descendants."""
    ids = category_records(categories).select("category_id").distinct()
    direct = (
        goods_records(goods)
        .groupBy(F.col("grade_two_id").alias("member_id"))
        .agg(F.count(F.lit(1)).alias("goods"))
    )
    totals = (
        with_descendants(categories).join(direct, "member_id", "inner")
        .groupBy("category_id")
        .agg(F.sum("goods").alias("total_goods"))
    )
    own = direct.select(F.col("member_id").alias("category_id"), F.col("goods").alias("direct_goods"))
    return (
        ids.join(own, "category_id", "left")
        .join(totals, "category_id", "left")
        .select(
            "category_id",
            F.coalesce("direct_goods", F.lit(0)).cast("bigint").alias("direct_goods"),
            F.coalesce("total_goods", F.lit(0)).cast("bigint").alias("total_goods"),
        )
    )


def bestsellers(goods: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """``(category_id, place, goods_id, name, sales)``: the ``k`` best-selling goods of each category and all below it.

    Goods whose records contradict each other are left out, and so are those without a positive whole number of sales.
    Equal sales are ordered by goods id. A goods record names one category, so what isn't among the first ``k`` there
    can't be among them further up: only ``k`` goods of each category climb the tree, however many it has."""

    def first(rows: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("sales"), "goods_id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)

    sold = (
        records_by_id(goods)
        .where("lowest = highest")
        .select(F.col("lowest.grade_two_id").alias("member_id"), "goods_id", "lowest.name", whole_number("lowest.sales").alias("sales"))
        .where("sales > 0")
    )
    climbing = with_descendants(categories).join(first(sold, "member_id").drop("place"), "member_id")
    return first(climbing, "category_id").select("category_id", "place", "goods_id", "name", "sales")


def level_mismatches(categories: DataFrame) -> DataFrame:
    """Category records whose declared level disagrees with their place in the tree.

    The depth of a category is one more than its farthest ancestor's distance (1 for a root or a
    category whose parent names no record). One row per distinct ``(category_id, level)`` with an
    issue: ``cycle`` when the category reaches a parent cycle (depth undefined, null),
    ``level_not_numeric`` when the blank-trimmed level is not ASCII digits, else
    ``level_mismatch`` when the level differs from the depth.
    """
    records = category_records(categories).select("category_id", "level").distinct()
    closure = ancestry(categories)
    looping = closure.where(F.col("category_id") == F.col("ancestor_id")).select(
        F.col("category_id").alias("ancestor_id")
    ).distinct()
    cyclic = (
        closure.join(looping, "ancestor_id", "left_semi").select("category_id").distinct()
        .withColumn("cyclic", F.lit(True))
    )
    depth = closure.groupBy("category_id").agg((F.max("distance") + 1).alias("depth"))
    trimmed = F.trim(F.col("level"))
    declared = F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("int"))
    joined = records.join(depth, "category_id", "left").join(cyclic, "category_id", "left")
    depth_value = F.when(F.col("cyclic").isNull(), F.coalesce("depth", F.lit(1)))
    issue = (
        F.when(F.col("cyclic"), F.lit("cycle"))
        .when(declared.isNull(), F.lit("level_not_numeric"))
        .when(declared != depth_value, F.lit("level_mismatch"))
    )
    return (
        joined.select(
            "category_id", "level", depth_value.cast("int").alias("depth"), issue.alias("issue")
        )
        .where(F.col("issue").isNotNull())
    )
