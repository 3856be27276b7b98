"""Listening analytics: plays joined to the artist directory, totals, rankings and profiles.

Semantics:

* plays with a null user, artist or count and artists with a null id or name are dropped first;
* the artist join is an inner equi-join that does not deduplicate the directory: an id with ``m``
  valid rows counts each of its plays ``m`` times (and the ranking joins the directory twice);
* sums are 64-bit.

Plans aggregate before they join wherever the multiplicity allows it: per-artist sums are reduced
map-side and only then meet the directory, so hot artists never concentrate raw plays in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.records import valid_artists, valid_plays


def artist_multiplicity(artists: DataFrame) -> DataFrame:
    """``(artist_id, m)``: how many valid directory rows each id has."""
    return valid_artists(artists).groupBy("artist_id").agg(F.count(F.lit(1)).alias("m"))


def known_artist_ids(artists: DataFrame) -> DataFrame:
    """Distinct ids with at least one valid directory row."""
    return valid_artists(artists).select("artist_id").distinct()


def enriched_plays(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Each valid play once per valid directory row of its artist, with that row's name."""
    names = valid_artists(artists)
    return valid_plays(plays).join(names, "artist_id", "inner").select(
        "user_id", "artist_id", "play_count", "artist_name"
    )


def user_totals(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """``(user_id, total_plays)`` over the enriched plays: each play weighs its artist's ``m``."""
    m = artist_multiplicity(artists)
    return (
        valid_plays(plays)
        .join(m, "artist_id", "inner")
        .groupBy("user_id")
        .agg(F.sum(F.col("play_count").cast("bigint") * F.col("m")).alias("total_plays"))
    )


def plays_per_artist(plays: DataFrame) -> DataFrame:
    """``(artist_id, plays, play_rows)`` over valid plays, reduced map-side before any shuffle."""
    return (
        valid_plays(plays)
        .groupBy("artist_id")
        .agg(
            F.sum(F.col("play_count").cast("bigint")).alias("plays"),
            F.count(F.lit(1)).alias("play_rows"),
        )
    )


def artist_totals(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """``(artist_id, total_plays)``: the enriched plays summed per artist id, which equals the
    artist's plain sum times its directory multiplicity."""
    return (
        plays_per_artist(plays)
        .join(artist_multiplicity(artists), "artist_id", "inner")
        .select("artist_id", (F.col("plays") * F.col("m")).alias("total_plays"))
    )


def artist_ranking(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """``(artist_name, total_plays)`` ordered by total descending, then name by code point.

    The totals meet the directory a second time, so an id with ``m`` rows gives ``m`` ranking rows.
    """
    totals = artist_totals(plays, artists)
    return (
        totals.join(valid_artists(artists), "artist_id", "inner")
        .select("artist_name", "total_plays")
        .orderBy(F.desc("total_plays"), F.asc("artist_name"))
    )


def pair_totals(plays: DataFrame) -> DataFrame:
    """``(user_id, artist_id, total_plays, play_rows, distinct_counts)`` over valid plays."""
    return (
        valid_plays(plays)
        .groupBy("user_id", "artist_id")
        .agg(
            F.sum(F.col("play_count").cast("bigint")).alias("total_plays"),
            F.count(F.lit(1)).alias("play_rows"),
            F.countDistinct("play_count").alias("distinct_counts"),
        )
    )


def duplicate_pairs(plays: DataFrame) -> DataFrame:
    """Listener-artist pairs reported on two or more valid rows."""
    return (
        pair_totals(plays)
        .where(F.col("play_rows") >= 2)
        .select(
            "user_id",
            "artist_id",
            F.col("play_rows").alias("rows"),
            "distinct_counts",
            "total_plays",
        )
    )


def duplicate_artist_ids(artists: DataFrame) -> DataFrame:
    """Ids held by two or more valid directory rows, with their distinct names sorted."""
    return (
        valid_artists(artists)
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("artist_name")).alias("names"),
        )
        .where(F.col("rows") >= 2)
    )


def orphan_plays(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Per artist id of a valid play without any valid directory row: rows, listeners, plays."""
    # Summed up before the join, so the plays of a popular artist never meet in one task.
    totals = valid_plays(plays).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("play_rows"),
        F.countDistinct("user_id").alias("listeners"),
        F.sum(F.col("play_count").cast("bigint")).alias("total_plays"),
    )
    return totals.join(known_artist_ids(artists), "artist_id", "left_anti")


def artist_reach(plays: DataFrame) -> DataFrame:
    """Per artist id of valid plays: distinct listeners, rows and total plays."""
    return (
        valid_plays(plays)
        .groupBy("artist_id")
        .agg(
            F.countDistinct("user_id").alias("listeners"),
            F.count(F.lit(1)).alias("play_rows"),
            F.sum(F.col("play_count").cast("bigint")).alias("total_plays"),
        )
    )


def user_top_artists(plays: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played known artists (total desc, artist id asc).

    Plays are first reduced to one row per (user, artist); the known-artist test is a semi-join, so
    directory duplicates multiply nothing, and the per-user ranking is a group limit that Spark
    applies before and after the shuffle.
    """
    per_pair = (
        valid_plays(plays)
        .groupBy("user_id", "artist_id")
        .agg(F.sum(F.col("play_count").cast("bigint")).alias("total_plays"))
    )
    known = per_pair.join(known_artist_ids(artists), "artist_id", "left_semi")
    order = Window.partitionBy("user_id").orderBy(F.desc("total_plays"), F.asc("artist_id"))
    return (
        known.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k)
        .select("user_id", F.col("place").cast("int").alias("place"), "artist_id", "total_plays")
    )


def listening_profile(plays: DataFrame) -> DataFrame:
    """Per listener: total plays, rows, distinct artists, favourite artist and its share."""
    per_pair = (
        valid_plays(plays)
        .groupBy("user_id", "artist_id")
        .agg(
            F.sum(F.col("play_count").cast("bigint")).alias("plays"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    # The favourite is the largest per-artist sum, ties to the smaller id: max over (sum, -id).
    best = F.max(F.struct(F.col("plays"), (-F.col("artist_id")).alias("neg_id")))
    agg = per_pair.groupBy("user_id").agg(
        F.sum("plays").alias("total_plays"),
        F.sum("rows").alias("play_rows"),
        F.count(F.lit(1)).alias("distinct_artists"),
        best.alias("best"),
    )
    return agg.select(
        "user_id",
        "total_plays",
        "play_rows",
        "distinct_artists",
        (-F.col("best.neg_id")).alias("top_artist_id"),
        F.when(
            F.col("total_plays") > 0, F.col("best.plays").cast("double") / F.col("total_plays")
        ).alias("top_artist_share"),
    )


def user_play_sums(plays: DataFrame) -> DataFrame:
    """``(user_id, total_plays)`` over valid plays, the directory not consulted."""
    return (
        valid_plays(plays)
        .groupBy("user_id")
        .agg(F.sum(F.col("play_count").cast("bigint")).alias("total_plays"))
    )


def total_digits(total: str = "total_plays"):
    """Decimal digits of a positive total, 0 for zero or less."""
    return F.when(F.col(total) > 0, F.length(F.col(total).cast("string"))).otherwise(F.lit(0))


def user_total_distribution(plays: DataFrame) -> DataFrame:
    """Listeners and their plays per order of magnitude of the listener's total."""
    return (
        user_play_sums(plays)
        .withColumn("digits", total_digits().cast("int"))
        .groupBy("digits")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("total_plays").alias("total_plays"))
    )
