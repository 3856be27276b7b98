"""One artist from directory ids that share a name: merged ids, names, listeners and plays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import name_key
from encore.operators.graph import connected
from encore.operators.records import valid_artists, valid_plays


def named_keys(artists: DataFrame) -> DataFrame:
    """Distinct ``(artist_id, artist_name, name_key)`` of the complete directory rows."""
    return valid_artists(artists).select("artist_id", "artist_name").distinct().withColumn("name_key", name_key("artist_name"))


def merged_ids(keyed: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(merged_id, artist_id)``: every id of ``keyed`` and the smallest id that shared names lead to from it.

    Ids with a name key in common are linked through the smallest of them, so a key of many ids gives one link for
    each, not one for each pair. An empty key links nothing. ``keep(rows, name)`` writes rows and reads them back: the
    join below then shuffles both its sides, and adaptive execution can split a key that very many ids share."""
    linking = keyed.where("name_key != ''")
    smallest = keep(linking.groupBy("name_key").agg(F.min("artist_id").alias("dst")), "smallest_ids")
    links = connected(linking.join(smallest, "name_key").select(F.col("artist_id").alias("src"), "dst"))
    return (
        keyed.select(F.col("artist_id").alias("merged_id"))
        .distinct()
        .join(links.withColumnRenamed("src", "merged_id"), "merged_id", "left")
        .select("merged_id", F.coalesce("dst", "merged_id").alias("artist_id"))
    )


def artist_master(keyed: DataFrame, merged: DataFrame, plays: DataFrame) -> DataFrame:
    """``(artist_id, artist_name, artist_ids, listeners, total_plays)``: one row for each artist of ``merged``.

    The name is the artist's shortest, ties to the first by code point; names of blanks alone serve only where there
    is no other. Plays are those of all the artist's ids, and 0 without any."""
    name = F.struct((F.col("name_key") == "").alias("blank"), F.char_length("artist_name").alias("length"), "artist_name")
    named = keyed.withColumnRenamed("artist_id", "merged_id").join(merged, "merged_id").groupBy("artist_id").agg(
        F.min(name)["artist_name"].alias("artist_name"), F.array_sort(F.collect_set("merged_id")).alias("artist_ids")
    )
    played = (
        valid_plays(plays)
        .select("user_id", F.col("artist_id").alias("merged_id"), F.col("play_count").cast("bigint").alias("plays"))
        .join(merged, "merged_id")
        .groupBy("artist_id")
        .agg(F.countDistinct("user_id").alias("listeners"), F.sum("plays").alias("total_plays"))
    )
    return named.join(played, "artist_id", "left").fillna(0, ["listeners", "total_plays"]).select(
        "artist_id", "artist_name", "artist_ids", "listeners", "total_plays"
    )
