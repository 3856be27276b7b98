"""Association rules: what members who play some artists also play.

Sets of artists are counted over blocks of members (Savasere, Omiecinski and Navathe, 1995). A set that enough of all
members play is played by as large a share of the members of some block. So each block finds the sets that are frequent
in it, and a second pass counts those in all blocks. No member's artists are ever paired with each other as rows: what
a block sends on grows with the frequent sets, however much one member plays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.records import valid_plays

#: Members whose baskets are searched together.
BLOCK = 10_000
#: Sets that are counted in one go.
SETS = 10_000


def baskets(plays: DataFrame) -> DataFrame:
    """``(user_id, artist_id)``: the artists that each member played at least once."""
    return valid_plays(plays).where("play_count > 0").select("user_id", "artist_id").distinct()


def _members_by_artist(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    """The artists of a block in order, the members that play each of them as bits, and the number of members."""
    users, member = np.unique(np.asarray(rows.column("user_id")), return_inverse=True)
    artists, artist = np.unique(np.asarray(rows.column("artist_id")), return_inverse=True)
    plays = np.zeros((len(artists), -(-len(users) // 64) * 64), dtype=bool)
    plays[artist, member] = True
    return artists, np.packbits(plays, axis=1).view(np.uint64), len(users)


def _members(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _frequent_in_block(support_pct: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs ``(a, b, b)`` and triples ``(a, b, c)``, in order, that enough members of a block play."""

    def search(rows: pa.Table) -> pa.Table:
        artists, bits, members = _members_by_artist(rows)

        def frequent(found: np.ndarray) -> np.ndarray:
            return np.flatnonzero(_members(found) * 100 >= members * support_pct)

        partners = [a + 1 + frequent(bits[a + 1 :] & bits[a]) for a in range(len(artists))]
        sets = [np.zeros((3, 0), dtype=np.int64)]
        for a, later in enumerate(partners):
            for b in later.tolist():
                third = np.intersect1d(later, partners[b], assume_unique=True)
                third = np.append(third[frequent(bits[third] & (bits[a] & bits[b]))], b)
                sets.append(np.stack([np.full(len(third), a), np.full(len(third), b), third]))
        return pa.table(dict(zip("abc", artists[np.concatenate(sets, axis=1)], strict=True)))

    return search


def _count_in_block(rows: pa.Table, sets: pa.Table) -> pa.Table:
    """The members of a block that play each of ``sets``, where there are any."""
    wanted = np.stack([np.asarray(sets.column(name), dtype=np.int64) for name in "abc"])
    artists, bits, _ = _members_by_artist(rows)
    at = np.searchsorted(artists, wanted)
    known = (np.append(artists, 0)[at] == wanted).all(axis=0) & (at < len(artists)).all(axis=0)
    wanted, at = wanted[:, known], at[:, known]
    parts = [at[:, i : i + SETS] for i in range(0, at.shape[1], SETS)]
    n = np.concatenate([np.zeros(0, dtype=np.int64), *(_members(bits[a] & bits[b] & bits[c]) for a, b, c in parts)])
    return pa.table(dict(zip("abc", wanted[:, n > 0], strict=True)) | {"n": n[n > 0]})


def association_rules(
    baskets: DataFrame, keep: Callable[[DataFrame, str], DataFrame], support_pct: int = 1, confidence_pct: int = 30
) -> DataFrame:
    """Rules from one or two artists to another, with ``members``, ``confidence`` and ``lift``.

    A set of artists can only be frequent if all its subsets are, so baskets are first cut down to frequent artists.
    There are at most ``100 / support_pct`` times as many of those as artists in the mean basket, which bounds the
    memory that a block of members takes. ``keep(rows, name)`` writes rows that several steps read and returns them."""
    members_total = baskets.select("user_id").distinct().count()
    frequent = F.col("members") * 100 >= members_total * support_pct
    blocks = members_total // BLOCK + 1

    singles = keep(baskets.groupBy("artist_id").agg(F.count(F.lit(1)).alias("members")).where(frequent), "singles")
    held = keep(
        baskets.join(singles.select("artist_id"), "artist_id", "left_semi").select(
            F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block"), "user_id", "artist_id"
        ),
        "held",
    )
    found = held.groupBy("block").applyInArrow(_frequent_in_block(support_pct), "a bigint, b bigint, c bigint").distinct()
    everywhere = found.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    counts = held.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(
        _count_in_block, "a bigint, b bigint, c bigint, n bigint"
    )
    sets = keep(counts.groupBy("a", "b", "c").agg(F.sum("n").alias("members")).where(frequent), "sets")
    pairs, triples = sets.where("b = c").drop("c"), sets.where("b < c")

    def rules(sets: DataFrame, one: str, other: str, suggested: str) -> DataFrame:
        return sets.select(
            F.col(one).alias("artist_a"), F.col(other).alias("artist_b"), F.col(suggested).alias("suggested_id"), "members"
        )

    given = singles.select(F.col("artist_id").alias("artist_a"), F.col("artist_id").alias("artist_b"), F.col("members").alias("given"))
    given_pairs = pairs.select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), F.col("members").alias("given"))
    suggested = singles.select(F.col("artist_id").alias("suggested_id"), F.col("members").alias("suggested"))
    candidates = (
        rules(pairs, "a", "a", "b")
        .unionByName(rules(pairs, "b", "b", "a"))
        .unionByName(rules(triples, "a", "b", "c"))
        .unionByName(rules(triples, "a", "c", "b"))
        .unionByName(rules(triples, "b", "c", "a"))
    )
    return (
        candidates.join(given.unionByName(given_pairs), ["artist_a", "artist_b"])
        .where(F.col("members") * 100 >= F.col("given") * confidence_pct)
        .join(suggested, "suggested_id")
        .withColumn("confidence", F.col("members") / F.col("given"))
        .withColumn("lift", F.col("confidence") / (F.col("suggested") / F.lit(members_total)))
        .select("artist_a", "artist_b", "suggested_id", "members", "confidence", "lift")
    )
