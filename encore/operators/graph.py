"""Graphs over listening: co-listening among popular artists, communities, centrality.

Co-listening counts are a Gram matrix ``A^T A`` of the user x artist incidence matrix restricted
to the popular artists. Instead of emitting every artist pair of every listener (quadratic in a
heavy listener's breadth), each partition accumulates its users' outer products into one dense
popular x popular count matrix with numpy, and the per-partition matrices are summed by a Spark
aggregation. The shuffle is bounded by partitions x pairs, not by listeners.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.records import valid_plays
from encore.session import ensure_rdd_checkpoint_dir

POPULAR_ARTISTS = 500
DAMPING = 0.85
RANK_TOLERANCE = 1e-12


def listener_pairs(plays: DataFrame) -> DataFrame:
    """Distinct ``(user_id, artist_id)`` with a positive play count."""
    return (
        valid_plays(plays)
        .where(F.col("play_count") > 0)
        .select("user_id", "artist_id")
        .distinct()
    )


def popular_artists(pairs: DataFrame, k: int = POPULAR_ARTISTS) -> DataFrame:
    """The ``k`` artists with most listeners (ties to the smaller id), with ``listeners`` and a
    dense ``idx`` 0..k-1. At most ``k`` rows, so it is safe to broadcast."""
    top = (
        pairs.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("listeners"))
        .orderBy(F.desc("listeners"), F.asc("artist_id"))
        .limit(k)
    )
    ensure_rdd_checkpoint_dir(pairs.sparkSession)
    top = top.checkpoint()
    by_id = Window.orderBy("artist_id")
    return top.withColumn("idx", (F.row_number().over(by_id) - 1).cast("int"))


def _gram(size: int, chunk_users: int = 4096):
    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((size, size), dtype=np.int64)
        carry = pd.DataFrame({"user_id": pd.Series(dtype="int64"), "idx": pd.Series(dtype="int32")})

        def add(rows: pd.DataFrame) -> None:
            if rows.empty:
                return
            users, u = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
            for lo in range(0, len(users), chunk_users):
                sel = (u >= lo) & (u < lo + chunk_users)
                m = np.zeros((min(chunk_users, len(users) - lo), size), dtype=np.float32)
                m[u[sel] - lo, rows["idx"].to_numpy()[sel]] = 1.0
                gram[:] += np.rint(m.T @ m).astype(np.int64)

        for batch in batches:
            rows = pd.concat([carry, batch[["user_id", "idx"]]], ignore_index=True)
            if rows.empty:
                continue
            # Rows arrive sorted by user; the last user may continue in the next batch.
            last = rows["user_id"].iloc[-1]
            done = rows["user_id"] != last
            add(rows[done])
            carry = rows[~done]
        add(carry)
        a, b = np.nonzero(np.triu(gram, k=1))
        yield pd.DataFrame({"a": a.astype("int32"), "b": b.astype("int32"), "n": gram[a, b]})

    return accumulate


def colisteners(plays: DataFrame, k: int = POPULAR_ARTISTS) -> tuple[DataFrame, DataFrame]:
    """``(artist_a, artist_b, colisteners)`` for pairs of the ``k`` most listened artists with a
    shared listener, and the popular-artist table."""
    pairs = listener_pairs(plays)
    top = popular_artists(pairs, k)
    size = max(k, 1)
    incidence = (
        pairs.join(F.broadcast(top.select("artist_id", "idx")), "artist_id", "inner")
        .select("user_id", "idx")
        .repartition("user_id")
        .sortWithinPartitions("user_id")
    )
    counts = (
        incidence.mapInPandas(_gram(size), "a int, b int, n long")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("colisteners"))
    )
    ids = top.select("idx", "artist_id", "listeners")
    named = (
        counts.join(F.broadcast(ids.select(F.col("idx").alias("a"), F.col("artist_id").alias("artist_a"))), "a")
        .join(F.broadcast(ids.select(F.col("idx").alias("b"), F.col("artist_id").alias("artist_b"))), "b")
        .select("artist_a", "artist_b", "colisteners")
    )
    return named, top


def similarity(plays: DataFrame, k: int = POPULAR_ARTISTS) -> DataFrame:
    """Cosine similarity of listener sets for co-listened pairs of popular artists."""
    pairs, top = colisteners(plays, k)
    la = F.broadcast(top.select(F.col("artist_id").alias("artist_a"), F.col("listeners").alias("la")))
    lb = F.broadcast(top.select(F.col("artist_id").alias("artist_b"), F.col("listeners").alias("lb")))
    return (
        pairs.join(la, "artist_a")
        .join(lb, "artist_b")
        .select(
            "artist_a",
            "artist_b",
            "colisteners",
            (F.col("colisteners") / F.sqrt(F.col("la").cast("double") * F.col("lb"))).alias("similarity"),
        )
    )


def colisten_rank(plays: DataFrame, k: int = POPULAR_ARTISTS, damping: float = DAMPING) -> DataFrame:
    """PageRank of the popular artists on the co-listening graph (weights = shared listeners).

    Power iteration in Spark over the edge table; the rank table has at most ``k`` rows and is
    broadcast each round. An edgeless node sends its whole rank along one edge to a sentinel and
    every node has a zero-weight self edge, so one grouped table per round holds each node's
    inflow plus the dangling mass, which a window sum over that small table spreads evenly. Each
    round is checkpointed (a short plan per round); iteration stops when the L1 change over five
    rounds is below the tolerance.
    """
    spark = plays.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    pairs, top = colisteners(plays, k)
    both = pairs.select(
        F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), F.col("colisteners").alias("w")
    ).unionByName(
        pairs.select(
            F.col("artist_b").alias("src"), F.col("artist_a").alias("dst"), F.col("colisteners").alias("w")
        )
    )
    out_weight = both.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = top.select("artist_id").checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "artist_id bigint, rank double")
    real = both.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p")
    )
    # Edgeless nodes: one edge to the sentinel (null destination) carrying all of their rank.
    to_sentinel = nodes.join(out_weight, nodes.artist_id == out_weight.src, "left_anti").select(
        F.col("artist_id").alias("src"), F.lit(None).cast("bigint").alias("dst"), F.lit(1.0).alias("p")
    )
    # Zero-weight self edges make every node a destination, so one grouped table holds them all.
    present = nodes.select(F.col("artist_id").alias("src"), F.col("artist_id").alias("dst"), F.lit(0.0).alias("p"))
    # Partitioned by destination once, so each round aggregates without another shuffle.
    edges = real.unionByName(to_sentinel).unionByName(present).repartition("dst").checkpoint()
    has_dangling = not to_sentinel.isEmpty()
    everything = Window.partitionBy()

    def step(ranks: DataFrame) -> DataFrame:
        inflow = (
            edges.join(F.broadcast(ranks.select(F.col("artist_id").alias("src"), "rank")), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        )
        if has_dangling:
            spread = F.sum(F.when(F.col("dst").isNull(), F.col("inflow")).otherwise(F.lit(0.0))).over(everything)
        else:
            spread = F.lit(0.0)
        return (
            inflow.withColumn("dangling", spread)
            .where(F.col("dst").isNotNull())
            .select(
                F.col("dst").alias("artist_id"),
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.col("inflow") + F.col("dangling") / F.lit(n))
                ).alias("rank"),
            )
        )

    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    previous = ranks
    for round_no in count(1):
        ranks = step(ranks).checkpoint()
        if round_no % 5:
            continue
        change = (
            ranks.join(previous.select("artist_id", F.col("rank").alias("old")), "artist_id")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
            .first()[0]
        )
        previous = ranks
        if change < RANK_TOLERANCE:
            break
    return ranks.select("artist_id", "rank")


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """``(at, m)``: the smallest of each node ``u`` and its neighbours ``v``.

    The key is taken through an array, so Spark does not see that this side is already partitioned by
    node. It then shuffles both sides of the join that follows, and adaptive execution can split the
    links of a hub over several tasks.
    """
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return smallest.select(F.element_at(F.array("u"), 1).alias("at"), "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    return (
        both.join(_smallest_neighbours(both), F.col("u") == F.col("at"))
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    )
    smallest = _smallest_neighbours(oriented)
    linked = oriented.join(smallest, F.col("u") == F.col("at")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    selves = smallest.select(F.col("at").alias("src"), F.col("m").alias("dst"))
    return linked.unionByName(selves).where(F.col("src") != F.col("dst")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` from every node of an undirected graph to the smallest node it can reach.

    Large-star / small-star rounds (Kiveris et al., 2014) until every component is a star: the number
    of rounds grows with the logarithm of the component size, not with its diameter, and no round
    builds more than one row per edge. ``edges`` has columns src and dst of one orderable type without
    nulls. The smallest node of a component has no row, nor has a node without neighbours. Each round
    is checkpointed once, and so are the edges, which a round reads several times.
    """
    ensure_rdd_checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        # Converged once the links form stars: every node has one link, and no link target links
        # onward. Each star is then a whole component, centred on its smallest node.
        several = (
            edges.groupBy("src").agg(F.count(F.lit(1)).alias("links")).where(F.col("links") > 1).select("src")
        )
        onward = edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src")
        if several.unionByName(onward).isEmpty():
            return edges


def _node(kind: int, column: str):
    return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))


LONG_MAX = 2**63 - 1


def _encoded_edges(pairs: DataFrame):
    """Listener-artist edges with node ids every artist orders before every listener, and a
    function mapping the final links back to ``(artist_id, component)``.

    When the id ranges allow it, nodes are plain longs (artists ``id - min_artist``, listeners
    after all artists); otherwise ``(kind, id)`` structs with artists as kind 0."""
    lo_a, hi_a, lo_u, hi_u = pairs.agg(
        F.min("artist_id"), F.max("artist_id"), F.min("user_id"), F.max("user_id")
    ).first()
    if lo_a is None:
        edges = pairs.select(_node(1, "user_id").alias("src"), _node(0, "artist_id").alias("dst"))
        return edges, lambda e: e.select(F.col("src.id").alias("artist_id"), F.col("dst.id").alias("component"))
    first_user = (hi_a - lo_a) + 1
    if first_user + (hi_u - lo_u) <= LONG_MAX:
        edges = pairs.select(
            (F.col("user_id") - F.lit(lo_u) + F.lit(first_user)).alias("src"),
            (F.col("artist_id") - F.lit(lo_a)).alias("dst"),
        )

        def decode(links: DataFrame) -> DataFrame:
            return links.where(F.col("src") < F.lit(first_user)).select(
                (F.col("src") + F.lit(lo_a)).alias("artist_id"),
                (F.col("dst") + F.lit(lo_a)).alias("component"),
            )

        return edges, decode
    edges = pairs.select(_node(1, "user_id").alias("src"), _node(0, "artist_id").alias("dst"))

    def decode_structs(links: DataFrame) -> DataFrame:
        return links.where(F.col("src.kind") == 0).select(
            F.col("src.id").alias("artist_id"), F.col("dst.id").alias("component")
        )

    return edges, decode_structs


def components(plays: DataFrame) -> DataFrame:
    """``(artist_id, component)``: the smallest artist id connected through shared listeners.

    Node ids order every artist before every listener, so each component's smallest node is its
    smallest artist.
    """
    spark = plays.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    pairs = valid_plays(plays).select("user_id", "artist_id").distinct().checkpoint()
    edges, decode = _encoded_edges(pairs)
    to_min = decode(connected(edges))
    artists = pairs.select("artist_id").distinct()
    return artists.join(to_min, "artist_id", "left").select(
        "artist_id", F.coalesce("component", "artist_id").alias("component")
    )
