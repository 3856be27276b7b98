"""Model-based listening jobs built on Spark MLlib.

* recommendations: implicit-feedback ALS on per-(listener, artist) play totals; each listener gets
  the best-scoring artists they have not played. Only artists that cannot reach a listener's
  best ``k`` are left unscored, so the result is that of scoring every pair.
* taste clusters: k-means on each listener's normalised play profile over all artists, hashed to a
  fixed number of dimensions.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.listening import known_artist_ids
from encore.operators.records import valid_plays
from encore.session import ensure_rdd_checkpoint_dir
from encore.sinks import number_sorted_rows

INT_MAX = 2**31 - 1


def _dense_ids(ids: DataFrame, column: str) -> DataFrame:
    """``(column, <column>_ix)``: the id itself when every id fits a 32-bit int, else a dense
    index numbered in a distributed way (ALS needs int ids)."""
    lo, hi = ids.agg(F.min(column), F.max(column)).first()
    if lo is None or (lo >= 0 and hi <= INT_MAX):
        return ids.select(column, F.col(column).cast("int").alias(f"{column}_ix"))
    numbered, _ = number_sorted_rows(ids.select(column).distinct().orderBy(column), "ix")
    return numbered.select(column, (F.col("ix") - 1).cast("int").alias(f"{column}_ix"))


def play_matrix(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """``(user_id, artist_id, plays)`` positive totals of valid plays of known artists."""
    per_pair = (
        valid_plays(plays)
        .where(F.col("play_count") > 0)
        .groupBy("user_id", "artist_id")
        .agg(F.sum(F.col("play_count").cast("bigint")).alias("plays"))
    )
    return per_pair.join(known_artist_ids(artists), "artist_id", "left_semi")


def recommend(
    plays: DataFrame,
    artists: DataFrame,
    k: int = 10,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    alpha: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """``(user_id, place, artist_id, score)``: each listener's ``k`` best unplayed artists."""
    spark = plays.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    matrix = play_matrix(plays, artists).checkpoint()
    users = _dense_ids(matrix.select("user_id").distinct(), "user_id")
    items = _dense_ids(matrix.select("artist_id").distinct(), "artist_id")
    ratings = (
        matrix.join(users, "user_id")
        .join(items, "artist_id")
        .select("user_id_ix", "artist_id_ix", F.log1p("plays").alias("rating"))
    )
    model = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        implicitPrefs=True,
        userCol="user_id_ix",
        itemCol="artist_id_ix",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=5,
    ).fit(ratings)
    # Every valid pair counts as played, whatever its count, so none of them is recommended.
    played_pairs = (
        valid_plays(plays)
        .select("user_id", "artist_id")
        .distinct()
        .join(users, "user_id")
        .join(items, "artist_id")
        .select("user_id_ix", "artist_id_ix")
        .checkpoint()
    )
    top = best_unplayed(model.userFactors, model.itemFactors, played_pairs, k, rank)
    return (
        top.join(users, "user_id_ix")
        .join(items, "artist_id_ix")
        .select("user_id", "place", "artist_id", "score")
    )


def _best_of(listeners: pd.DataFrame, artists: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``artists`` that each listener has not played, without those below the score already ``reached``.

    Artists are scored from the longest factors down, in growing blocks, as long as a listener's score can still rise."""
    artists = artists.sort_values(["length", "artist_id_ix"], ascending=[False, True])
    ids, lengths = artists["artist_id_ix"].to_numpy(), artists["length"].to_numpy()
    vectors, users = (np.stack(rows).astype("float64") for rows in (artists["artist"], listeners["listener"]))
    user_lengths = listeners["length"].to_numpy()
    reached = listeners["reached"].fillna(-np.inf).to_numpy(dtype="float64", copy=True)
    # Pairs already played, by the artist's position.
    known = np.concatenate([np.asarray(held, dtype="int64") for held in listeners["known"]])
    who = np.repeat(np.arange(len(users)), listeners["known"].map(len))
    by_id = np.argsort(ids)
    place = by_id[np.minimum(np.searchsorted(ids, known, sorter=by_id), len(ids) - 1)]
    who, place = who[ids[place] == known], place[ids[place] == known]
    who, place = who[order := np.argsort(place, kind="stable")], place[order]

    best, best_ids = np.full((len(users), k), -np.inf), np.full((len(users), k), INT_MAX, dtype="int64")
    start, width = 0, 500
    while start < len(ids):
        end = min(start + width, len(ids))
        # No score exceeds the product of both lengths; the margins here cover rounding.
        most = user_lengths * lengths[start] * (1 + 1e-9)
        searching = np.flatnonzero(most >= reached)
        if not len(searching):
            break
        pairs = slice(*np.searchsorted(place, [start, end]))
        step = max(1, 2_000_000 // (end - start))
        for first in range(0, len(searching), step):
            rows = searching[first : first + step]
            scores = users[rows] @ vectors[start:end].T
            row_of = np.full(len(users), -1)
            row_of[rows] = np.arange(len(rows))
            here = row_of[who[pairs]]
            scores[here[here >= 0], place[pairs][here >= 0] - start] = -np.inf
            least = reached[rows]
            new = np.isinf(least)
            if new.any() and end - start > k:
                least[new] = np.partition(scores[new], -k, axis=1)[:, -k]
            row, column = np.nonzero((scores >= (least - 1e-9 * most[rows])[:, None]) & (scores > -np.inf))
            # Summed in one order, so that equal factors give equal scores.
            exact = sum(users[rows[row], i] * vectors[start + column, i] for i in range(users.shape[1]))
            row = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
            score = np.concatenate([best[rows].ravel(), exact])
            artist = np.concatenate([best_ids[rows].ravel(), ids[start + column]])
            order = np.lexsort((artist, -score, row))
            chosen = order[np.searchsorted(row[order], np.arange(len(rows)))[:, None] + np.arange(k)]
            best[rows], best_ids[rows] = score[chosen], artist[chosen]
            reached[rows] = np.maximum(reached[rows], best[rows, -1])
        start, width = end, min(2 * width, 4000)
    row, column = np.nonzero(best > -np.inf)
    return pd.DataFrame(
        {"user_id_ix": listeners["user_id_ix"].to_numpy()[row], "artist_id_ix": best_ids[row, column], "score": best[row, column]}
    )


def best_unplayed(listeners: DataFrame, artists: DataFrame, played: DataFrame, k: int, rank: int) -> DataFrame:
    """``(user_id_ix, place, artist_id_ix, score)``: the ``k`` unplayed artists of highest score per listener.

    ``listeners`` and ``artists`` hold factors ``(id, features)``. A score is at most the product of both factors'
    lengths. So listeners first score the artists with the longest factors, and go on to the next, larger group
    only if its longest factors allow a score as high as the ``k``-th found so far. Artists left out are no better.
    Tasks pair a part of the listeners with a part of the group, and pass on their best ``k`` alone."""
    spark = artists.sparkSession
    length = F.sqrt(reduce(lambda x, y: x + y, [F.col("features")[i].cast("double") * F.col("features")[i] for i in range(rank)]))
    sized = artists.select(F.col("id").alias("artist_id_ix"), F.col("features").alias("artist"), length.alias("length")).checkpoint()
    known = played.groupBy("user_id_ix").agg(F.collect_list("artist_id_ix").alias("known"))
    everyone = (
        listeners.select(F.col("id").alias("user_id_ix"), F.col("features").alias("listener"), length.alias("length"))
        .join(known, "user_id_ix")
        .checkpoint()
    )
    order = Window.partitionBy("user_id_ix").orderBy(F.desc("score"), "artist_id_ix")
    result = "user_id_ix int, artist_id_ix int, score double"
    found = spark.createDataFrame([], result)

    def best() -> DataFrame:
        return found.withColumn("place", F.row_number().over(order).cast("int")).where(F.col("place") <= k)

    longest = math.inf
    for least in [*sized.approxQuantile("length", [1 - 1 / 64, 1 - 1 / 16, 1 - 1 / 4], 0.001), 0.0]:
        group = sized.where((F.col("length") < longest) & (F.col("length") >= least))
        reached = best().where(F.col("place") == k).select("user_id_ix", F.col("score").alias("reached"))
        can_rise = F.col("reached").isNull() | (F.col("length") * longest * (1 + 1e-9) >= F.col("reached"))
        searching = everyone.join(reached, "user_id_ix", "left").where(can_rise).checkpoint()
        longest = least
        users, held = searching.count(), group.count()
        if not users or not held:
            continue
        # As few copies of both sides as give every core some tasks of bounded size.
        tasks = 4 * spark.sparkContext.defaultParallelism
        parts = max(math.ceil(users / 100_000), min(tasks, math.ceil(math.sqrt(tasks * users / held))))
        cuts = max(math.ceil(held / 200_000), math.ceil(tasks / parts))

        def dealt(rows: DataFrame, own: str, shares: int, others: int) -> DataFrame:
            """Each row in one of ``shares``, with every one of the ``others``."""
            share, other = ("part", "cut") if own == "user_id_ix" else ("cut", "part")
            placed = rows.withColumn(share, F.pmod(F.xxhash64(own), F.lit(shares)))
            copies = placed.withColumn(other, F.expr(f"explode(sequence(0L, {others - 1}L))"))
            return copies.repartition(parts * cuts, "part", "cut").groupBy("part", "cut")

        def search(some_listeners: pd.DataFrame, some_artists: pd.DataFrame) -> pd.DataFrame:
            if some_listeners.empty or some_artists.empty:
                return pd.DataFrame({"user_id_ix": [], "artist_id_ix": [], "score": []})
            return _best_of(some_listeners, some_artists, k)

        pairs = dealt(searching, "user_id_ix", parts, cuts).cogroup(dealt(group, "artist_id_ix", cuts, parts))
        found = found.unionByName(pairs.applyInPandas(search, result).checkpoint())
    return best()


def taste_clusters(plays: DataFrame, clusters: int = 8, slots: int = 4096, seed: int = 42) -> DataFrame:
    """``(user_id, cluster, distance)``: k-means cluster of each listener's normalised log-play profile
    over all artists, and the distance to its centre.

    Artists are hashed to ``slots`` dimensions, so profiles are sparse vectors of bounded size whatever
    the number of artists, and listeners of rare artists have one too."""
    ensure_rdd_checkpoint_dir(plays.sparkSession)
    weights = (
        valid_plays(plays)
        .where(F.col("play_count") > 0)
        .groupBy("user_id", "artist_id")
        .agg(F.log1p(F.sum(F.col("play_count").cast("bigint"))).alias("weight"))
        .groupBy("user_id", F.pmod(F.xxhash64("artist_id"), F.lit(slots)).cast("int").alias("slot"))
        .agg(F.sum("weight").alias("weight"))
    )
    profiles = weights.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("slots"))
    vector = F.udf(lambda held: Vectors.sparse(slots, [s.slot for s in held], [s.weight for s in held]), VectorUDT())
    vectors = (
        Normalizer(inputCol="raw", outputCol="features")
        .transform(profiles.select("user_id", vector("slots").alias("raw")))
        .select("user_id", "features")
        .checkpoint()
    )
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = [Vectors.dense(c) for c in model.clusterCenters()]
    distance = F.udf(lambda v, cluster: float(v.squared_distance(centres[cluster])) ** 0.5, "double")
    return model.transform(vectors).select(
        "user_id", F.col("cluster").cast("int").alias("cluster"), distance("features", "cluster").alias("distance")
    )
