"""Approximate, graph, name and model jobs checked against exact plain-Python results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.functions.names import name_key_text
from encore.plans import insights as plans
from tests import brute


@pytest.fixture(scope="module")
def plays(odd_dir):
    return [
        r for r in brute.load(odd_dir, "artist_plays")
        if r["user_id"] is not None and r["artist_id"] is not None and r["play_count"] is not None
    ]


@pytest.fixture(scope="module")
def popular(plays):
    listeners = defaultdict(set)
    for r in plays:
        if r["play_count"] > 0:
            listeners[r["artist_id"]].add(r["user_id"])
    ranked = sorted(listeners, key=lambda a: (-len(listeners[a]), a))[:500]
    return {a: listeners[a] for a in ranked}


def test_approx_listeners_within_five_percent(spark, odd_dir, plays):
    exact = defaultdict(set)
    for r in plays:
        exact[r["artist_id"]].add(r["user_id"])
    got = {r.artist_id: r.approx_listeners for r in plans.artist_listener_counts_approx(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for a, users in exact.items():
        assert abs(got[a] - len(users)) <= 0.05 * len(users)


def test_quantiles_have_bounded_rank_error(spark, odd_dir, plays):
    totals = Counter()
    for r in plays:
        totals[r["user_id"]] += r["play_count"]
    values = sorted(totals.values())
    u = len(values)
    got = {r.quantile: r.total_plays for r in plans.user_total_quantiles_approx(spark, odd_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, f"{v} is not a per-user total"
        target = math.ceil(q * u)
        assert min(abs(p - target) for p in positions) <= 0.001 * u + 1e-9


def test_heavy_hitters_bounds(spark, odd_dir):
    counts = Counter()
    for r in brute.load(odd_dir, "socket_lines"):
        counts.update(brute.jvm_split(r["line"]))
    n = sum(counts.values())
    got = {r.word: r.approx_n for r in plans.token_heavy_hitters_approx(spark, odd_dir).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.009 * n:
            assert w not in got
    for w, a in got.items():
        assert abs(a - counts[w]) <= 0.001 * n


def test_colisteners_and_similarity(spark, odd_dir, popular):
    want = {}
    ids = sorted(popular)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(popular[a] & popular[b])
            if shared:
                want[(a, b)] = (shared, shared / math.sqrt(len(popular[a]) * len(popular[b])))
    got = {(r.artist_a, r.artist_b): (r.colisteners, r.similarity)
           for r in plans.artist_similarity_scores(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        assert got[k][0] == n and abs(got[k][1] - s) < 1e-12
    pairs = {(r.artist_a, r.artist_b): r.colisteners for r in plans.artist_pair_colisteners(spark, odd_dir).collect()}
    assert pairs == {k: v[0] for k, v in want.items()}


def test_colisten_rank_matches_dense_solution(spark, odd_dir, popular):
    ids = sorted(popular)
    index = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(popular[a] & popular[b])
            w[index[a], index[b]] = w[index[b], index[a]] = shared
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            m[:, u] = w[u, :] / out[u]
        else:
            m[:, u] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {row.artist_id: row.rank for row in plans.artist_colisten_rank(spark, odd_dir).collect()}
    assert set(got) == set(ids)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a in ids:
        assert abs(got[a] - r[index[a]]) < 1e-10


def test_components_match_union_find(spark, odd_dir, plays):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in plays:
        a, b = find(("u", r["user_id"])), find(("a", r["artist_id"]))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for r in plays:
        groups[find(("a", r["artist_id"]))].append(r["artist_id"])
    want = {}
    for members in groups.values():
        low = min(members)
        for m in members:
            want[m] = low
    got = {r.artist_id: r.component for r in plans.listening_components(spark, odd_dir).collect()}
    assert got == want


def test_name_variants(spark, odd_dir):
    keyed = defaultdict(set)
    for r in brute.load(odd_dir, "artist_names"):
        if r["artist_id"] is None or r["artist_name"] is None:
            continue
        key = name_key_text(r["artist_name"])
        if key:
            keyed[key].add(r["artist_id"])
    want = {k: sorted(v) for k, v in keyed.items() if len(v) >= 2}
    got = {r.name_key: list(r.artist_ids) for r in plans.artist_name_variants(spark, odd_dir).collect()}
    assert got == want


def test_name_key_laws():
    assert name_key_text("  The  Beatles ") == name_key_text("the beatles")
    assert name_key_text("Caf\u00e9") == name_key_text("Cafe\u0301")
    assert name_key_text("STRASSE") == name_key_text("straße")
    assert name_key_text("a-b") != name_key_text("a b")


def test_recommendations_are_unplayed_known_artists(spark, odd_dir, plays):
    known = {r["artist_id"] for r in brute.load(odd_dir, "artist_names")
             if r["artist_id"] is not None and r["artist_name"] is not None}
    played = defaultdict(set)
    for r in plays:
        played[r["user_id"]].add(r["artist_id"])
    rows = plans.artist_recommendations(spark, odd_dir).collect()
    per_user = defaultdict(list)
    for r in rows:
        per_user[r.user_id].append((r.place, r.artist_id, r.score))
        assert r.artist_id in known
        assert r.artist_id not in played[r.user_id]
    for recs in per_user.values():
        places = sorted(p for p, _, _ in recs)
        assert places == list(range(1, len(places) + 1)) and len(places) <= 10
        scores = [s for _, _, s in sorted(recs)]
        assert scores == sorted(scores, reverse=True)


def test_taste_clusters_assign_every_listener(spark, odd_dir, plays):
    users = {r["user_id"] for r in plays if r["play_count"] > 0}
    rows = plans.listener_taste_clusters(spark, odd_dir).collect()
    assert {r.user_id for r in rows} == users
    assert all(0 <= r.cluster < 8 and r.distance >= 0 for r in rows)


def test_recommendations_recover_held_out_artists(spark, odd_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from encore.operators.models import recommend

    plays = spark.read.parquet(f"{odd_dir}/artist_plays.parquet")
    artists = spark.read.parquet(f"{odd_dir}/artist_names.parquet")
    known = artists.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select("artist_id").distinct()
    pairs = (
        plays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull() & (F.col("play_count") > 0))
        .join(known, "artist_id", "left_semi")
        .select("user_id", "artist_id")
        .distinct()
    )
    by_user = Window.partitionBy("user_id").orderBy(F.xxhash64("user_id", "artist_id"))
    ranked = pairs.withColumn("r", F.row_number().over(by_user)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    hidden = ranked.where((F.col("n") >= 5) & (F.col("r") == 1)).select("user_id", "artist_id")
    train = plays.join(hidden, ["user_id", "artist_id"], "left_anti")
    recs = recommend(train, artists)
    users = hidden.count()
    hits = recs.join(hidden, ["user_id", "artist_id"]).count()
    catalogue = known.count()
    chance = 10 / catalogue
    assert users > 100
    assert hits / users > 5 * chance


def test_best_unplayed_artists_equal_those_of_all_pairs(spark):
    import numpy as np

    from encore.operators.models import best_unplayed

    chance, rank, k = np.random.default_rng(5), 6, 10
    artists = chance.normal(size=(3000, rank)).astype("float32")
    listeners = chance.normal(size=(40, rank)).astype("float32")
    scores = listeners.astype("float64") @ artists.T.astype("float64")
    # Each listener has played the five artists that suit them best, and the first one all but four.
    played = {(u, int(a)) for u in range(40) for a in np.argsort(-scores[u])[:5]} | {(0, a) for a in range(2996)}
    tables = [
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(t)], "id int, features array<float>")
        for t in (listeners, artists)
    ]
    pairs = spark.createDataFrame(sorted(played), "user_id_ix int, artist_id_ix int")
    expected = set()
    for u in range(40):
        left = [a for a in np.argsort(-scores[u]).tolist() if (u, a) not in played]
        expected |= {(u, place, a) for place, a in enumerate(left[:k], 1)}
    rows = best_unplayed(*tables, pairs, k, rank).collect()
    assert {(r.user_id_ix, r.place, r.artist_id_ix) for r in rows} == expected


def test_ranking_takes_the_best_rows_of_each_task_alone(spark):
    """Listeners are not joined with artists one by one below the ranking, which would shuffle every scored pair."""
    from encore.operators.models import best_unplayed

    factors = spark.range(1, 200).selectExpr("cast(id as int) id", "array(float(id % 7), float(id % 11)) features")
    played = spark.range(1, 200).selectExpr("cast(id as int) user_id_ix", "cast(id as int) artist_id_ix")
    best = best_unplayed(factors, factors, played, 3, 2)
    assert best.count() == 199 * 3
    assert "Join" not in best._jdf.queryExecution().optimizedPlan().toString()


def test_recommendations_beat_the_popular_artists(spark, sf001):
    """One artist of each member is hidden; the model finds it more often than a list of popular artists."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from encore.operators.models import play_matrix, recommend

    plays = spark.read.parquet(f"{sf001}/member_plays.parquet")
    artists = spark.read.parquet(f"{sf001}/artist_names.parquet")
    by_member = Window.partitionBy("user_id").orderBy(F.xxhash64("user_id", "artist_id"))
    pairs = play_matrix(plays, artists).withColumn("r", F.row_number().over(by_member))
    hidden = pairs.where("r = 1").select("user_id", "artist_id").checkpoint()
    train = plays.join(hidden, ["user_id", "artist_id"], "left_anti")
    found = recommend(train, artists).join(hidden, ["user_id", "artist_id"]).count()

    left, missing = defaultdict(set), {r.user_id: r.artist_id for r in hidden.collect()}
    for r in play_matrix(train, artists).collect():
        left[r.user_id].add(r.artist_id)
    listeners = defaultdict(int)
    for held in left.values():
        for artist in held:
            listeners[artist] += 1
    popular = sorted(listeners, key=lambda a: (-listeners[a], a))
    by_popularity = sum(
        artist in [a for a in popular if a not in left[member]][:10] for member, artist in missing.items()
    )
    assert found > 2 * by_popularity
