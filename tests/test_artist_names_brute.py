"""Jobs that match artists by name, against plain-Python versions."""

import os
from collections import Counter, defaultdict

import pytest

from encore.functions.names import name_key_text
from encore.plans import listening, streams
from tests import brute


def _directory(tables):
    rows = brute.load(tables, "artist_names")
    return {(r["artist_id"], r["artist_name"]) for r in rows if r["artist_id"] is not None and r["artist_name"] is not None}


def _master(directory, plays):
    """Merge ids by spreading the smallest id over shared keys until nothing changes."""
    artist = {i: i for i, _ in directory}
    by_key = defaultdict(set)
    for i, name in directory:
        if name_key_text(name):
            by_key[name_key_text(name)].add(i)
    changed = True
    while changed:
        changed = False
        for ids in by_key.values():
            smallest = min(artist[i] for i in ids)
            for i in ids:
                changed |= artist[i] != smallest
                artist[i] = smallest
    names, ids, users, total = defaultdict(list), defaultdict(set), defaultdict(set), Counter()
    for i, name in directory:
        names[artist[i]].append((not name_key_text(name), len(name), name))
        ids[artist[i]].add(i)
    for r in plays:
        if None not in (r["user_id"], r["artist_id"], r["play_count"]) and r["artist_id"] in artist:
            users[artist[r["artist_id"]]].add(r["user_id"])
            total[artist[r["artist_id"]]] += r["play_count"]
    return {(a, min(names[a])[2], tuple(sorted(ids[a])), len(users[a]), total[a]) for a in ids}


def _rows(frame):
    rows = [(r.artist_id, r.artist_name, tuple(r.artist_ids), r.listeners, r.total_plays) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_artist_master(spark, request, scratch, which):
    tables = request.getfixturevalue(which)
    directory = _directory(tables)
    master = listening.artist_master_load(spark, tables, f"{scratch}/master")
    assert _rows(master) == _master(directory, brute.load(tables, "artist_plays"))
    merged = spark.read.parquet(f"{scratch}/master/merged_ids")
    assert {r.merged_id for r in merged.collect()} == {i for i, _ in directory} and merged.count() == len({i for i, _ in directory})
    incomplete = [r for r in brute.load(tables, "artist_names") if None in (r["artist_id"], r["artist_name"])]
    assert spark.read.parquet(f"{scratch}/master/quarantine").count() == len(incomplete)


def test_chains_of_names_and_names_of_blanks(spark, scratch):
    # Made-up directory: 9-5-7 hang together by two names, 3 and 4 have blanks for a name.
    directory = [(9, "One"), (5, "ONE"), (5, "Two"), (7, "two "), (3, " "), (4, "  "), (4, "Longer"), (9, "One")]
    plays = [(1, 9, 2**31 - 1), (1, 7, 2**31 - 1), (2, 5, 1), (2, 100, 1), (2, None, 1)]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(directory, "artist_id bigint, artist_name string").write.parquet(f"{folder}/artist_names.parquet")
    spark.createDataFrame(plays, "user_id bigint, artist_id bigint, play_count int").write.parquet(f"{folder}/artist_plays.parquet")
    assert _rows(listening.artist_master_load(spark, folder)) == {
        (5, "ONE", (5, 7, 9), 2, 2**32 - 1),
        (3, " ", (3,), 0, 0),
        (4, "Longer", (4,), 0, 0),
    }


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_artist_mentions(spark, request, which):
    tables = request.getfixturevalue(which)
    ids = defaultdict(set)
    for i, name in _directory(tables):
        ids[name_key_text(name)].add(i)
    count, topics = Counter(), defaultdict(set)
    for r in brute.distinct_records(brute.load(tables, "topic_records")):
        for token in (brute.decode(r["value"]) or "").split(","):
            key = name_key_text(token)
            if key and key in ids:
                at = brute.window_starts(r["timestamp"])[0], key
                count[at] += 1
                topics[at].add(r["topic"])
    want = {(*at, n, len(topics[at]), len(ids[at[1]])) for at, n in count.items()}
    found = streams.live_artist_mentions(spark, tables).selectExpr("unix_micros(window_start)", "name_key", "mentions", "topics", "artists")
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and want
