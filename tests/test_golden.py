"""Small hand-made inputs with nulls, orphans, duplicate keys, ragged lines and window edges.

All rows here are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from encore.functions.fields import split_fields
from encore.operators import catalogue as C
from encore.operators import listening as L
from encore.operators import tokens as T
from encore.operators.records import PLAY_COLUMNS, quarantine_missing

PLAYS = [
    (1, 10, 5), (1, 10, 1), (1, 20, 3), (2, 10, 7), (2, 30, 2), (3, 99, 4), (3, 40, 6),
    (5, 50, 3), (None, 10, 9), (4, None, 1), (4, 20, None),
]
ARTISTS = [
    (10, "Alpha"), (20, "Beta"), (30, "Gamma"), (30, "Gamma II"), (40, None), (50, "Beta"),
    (60, "Silent"), (None, "Ghost"),
]


@pytest.fixture()
def plays(spark):
    return spark.createDataFrame(PLAYS, "user_id bigint, artist_id bigint, play_count int")


@pytest.fixture()
def artists(spark):
    return spark.createDataFrame(ARTISTS, "artist_id bigint, artist_name string")


def test_user_totals(plays, artists):
    got = {r.user_id: r.total_plays for r in L.user_totals(plays, artists).collect()}
    assert got == {1: 9, 2: 11, 5: 3}


def test_artist_ranking_keeps_duplicate_directory_rows(plays, artists):
    got = [tuple(r) for r in L.artist_ranking(plays, artists).collect()]
    assert got == [("Alpha", 13), ("Gamma", 4), ("Gamma II", 4), ("Beta", 3), ("Beta", 3)]


def test_totals_do_not_wrap(spark, artists):
    big = spark.createDataFrame([(1, 10, 2147483647), (1, 10, 1)], "user_id bigint, artist_id bigint, play_count int")
    assert L.user_totals(big, artists).collect()[0].total_plays == 2147483648


def test_quarantine_names_missing_columns(plays):
    got = sorted((r.missing for r in quarantine_missing(plays, PLAY_COLUMNS).collect()))
    assert got == ["artist_id", "play_count", "user_id"]


def test_orphans_and_top_artists(plays, artists):
    orphans = {r.artist_id: (r.play_rows, r.listeners, r.total_plays) for r in L.orphan_plays(plays, artists).collect()}
    assert orphans == {99: (1, 1, 4), 40: (1, 1, 6)}
    top = [(r.user_id, r.place, r.artist_id, r.total_plays) for r in L.user_top_artists(plays, artists).orderBy("user_id", "place").collect()]
    assert top == [(1, 1, 10, 6), (1, 2, 20, 3), (2, 1, 10, 7), (2, 2, 30, 2), (5, 1, 50, 3)]


@pytest.mark.parametrize(
    "text, fields",
    [("a,b,,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",a", ["", "a"]), (",", []), ("", [""]), ("a, A", ["a", " A"])],
)
def test_split_fields(spark, text, fields):
    got = spark.createDataFrame([(text,)], "v string").select(split_fields("v", ",").alias("f")).first().f
    assert got == fields


GOODS = [
    "g1;绿茶;x;9.90;9.00;12.00;r;0;45;s1;c1;h",
    "g2;soap;c2;n/a;1;1;;0;1;s1;c1;h",
    "g3;rice;x;1;1;1;r;0;1;s1;c2;h;extra",
    "g4;salt;x;1;1;1;r;0;1;s1;c1;",
    "g5;short;x",
    "g6;oil;x;1;1;1;r;0;1;s1;c9;h",
    'g7;"a;b";x;1;1;1;r;0;1;s1;c1;h',
    "g8;milk;x;1;1;1;r;0;1;s1;c3;h",
    "g9;jam;x;1;1;1;r;0;1;s1;;h",
]
CATEGORIES = ["c1;Home;p;2;h", "c2;Food;p;2;h", "c2;Food again;p;2;h", "c3;Dairy;p;2;", "c4;Unused;p;2;h", ";Blank;p;2;h"]


@pytest.fixture()
def goods(spark):
    return spark.createDataFrame([(v,) for v in GOODS], "value string")


@pytest.fixture()
def categories(spark):
    return spark.createDataFrame([(v,) for v in CATEGORIES], "value string")


def test_category_members_and_counts(goods, categories):
    members = {r.category_id: list(r.goods_ids) for r in C.category_members(goods, categories).collect()}
    assert members == {"c1": ["g1", "g2"], "c2": ["g3", "g3"], "": ["g9"]}
    counts = {r.category_id: r.n for r in C.category_counts(goods, categories).collect()}
    assert counts == {"c1": 2, "c2": 2, "": 1}


def test_members_text(goods, categories):
    lines = {r.value for r in C.members_text(C.category_members(goods, categories)).collect()}
    assert "(c1,[(c1,g1), (c1,g2)])" in lines and "(,[(,g9)])" in lines


def test_rejects_and_orphans(goods, categories):
    rejected = {r.value: r.field_count for r in C.rejected_lines(goods, 12).collect()}
    assert rejected == {"g4;salt;x;1;1;1;r;0;1;s1;c1;": 11, "g5;short;x": 3}
    orphans = {r.category_key: r.goods_rows for r in C.orphan_category_keys(goods, categories).collect()}
    assert orphans == {"c9": 1, "s1": 1, "c3": 1}
    empty = {r.category_id for r in C.categories_without_goods(goods, categories).collect()}
    assert empty == {"c4"}


def test_price_pattern(spark):
    texts = ["9.90", "1,299.00", "-1.00", "n/a", "", " 1.00", "1.00\r", "$1.00", "1.0", "12.345", "0.00"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    ok = {r.p: r.ok for r in df.select("p", C.well_formed_price("p").alias("ok")).collect()}
    assert [t for t in texts if ok[t]] == ["9.90", "0.00"]


def _ts(s):
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=s)


MESSAGES = [(1, "a,b,a"), (4, "c,"), (5, "b,d"), (9, "b"), (16, "a")]


def test_window_counts_and_hot_words(spark):
    lines = spark.createDataFrame([(_ts(s), v) for s, v in MESSAGES], "received_at timestamp, line string")
    toks = T.tokens(lines, "line", ["received_at"])
    tumbling = T.window_token_counts(toks, "received_at")
    per = {}
    for r in tumbling.collect():
        per.setdefault(int(r.window_end.timestamp()), {})[r.word] = r.n
    assert per == {5: {"a": 2, "b": 1, "c": 1}, 10: {"b": 2, "d": 1}, 20: {"a": 1}}
    sliding = T.window_token_counts(toks, "received_at", sliding=True)
    hot = {}
    for r in T.top_k(sliding, 3, ["window_start"]).orderBy("window_end", "place").collect():
        hot.setdefault(int(r.window_end.timestamp()), []).append(r.word)
    assert hot == {5: ["a", "b", "c"], 10: ["b", "a", "c"], 15: ["b", "d"], 20: ["a"], 25: ["a"]}
    total = sliding.agg(F.sum("n")).first()[0]
    assert total == 2 * toks.count()


def test_components_with_ids_spanning_the_long_range(spark):
    from encore.operators.graph import components

    big, small = 2**62, -(2**62)
    rows = [
        (big, small, 1), (big, 5, 1),          # listener big links artists small and 5
        (small, 7, 1), (3, 9, 1), (3, 7, 2),   # listener small links 7; listener 3 links 9 and 7
        (4, 11, 1),                            # a separate community
    ]
    plays = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, play_count int")
    got = {r.artist_id: r.component for r in components(plays).collect()}
    assert got == {small: small, 5: small, 7: 7, 9: 7, 11: 11}
