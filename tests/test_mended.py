"""Hand-made rows for odd input: numeric topic names, late topics, comma-only lines, long prices."""

import datetime

from encore.operators.catalogue import price_summary
from encore.operators.models import taste_clusters
from encore.plans import catalogue, streams
from encore.sources.text import read_lines

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
NOON = datetime.datetime(2026, 6, 1, 12, 0, 1)


def _add(spark, folder, *rows):
    made = [(None, text.encode(), topic, 0, offset, NOON, 0) for topic, offset, text in rows]
    spark.createDataFrame(made, RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")


def test_topics_named_by_numbers_keep_their_names(spark, scratch):
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    for topic in ("7", "007", "web", "7"):
        _add(spark, scratch, (topic, 1, "a,b"))
        counts = streams.topic_batch_token_counts(spark, scratch, **where)
    assert sorted((r.topic, r.word, r.n) for r in counts.collect()) == [
        (topic, word, 1) for topic in ("007", "7", "web") for word in "ab"
    ]
    raw = streams.topic_raw_ingest(spark, scratch)
    assert sorted(r.topic for r in raw.collect()) == ["007", "7", "web"]


def test_fan_in_resumes_when_a_topic_appears(spark, scratch):
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    _add(spark, scratch, ("b", 1, "x"), ("c", 1, "x,y"))
    streams.topic_fanin_token_counts(spark, scratch, **where).collect()
    _add(spark, scratch, ("a", 1, "x"), ("b", 2, "y"))
    counts = streams.topic_fanin_token_counts(spark, scratch, **where)
    assert sorted((r.word, r.n) for r in counts.collect()) == [("x", 3), ("y", 2)]


def test_window_of_commas_has_no_distinct_tokens(spark, scratch):
    rows = [(NOON, ",,"), (NOON + datetime.timedelta(minutes=1), "a,b,a")]
    spark.createDataFrame(rows, "received_at timestamp, line string").write.parquet(f"{scratch}/socket_lines.parquet")
    got = streams.stream_distinct_tokens_approx(spark, scratch).orderBy("window_start").collect()
    assert [r.approx_distinct for r in got] == [0, 2]


def test_carriage_returns_belong_to_the_line(spark, scratch):
    with open(f"{scratch}/lines.txt", "w", newline="") as f:
        f.write("a\rb\r\nc\n")
    assert [r.value for r in read_lines(spark, f"{scratch}/lines.txt").collect()] == ["a\rb\r", "c"]
    goods = [("1;n;g;1.00;1;1;r;1;1;s;k\r1;c",)]
    spark.createDataFrame(goods, "value string").write.parquet(f"{scratch}/goods_feed.parquet")
    spark.createDataFrame([("k\r1;n;0;1;c",)], "value string").write.parquet(f"{scratch}/category_feed.parquet")
    assert catalogue.category_members_text_lines(spark, scratch).count() == 1


def test_long_prices_count_in_the_mean(spark):
    goods = spark.createDataFrame([(f"1;n;g;{p};1;1;r;1;1;s;k;c",) for p in ("2.00", "1" + "0" * 20 + ".00")], "value string")
    row = price_summary(goods, spark.createDataFrame([("k;n;0;1;c",)], "value string")).first()
    assert row.priced_rows == 2 and abs(row.avg_price - 5e19) < 1e6


def test_listeners_of_rare_artists_cluster_by_taste(spark):
    # Nobody listens to these artists but the listeners of one group.
    rows = [(user, 1000 * (user % 2) + artist, 5) for user in range(40) for artist in range(12)]
    plays = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, play_count int")
    got = {r.user_id: (r.cluster, r.distance) for r in taste_clusters(plays, clusters=2).collect()}
    assert len({got[u][0] for u in range(0, 40, 2)}) == len({got[u][0] for u in range(1, 40, 2)}) == 1
    assert got[0][0] != got[1][0] and all(d < 1e-6 for _, d in got.values())
