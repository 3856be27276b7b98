"""A job on a live source reports while it runs, is stopped, and resumes."""

import datetime
import threading
import time

from encore.plans import streams
from encore.streaming.runner import TRIGGER_INTERVAL

START = datetime.datetime(2026, 6, 1, 12, 0, 1)


def _add(spark, folder, second, line):
    rows = [(START + datetime.timedelta(seconds=second), line)]
    frame = spark.createDataFrame(rows, "received_at timestamp, line string").coalesce(1)
    frame.write.mode("append").parquet(f"{folder}/socket_lines.parquet")


def _batches_done(spark, number):
    """Wait until the running query has taken in ``number`` batches with rows, then stop it."""
    until = time.time() + 90
    while time.time() < until:
        for query in spark.streams.active:
            if sum(p["numInputRows"] > 0 for p in query.recentProgress) >= number:
                query.stop()
                return
        time.sleep(0.2)
    for query in spark.streams.active:
        query.stop()


def test_job_runs_until_stopped_and_resumes(spark, scratch):
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    _add(spark, scratch, 0, "a,b,a")
    spark.conf.set(TRIGGER_INTERVAL, "1 second")
    try:
        later = threading.Timer(6, _add, (spark, scratch, 1, "a"))
        stop = threading.Thread(target=_batches_done, args=(spark, 2))
        later.start()
        stop.start()
        live = streams.stream_batch_token_counts(spark, scratch, **where)
        stop.join()
        assert sorted((r.word, r.n) for r in live.collect()) == [("a", 3), ("b", 1)]
    finally:
        spark.conf.unset(TRIGGER_INTERVAL)
    _add(spark, scratch, 2, "b")
    resumed = streams.stream_batch_token_counts(spark, scratch, **where)
    assert sorted((r.word, r.n) for r in resumed.collect()) == [("a", 3), ("b", 2)]


def _add_record(spark, folder, topic, offset, text):
    at = START + datetime.timedelta(seconds=offset)
    rows = [(None, text.encode(), topic, 0, offset, at, 0)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")


def test_topics_count_side_by_side_and_later_ones_join(spark, scratch):
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    _add_record(spark, scratch, "web", 0, "a,b")
    _add_record(spark, scratch, "app", 0, "a")
    spark.conf.set(TRIGGER_INTERVAL, "1 second")
    try:
        later = threading.Timer(8, _add_record, (spark, scratch, "kiosk", 1, "a,c"))
        stop = threading.Thread(target=_batches_done, args=(spark, 2))
        later.start()
        stop.start()
        live = streams.topic_fanin_token_counts(spark, scratch, **where)
        stop.join()
        assert sorted((r.word, r.n) for r in live.collect()) == [("a", 3), ("b", 1), ("c", 1)]
    finally:
        spark.conf.unset(TRIGGER_INTERVAL)
    _add_record(spark, scratch, "web", 0, "a,b")  # delivered again
    _add_record(spark, scratch, "web", 2, "b")
    resumed = streams.topic_fanin_token_counts(spark, scratch, **where)
    assert sorted((r.word, r.n) for r in resumed.collect()) == [("a", 3), ("b", 2), ("c", 1)]


def test_artists_named_in_topics_that_appear_while_the_job_runs(spark, scratch):
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    directory = [(1, "The Band"), (2, "the  band"), (1, "The Band"), (3, "Solo"), (4, " "), (None, "b")]  # made up
    spark.createDataFrame(directory, "artist_id bigint, artist_name string").write.parquet(f"{scratch}/artist_names.parquet")
    _add_record(spark, scratch, "web", 0, "THE BAND,b, ,the band")
    spark.conf.set(TRIGGER_INTERVAL, "1 second")
    try:
        later = threading.Timer(8, _add_record, (spark, scratch, "kiosk", 1, "The Band,solo"))
        stop = threading.Thread(target=_batches_done, args=(spark, 2))
        later.start()
        stop.start()
        live = streams.live_artist_mentions(spark, scratch, **where)
        stop.join()
        assert sorted(r[1:] for r in live.collect()) == [("solo", 1, 1, 1), ("the band", 3, 2, 2)]
    finally:
        spark.conf.unset(TRIGGER_INTERVAL)
    _add_record(spark, scratch, "web", 0, "THE BAND,b, ,the band")  # delivered again
    _add_record(spark, scratch, "web", 2, "SOLO")
    resumed = streams.live_artist_mentions(spark, scratch, **where)
    assert sorted(r[1:] for r in resumed.collect()) == [("solo", 2, 2, 1), ("the band", 3, 2, 2)]
