"""Windows that close behind a watermark: same result however the input is cut, each reported once."""

import os

import pyarrow.parquet as pq
import pytest

from encore.plans import streams
from encore.streaming import closing, ordered
from tests.compare import spark_rows


def _plain_top_tokens(tables, k=30, length=5, delay=10):
    """Top tokens of each topic and of the spool feed, one record after the other in plain Python."""
    from collections import Counter, defaultdict

    def words(data):
        if data is None:
            return []
        text = data.decode("utf-8", "replace")
        if text and not text.strip(","):
            return []
        return text.rstrip(",").split(",")

    counts, latest, seen, missed = defaultdict(Counter), {}, set(), 0
    records = pq.read_table(os.path.join(tables, "topic_records.parquet")).to_pylist()
    for r in sorted(records, key=lambda r: (r["topic"], r["partition"], r["offset"])):
        part, number = (r["topic"], r["partition"]), (r["topic"], r["partition"], r["offset"])
        if number in seen:
            continue
        seen.add(number)
        at = r["timestamp"].timestamp()
        start = at // length * length
        if part in latest and start + length <= latest[part] - delay:
            missed += 1
        else:
            counts["topic/" + r["topic"], start].update(words(r["value"]))
        latest[part] = max(at, latest.get(part, at))
    for r in pq.read_table(os.path.join(tables, "spool_events.parquet")).to_pylist():
        counts["spool", r["spooled_at"].timestamp() // length * length].update(words(r["body"]))
    top = {
        (feed, start, place, word, n)
        for (feed, start), found in counts.items()
        for place, (word, n) in enumerate(sorted(found.items(), key=lambda e: (-e[1], e[0]))[:k], 1)
    }
    return top, missed


def _in_files(source, target, name, files):
    """The rows of a table in their order, as ``files`` files that arrive one after the other."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // files)
    for i in range(files):
        path = os.path.join(folder, f"{i:03}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(top):
    return {(r.feed, r.start, r.place, r.word, r.n) for r in top.selectExpr("feed", "double(window_start) start", "place", "word", "n").collect()}


def test_top_tokens_of_feeds(spark, sf0001, odd_dir, scratch):
    for i, tables in enumerate([sf0001, odd_dir]):
        expected, missed = _plain_top_tokens(tables)
        top = streams.live_top_tokens(spark, tables, out=f"{scratch}/{i}")
        assert _rows(top) == expected
        assert closing.late_messages(spark, f"{scratch}/{i}").count() == missed


def test_batches_and_restarts_change_nothing(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES_PER_TRIGGER", 1)
    whole = streams.stream_hot_words_final(spark, sf0001, out=f"{scratch}/whole")
    _in_files(sf0001, scratch, "relayed_lines", 4)
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    # The last two files come after a stop.
    folder = f"{scratch}/relayed_lines.parquet"
    held = {name: open(f"{folder}/{name}", "rb").read() for name in ("002.parquet", "003.parquet")}
    for name in held:
        os.remove(f"{folder}/{name}")
    streams.stream_hot_words_final(spark, scratch, **where)
    early = spark_rows(ordered.reported(spark, where["out"]))
    for name, data in held.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
        number = int(name[:3])
        os.utime(f"{folder}/{name}", (1_800_000_000 + number, 1_800_000_000 + number))
    resumed = streams.stream_hot_words_final(spark, scratch, **where)
    assert spark_rows(resumed) == spark_rows(whole)
    late = ordered.late_lines(spark, where["out"])
    assert spark_rows(late) == spark_rows(ordered.late_lines(spark, f"{scratch}/whole"))
    # What was reported before the stop still stands.
    assert early and set(early) <= set(spark_rows(ordered.reported(spark, where["out"])))


def test_order_of_files_changes_nothing(spark, sf0001, scratch, monkeypatch):
    """Files that arrive in the wrong order bring smaller offsets later: those messages are new, not copies."""
    monkeypatch.setattr(streams, "MAX_FILES_PER_TRIGGER", 1)
    for name in ("topic_records", "spool_events"):
        _in_files(sf0001, scratch, name, 3)
        for i, name_in in enumerate(("002", "000", "001")):
            os.utime(f"{scratch}/{name}.parquet/{name_in}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    expected, missed = _plain_top_tokens(sf0001)
    top = streams.live_top_tokens(spark, scratch, out=f"{scratch}/out")
    assert _rows(top) == expected
    assert closing.late_messages(spark, f"{scratch}/out").count() == missed


def test_line_stamped_behind_the_others_mends_a_report(spark, scratch):
    """Lines without numbers always count, also in a window that was reported before."""
    schema = "feed string, part int, number bigint, at timestamp, text string"
    folder = f"{scratch}/in"
    for second, text in [(1, "b,b,a"), (20, "c"), (2, "a,a"), (40, "d")]:
        row = spark.sql(f"SELECT 'spool' feed, int(null) part, bigint(null) number, timestamp_seconds({second}) at, '{text}' text")
        row.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        top = closing.closing_top_tokens(stream, f"{scratch}/out", f"{scratch}/check", 1)
    assert [(r.word, r.n) for r in top.orderBy("window_start").collect()] == [("a", 3), ("c", 1), ("d", 1)]


def test_clock_of_ordered_lines_keeps_one_time_whatever_the_gaps(spark, scratch):
    rows = spark.range(50).selectExpr("id * 1000 number", "timestamp_seconds(id) at", "'a,b' text")
    rows.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
    ordered.ordered_top_tokens(stream, f"{scratch}/out", f"{scratch}/check", 1)
    options = {"stateVarName": "latest", "operatorId": 1}
    held = spark.read.format("statestore").options(**options).load(f"{scratch}/check").selectExpr("double(value.latest)").collect()
    assert [tuple(r) for r in held] == [(49.0,)]


def test_small_files_share_a_batch(spark, scratch):
    spark.range(40).selectExpr("timestamp_seconds(id) received_at", "'a' line").repartition(20).write.parquet(f"{scratch}/socket_lines.parquet")
    counts = streams.stream_running_token_counts(spark, scratch, checkpoint=f"{scratch}/check")
    assert [tuple(r) for r in counts.collect()] == [("a", 40)]
    assert [name for name in os.listdir(f"{scratch}/check/commits") if name.isdigit()] == ["0"]


def test_new_tokens_come_from_one_pass_over_the_state(spark, scratch):
    rows = "values (1, 'a,b'), (6, 'b'), (11, ',') as t(at, line)"
    spark.sql(f"select timestamp_seconds(at) received_at, line from {rows}").write.parquet(f"{scratch}/socket_lines.parquet")
    news = streams.stream_new_tokens_per_batch(spark, scratch, checkpoint=f"{scratch}/check")
    assert [r.new_tokens for r in news.orderBy("window_start").collect()] == [2, 0, 0]
    assert news._jdf.queryExecution().optimizedPlan().toString().count("StateTable") == 1


def test_number_behind_the_last_batch_leaves_old_windows_alone(spark, scratch):
    where = {"out": f"{scratch}/out", "checkpoint": f"{scratch}/check"}
    record = "binary('k') key, binary('a') value, 't' topic, 0 partition, id offset, timestamp_seconds(60 * id) timestamp, 0 timestampType"
    spark.sql("select timestamp_seconds(0) spooled_at, 'f' file_path, binary('a') body").write.parquet(f"{scratch}/spool_events.parquet")
    for ids in ("id < 20 and id != 18", "id in (18, 20)"):
        rows = spark.range(21).where(ids).selectExpr(*record.split(", "))
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/topic_records.parquet")
        top = streams.live_top_tokens(spark, scratch, **where).where("feed != 'spool'")
        assert {r.n for r in top.collect()} == {1}
    assert top.count() == 21
    again = closing.read_batches(spark, f"{scratch}/out/windows", closing.WINDOWS).where("batch_id = 1")
    assert sorted(r.at for r in again.selectExpr("unix_seconds(window_start) div 60 at").collect()) == [18, 19, 20]


def _write_small_files(spark, folder):
    """Ten files for each feed and one artist, made up for the test."""
    at = "timestamp_seconds(id) "
    feeds = {
        "socket_lines": [at + "received_at", "'a' line"],
        "spool_events": [at + "spooled_at", "'f' file_path", "binary('a') body"],
        "topic_records": ["binary('k') key", "binary('a') value", "'t' topic", "0 partition", "id offset", at + "timestamp", "0 timestampType"],
    }
    for name, columns in feeds.items():
        spark.range(20).selectExpr(*columns).repartition(10).write.parquet(f"{folder}/{name}.parquet")
    spark.sql("select 1L artist_id, 'A' artist_name").write.parquet(f"{folder}/artist_names.parquet")


@pytest.mark.parametrize(
    ("job", "count", "total"),
    [
        ("live_artist_mentions", "mentions", 20),
        ("live_top_tokens", "n", 40),
        ("all_sources_token_counts", "n", 60),
        ("topic_running_token_counts", "n", 20),
        ("producer_sessions", "records", 20),
        ("topic_hot_words", "n", 40),
        ("topic_batch_token_counts", "n", 20),
        ("topic_fanin_token_counts", "n", 20),
    ],
)
def test_feeds_of_small_files_take_one_batch(spark, scratch, job, count, total):
    _write_small_files(spark, scratch)
    rows = getattr(streams, job)(spark, scratch, out=f"{scratch}/out", checkpoint=f"{scratch}/check").collect()
    assert sum(r[count] for r in rows) == total
    assert [name for name in os.listdir(f"{scratch}/check/commits") if name.isdigit()] == ["0"]


@pytest.mark.parametrize(
    "job",
    [
        "live_artist_mentions",
        "topic_batch_token_counts",
        "all_sources_token_counts",
        "topic_running_token_counts",
        "producer_sessions",
        "topic_hot_words",
        "topic_fanin_token_counts",
    ],
)
def test_topic_jobs_do_not_keep_state_for_every_shuffle_partition(spark, scratch, job):
    _write_small_files(spark, scratch)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.encore.stream.partitions", "2")
    try:
        getattr(streams, job)(spark, scratch, checkpoint=f"{scratch}/check").collect()
    finally:
        spark.conf.unset("spark.encore.stream.partitions")
    assert sorted(name for name in os.listdir(f"{scratch}/check/state/0") if name.isdigit()) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
