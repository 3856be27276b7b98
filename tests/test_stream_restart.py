"""Streams stopped and restarted from their checkpoints count every row exactly once."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from encore.sources.streams import table_stream
from encore.sources.tables import TABLE_COLUMNS
from encore.streaming import jobs as J
from encore.streaming.batches import read_batches, write_batch
from tests import brute


def _batches(table):
    """Batches that have written rows to ``table``."""
    return sorted(int(name.split("=")[1]) for name in os.listdir(f"{table}/rows"))


def _write_parts(table, folder, parts, first, last):
    os.makedirs(folder, exist_ok=True)
    size = table.num_rows // parts
    for i in range(first, last):
        end = table.num_rows if i == parts - 1 else (i + 1) * size
        pq.write_table(table.slice(i * size, end - i * size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_window_counts_survive_restart(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "socket_lines.parquet"))
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_parts(table, src, 4, 0, 2)
    J.line_window_counts(table_stream(spark, src, TABLE_COLUMNS["socket_lines"], 1), out, ck)
    _write_parts(table, src, 4, 2, 4)
    got = J.line_window_counts(table_stream(spark, src, TABLE_COLUMNS["socket_lines"], 1), out, ck)
    want = brute.window_counts((None, r["received_at"], r["line"]) for r in table.to_pylist())
    assert {(None, brute.micros(r.window_start), r.word): r.n for r in got.collect()} == dict(want)
    assert _batches(out) == [0, 1, 2, 3]


def test_running_counts_survive_restart(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "socket_lines.parquet"))
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_parts(table, src, 3, 0, 1)
    from encore.operators.tokens import tokens

    def words():
        return tokens(table_stream(spark, src, TABLE_COLUMNS["socket_lines"], 1), "line")

    J.running_token_counts(words(), ck)
    _write_parts(table, src, 3, 1, 3)
    got = {r.word: r.n for r in J.running_token_counts(words(), ck).collect()}
    want = Counter()
    for r in table.to_pylist():
        want.update(brute.jvm_split(r["line"]))
    assert got == dict(want)


def test_topic_counts_survive_restart_and_redelivery(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "topic_records.parquet"))
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_parts(table, src, 4, 0, 2)
    J.topic_window_counts(table_stream(spark, src, TABLE_COLUMNS["topic_records"], 1), out, ck)
    _write_parts(table, src, 4, 2, 4)
    # The first part delivered again under another file name: every record in it is a copy.
    pq.write_table(table.slice(0, table.num_rows // 4), os.path.join(src, "part-again.parquet"))
    got = J.topic_window_counts(table_stream(spark, src, TABLE_COLUMNS["topic_records"], 1), out, ck)
    recs = brute.distinct_records(table.to_pylist())
    want = brute.window_counts((r["topic"], r["timestamp"], brute.decode(r["value"])) for r in recs)
    assert {(r.topic, brute.micros(r.window_start), r.word): r.n for r in got.collect()} == dict(want)


def test_topic_running_counts_survive_restart_and_redelivery(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "topic_records.parquet"))
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_parts(table, src, 4, 0, 2)
    J.topic_running_token_counts(table_stream(spark, src, TABLE_COLUMNS["topic_records"], 1), out, ck)
    _write_parts(table, src, 4, 2, 4)
    # The second part delivered again under another file name: every record in it is a copy.
    size = table.num_rows // 4
    pq.write_table(table.slice(size, size), os.path.join(src, "part-again.parquet"))
    got = J.topic_running_token_counts(table_stream(spark, src, TABLE_COLUMNS["topic_records"], 1), out, ck)
    want = Counter()
    for r in brute.distinct_records(table.to_pylist()):
        if r["value"] is not None:
            want.update(brute.jvm_split(brute.decode(r["value"])))
    assert {r.word: r.n for r in got.collect()} == dict(want)
    # Five files, five batches; the batch of copies adds nothing.
    assert _batches(out) == [0, 1, 2, 3, 4]


def test_totals_merge_batches_once(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "artist_plays.parquet"))
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    for first, last in ((0, 2), (2, 5)):
        _write_parts(table, src, 5, first, last)
        got = J.user_artist_totals(table_stream(spark, src, TABLE_COLUMNS["artist_plays"], 1), out, ck)
    want = defaultdict(lambda: (0, 0))
    for r in table.to_pylist():
        if None not in (r["user_id"], r["artist_id"], r["play_count"]):
            total, rows = want[r["user_id"], r["artist_id"]]
            want[r["user_id"], r["artist_id"]] = total + r["play_count"], rows + 1
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == want


def test_batch_written_again_counts_once(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], "n int")

    write_batch(rows(1, 2), scratch, 0)
    write_batch(rows(3), scratch, 1)
    write_batch(rows(3), scratch, 1)
    # An attempt that failed before it was marked as done.
    rows(4).write.parquet(f"{scratch}/rows/batch_id=2/attempt=a")
    assert sorted(map(tuple, read_batches(spark, scratch, "n int").collect())) == [(1, 0), (2, 0), (3, 1)]
    assert read_batches(spark, f"{scratch}/none", "n int").collect() == []


def test_restart_with_a_late_row(spark, scratch):
    import datetime

    def ts(s):
        return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=s)

    files = [[(1, "a,b,a"), (4, "c,")], [(5, "b,d"), (9, "b")], [(16, "a")]]
    late = [(2, "z"), (30, "end")]
    src = f"{scratch}/src"

    def drop(rows, i):
        import pyarrow as pa

        os.makedirs(src, exist_ok=True)
        table = pa.table({"received_at": pa.array([ts(s) for s, _ in rows], pa.timestamp("us", tz="UTC")),
                          "line": [v for _, v in rows]})
        pq.write_table(table, os.path.join(src, f"part-{i:03d}.parquet"))

    for i, rows in enumerate(files):
        drop(rows, i)

    def lines():
        return table_stream(spark, src, TABLE_COLUMNS["socket_lines"], 1)

    from encore.operators.tokens import tokens

    J.running_token_counts(tokens(lines(), "line"), f"{scratch}/run_ck")
    J.new_tokens_per_window(lines(), f"{scratch}/new_ck")
    first = J.line_window_counts(lines(), f"{scratch}/win", f"{scratch}/win_ck")
    assert {(int(r.window_end.timestamp()), r.word): r.n for r in first.collect()} == {
        (5, "a"): 2, (5, "b"): 1, (5, "c"): 1, (10, "b"): 2, (10, "d"): 1, (20, "a"): 1,
    }
    drop(late, 3)
    running = J.running_token_counts(tokens(lines(), "line"), f"{scratch}/run_ck")
    assert {r.word: r.n for r in running.collect()} == {"a": 3, "b": 3, "c": 1, "d": 1, "end": 1, "z": 1}
    news = J.new_tokens_per_window(lines(), f"{scratch}/new_ck")
    assert {int(r.window_start.timestamp()): r.new_tokens for r in news.collect()} == {0: 4, 5: 1, 15: 0, 30: 1}
    counts = J.line_window_counts(lines(), f"{scratch}/win", f"{scratch}/win_ck")
    got = {(int(r.window_end.timestamp()), r.word): r.n for r in counts.collect()}
    assert got[(5, "z")] == 1 and got[(35, "end")] == 1 and got[(5, "a")] == 2


def test_landed_records_survive_restart_and_redelivery(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "topic_records.parquet"))
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _write_parts(table, src, 4, 0, 2)
    J.land_topic_records(table_stream(spark, src, TABLE_COLUMNS["topic_records"], 1), out, ck)
    _write_parts(table, src, 4, 2, 4)
    pq.write_table(table.slice(0, table.num_rows // 4), os.path.join(src, "part-again.parquet"))
    landed = J.land_topic_records(table_stream(spark, src, TABLE_COLUMNS["topic_records"], 1), out, ck)
    want = spark.read.parquet(os.path.join(odd_dir, "topic_records.parquet")).dropDuplicates(["topic", "partition", "offset"])
    assert landed.columns == table.column_names
    assert landed.exceptAll(want.select(*landed.columns)).isEmpty() and landed.count() == want.count()


def test_hot_words_job_resumes_with_the_same_folders(spark, odd_dir, scratch):
    from encore.plans import streams

    out, ck = f"{scratch}/hot", f"{scratch}/hot_ck"
    first = sorted(tuple(r) for r in streams.stream_hot_words(spark, odd_dir, out, ck).collect())
    again = sorted(tuple(r) for r in streams.stream_hot_words(spark, odd_dir, out, ck).collect())
    assert first == again and first


def _hot_words_sql(odd_dir):
    from encore.plans.sql import reference_sql
    from tests.compare import duck

    return duck(odd_dir), reference_sql("stream_hot_words")


def test_watermark_closed_hot_words_on_time_ordered_input(spark, odd_dir, scratch):
    from tests.compare import assert_same_bag

    table = pq.read_table(os.path.join(odd_dir, "socket_lines.parquet")).sort_by("received_at")
    src = f"{scratch}/src"
    _write_parts(table, src, 4, 0, 4)
    lines = table_stream(spark, src, TABLE_COLUMNS["socket_lines"], 1)
    got = J.closed_window_top_k(lines, f"{scratch}/out", f"{scratch}/ck", 3, lateness_seconds=0)
    con, sql = _hot_words_sql(odd_dir)
    # In time order no row is late, so ranking each window when it closes gives the exact report.
    assert_same_bag(got, con, sql)
    assert len(_batches(f"{scratch}/out/reports")) >= 2


def test_late_lines_put_a_reported_window_right(spark, odd_dir, scratch):
    from tests.compare import assert_same_bag

    table = pq.read_table(os.path.join(odd_dir, "socket_lines.parquet"))
    src = f"{scratch}/src"
    _write_parts(table, src, 4, 0, 4)
    lines = table_stream(spark, src, TABLE_COLUMNS["socket_lines"], 1)
    got = J.closed_window_top_k(lines, f"{scratch}/out", f"{scratch}/ck", 3, lateness_seconds=0)
    assert_same_bag(got, *_hot_words_sql(odd_dir))
