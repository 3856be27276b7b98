"""Topic and spool jobs compared with plain-Python versions on the odd tables."""

from collections import Counter

import pytest

from encore.plans import streams as plans
from tests import brute


@pytest.fixture(scope="module")
def topics(odd_dir):
    return brute.load(odd_dir, "topic_records")


@pytest.fixture(scope="module")
def spool(odd_dir):
    return brute.load(odd_dir, "spool_events")


@pytest.fixture(scope="module")
def socket(odd_dir):
    return brute.load(odd_dir, "socket_lines")


def _topic_counts(topics, sliding=False):
    recs = brute.distinct_records(topics)
    return brute.window_counts(((r["topic"], r["timestamp"], brute.decode(r["value"])) for r in recs), sliding)


def _as_counter(df, group=None):
    out = Counter()
    for r in df.collect():
        key = (r[group] if group else None, brute.micros(r.window_start), r.word)
        out[key] += r.n
    return out


def test_topic_batch_token_counts(spark, odd_dir, topics):
    got = _as_counter(plans.topic_batch_token_counts(spark, odd_dir), "topic")
    assert got == _topic_counts(topics)


def test_topic_fanin_token_counts(spark, odd_dir, topics):
    want = Counter()
    for (_, start, word), n in _topic_counts(topics).items():
        want[(None, start, word)] += n
    assert _as_counter(plans.topic_fanin_token_counts(spark, odd_dir)) == want


def test_topic_hot_words(spark, odd_dir, topics):
    want = brute.top_k(_topic_counts(topics, sliding=True), 3)
    got = {}
    for r in plans.topic_hot_words(spark, odd_dir).collect():
        got.setdefault((r.topic, brute.micros(r.window_start)), []).append((r.place, r.word, r.n))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_topic_running_token_counts(spark, odd_dir, topics):
    want = Counter()
    for (_, _, word), n in _topic_counts(topics).items():
        want[word] += n
    got = {r.word: r.n for r in plans.topic_running_token_counts(spark, odd_dir).collect()}
    assert got == dict(want)


def test_topic_raw_ingest_lands_each_record_once(spark, odd_dir, topics):
    got = plans.topic_raw_ingest(spark, odd_dir).collect()
    keys = [(r.topic, r.partition, r.offset) for r in got]
    assert len(keys) == len(set(keys))
    want = {(r["topic"], r["partition"], r["offset"]): r for r in topics}
    assert set(keys) == set(want)
    for r in got:
        w = want[(r.topic, r.partition, r.offset)]
        assert (r.key, r.value, r.timestampType) == (w["key"], w["value"], w["timestampType"])


def test_topic_value_decode(spark, odd_dir, topics):
    want = {
        (r["topic"], r["partition"], r["offset"]): (brute.decode(r["value"]), brute.valid(r["value"]))
        for r in brute.distinct_records(topics)
    }
    got = {
        (r.topic, r.partition, r.offset): (r.text, r.valid_utf8)
        for r in plans.topic_value_decode(spark, odd_dir).collect()
    }
    assert got == want


def test_spool_body_decode(spark, odd_dir, spool):
    want = Counter((r["file_path"], brute.decode(r["body"]), brute.valid(r["body"])) for r in spool)
    got = Counter((r.file_path, r.text, r.valid_utf8) for r in plans.spool_body_decode(spark, odd_dir).collect())
    assert got == want


def test_spool_file_token_counts(spark, odd_dir, spool):
    want = Counter()
    for r in spool:
        for w in brute.jvm_split(brute.decode(r["body"])):
            want[(r["file_path"], w)] += 1
    got = {(r.file_path, r.word): r.n for r in plans.spool_file_token_counts(spark, odd_dir).collect()}
    assert got == dict(want)


def test_spool_top_tokens(spark, odd_dir, spool):
    counts = brute.window_counts((None, r["spooled_at"], brute.decode(r["body"])) for r in spool)
    want = brute.top_k(counts, 30)
    got = {}
    for r in plans.spool_top_tokens(spark, odd_dir).collect():
        got.setdefault((None, brute.micros(r.window_start)), []).append((r.place, r.word, r.n))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_all_sources_token_counts(spark, odd_dir, socket, topics, spool):
    parts = {
        "socket": brute.window_counts((None, r["received_at"], r["line"]) for r in socket),
        "topic": brute.window_counts(
            (None, r["timestamp"], brute.decode(r["value"])) for r in brute.distinct_records(topics)
        ),
        "spool": brute.window_counts((None, r["spooled_at"], brute.decode(r["body"])) for r in spool),
    }
    keys = set().union(*[set(c) for c in parts.values()])
    want = {
        (k[1], k[2]): (parts["socket"][k], parts["topic"][k], parts["spool"][k]) for k in keys
    }
    got = {
        (brute.micros(r.window_start), r.word): (r.socket_n, r.topic_n, r.spool_n)
        for r in plans.all_sources_token_counts(spark, odd_dir).collect()
    }
    assert got == want
    for r in plans.all_sources_token_counts(spark, odd_dir).limit(50).collect():
        assert r.n == r.socket_n + r.topic_n + r.spool_n


def test_topic_watermarked_window_counts_never_exceed_exact(spark, odd_dir, topics):
    exact = Counter()
    for (_, start, word), n in _topic_counts(topics, sliding=True).items():
        exact[(start, word)] += n
    got = plans.topic_watermarked_window_counts(spark, odd_dir).collect()
    assert got, "the watermark closes at least the early windows"
    for r in got:
        assert 0 < r.n <= exact[(brute.micros(r.window_start), r.word)]


def test_stream_distinct_tokens_within_five_percent(spark, odd_dir, socket):
    exact = {}
    for r in socket:
        start = brute.window_starts(r["received_at"])[0]
        exact.setdefault(start, set()).update(brute.jvm_split(r["line"]))
    got = {brute.micros(r.window_start): r.approx_distinct for r in plans.stream_distinct_tokens_approx(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for start, words in exact.items():
        assert abs(got[start] - len(words)) <= 0.05 * len(words)
