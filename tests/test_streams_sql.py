"""Token, topic and spool jobs compared with their reference SQL."""

import pytest

from encore.plans import streams as plans
from encore.plans.sql import reference_sql
from tests.compare import assert_same_bag, duck

BATCH_JOBS = {
    "message_tokens": plans.message_tokens,
    "stream_batch_totals": plans.stream_batch_totals,
    "topic_redeliveries": plans.topic_redeliveries,
    "topic_partition_summary": plans.topic_partition_summary,
    "topic_offset_gaps": plans.topic_offset_gaps,
    "topic_late_records": plans.topic_late_records,
    "spool_file_manifest": plans.spool_file_manifest,
    "spool_undecodable_bodies": plans.spool_undecodable_bodies,
}

STREAM_JOBS = {
    "stream_batch_token_counts": plans.stream_batch_token_counts,
    "stream_sliding_token_counts": plans.stream_sliding_token_counts,
    "stream_hot_words": plans.stream_hot_words,
    "stream_running_token_counts": plans.stream_running_token_counts,
    "stream_new_tokens_per_batch": plans.stream_new_tokens_per_batch,
}


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_batch_jobs_match_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(BATCH_JOBS[name](spark, tables), duck(tables), reference_sql(name))


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_jobs_match_reference_sql(spark, odd_dir, name):
    assert_same_bag(STREAM_JOBS[name](spark, odd_dir), duck(odd_dir), reference_sql(name))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_key_skew_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(plans.topic_key_skew(spark, tables), duck(tables), reference_sql("topic_key_skew"))


@pytest.mark.parametrize("block", [1, 7, 100])
def test_blocked_scans_match_single_pass(spark, odd_dir, block):
    from encore.operators import messages as M
    from encore.sources.tables import read_table

    records = read_table(spark, odd_dir, "topic_records")
    con = duck(odd_dir)
    assert_same_bag(M.late_records(records, block=block), con, reference_sql("topic_late_records"))
    assert_same_bag(M.offset_gaps(records, block=block), con, reference_sql("topic_offset_gaps"))


@pytest.mark.parametrize("name", ["user_artist_totals_upsert", "topic_raw_ingest"])
def test_landed_tables_match_reference_sql(spark, odd_dir, name):
    job = getattr(plans, name)
    assert_same_bag(job(spark, odd_dir), duck(odd_dir), reference_sql(name))
