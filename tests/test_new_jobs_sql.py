"""Sessions, trends, closing windows, the goods load and association rules against their reference SQL."""

import pytest

from encore.operators import rules
from encore.plans import catalogue, insights, streams
from encore.plans.sql import reference_sql
from tests.compare import assert_same_bag, duck

JOBS = {
    "artist_association_rules": insights.artist_association_rules,
    "category_bestsellers": catalogue.category_bestsellers,
    "goods_master_load": catalogue.goods_master_load,
    "producer_sessions": streams.producer_sessions,
    "stream_hot_words_final": streams.stream_hot_words_final,
    "stream_trending_words": streams.stream_trending_words,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(JOBS[name](spark, tables), duck(tables), reference_sql(name))


def test_rules_do_not_depend_on_the_blocks_of_members(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(rules, "BLOCK", 400)
    monkeypatch.setattr(rules, "SETS", 70)
    assert_same_bag(insights.artist_association_rules(spark, odd_dir), duck(odd_dir), reference_sql("artist_association_rules"))


def test_members_who_play_everything_add_no_rows_of_their_own(spark):
    # Made up: 3 of 400 members play all 60 artists, which the others play one of.
    rows = [(u, a) for u in range(3) for a in range(60)] + [(u, u % 60) for u in range(3, 400)]
    block = spark.createDataFrame(rows, "user_id bigint, artist_id bigint").toArrow()
    assert rules._frequent_in_block(1)(block).num_rows == 0
