"""Catalogue jobs compared with their reference SQL on the scaled and the odd tables."""

import pytest

from encore.plans import catalogue as plans
from encore.plans.sql import reference_sql
from tests.compare import assert_same_bag, duck

JOBS = {
    "category_goods_members": plans.category_goods_members,
    "category_goods_counts": plans.category_goods_counts,
    "goods_line_parse": plans.goods_line_parse,
    "goods_line_rejects": plans.goods_line_rejects,
    "category_line_parse": plans.category_line_parse,
    "category_line_rejects": plans.category_line_rejects,
    "category_members_text_lines": plans.category_members_text_lines,
    "goods_orphan_categories": plans.goods_orphan_categories,
    "categories_without_goods": plans.categories_without_goods,
    "goods_duplicate_ids": plans.goods_duplicate_ids,
    "shop_goods_counts": plans.shop_goods_counts,
    "category_price_summary": plans.category_price_summary,
    "goods_unparsable_prices": plans.goods_unparsable_prices,
    "category_ancestry": plans.category_ancestry,
    "category_rollup_counts": plans.category_rollup_counts,
    "category_parent_cycles": plans.category_parent_cycles,
}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_price_anomalies_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    sql = reference_sql("goods_price_anomalies")
    assert_same_bag(plans.goods_price_anomalies(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_level_mismatches_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    sql = reference_sql("category_level_mismatches")
    assert_same_bag(plans.category_level_mismatches(spark, tables), duck(tables), sql)
