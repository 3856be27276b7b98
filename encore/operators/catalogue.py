"""Catalogue analytics over the ';'-delimited goods and category exports.

Lines are cut with :func:`encore.functions.split_fields` (JVM split semantics, no quoting). Goods
records need 12 fields and category records 5; fields stay verbatim strings. The membership join
pairs each goods record with *every* category record whose id equals its field 10, so repeated
category ids repeat members.

Counts and member lists are computed from per-key aggregates (goods per key, category records per
id) instead of joining raw rows, so one hot category never multiplies raw goods rows in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.fields import field, split_fields

GOODS_FIELDS = [
    "goods_id",
    "name",
    "grade_id",
    "price",
    "shop_price",
    "market_price",
    "remark",
    "sales",
    "stock",
    "shop_id",
    "grade_two_id",
    "chief_id",
]
CATEGORY_FIELDS = ["category_id", "name", "parent_id", "level", "chief_id"]
SEPARATOR = ";"

# A well-formed price: one or more ASCII digits, a dot, exactly two ASCII digits, nothing else.
# \z (not $) so that a trailing line terminator does not pass.
PRICE_PATTERN = r"^[0-9]+\.[0-9]{2}\z"


def with_fields(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Add ``fields`` (the cut line) and ``field_count`` to a ``value`` line DataFrame."""
    return lines.withColumn("fields", split_fields("value", sep)).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def _records(lines: DataFrame, names: list[str], keep_line: bool) -> DataFrame:
    cut = with_fields(lines).where(F.col("field_count") >= len(names))
    cols = [field("fields", i).alias(n) for i, n in enumerate(names)]
    if keep_line:
        cols.append(F.col("value"))
    return cut.select(*cols)


#: Goods ids are collected by so many of their first characters: two hex digits make 256 lists of a category.
ID_START = 2


def goods_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Goods lines with at least 12 fields as the 12 named string fields."""
    return _records(lines, GOODS_FIELDS, keep_line)


def category_records(lines: DataFrame) -> DataFrame:
    """Category lines with at least 5 fields as the 5 named string fields."""
    return _records(lines, CATEGORY_FIELDS, keep_line=False)


def rejected_lines(lines: DataFrame, needed: int) -> DataFrame:
    """Lines with fewer than ``needed`` fields, verbatim, with their field count."""
    return with_fields(lines).where(F.col("field_count") < needed).select("value", "field_count")


def category_multiplicity(categories: DataFrame) -> DataFrame:
    """``(category_id, m)``: category records per id."""
    return category_records(categories).groupBy("category_id").agg(F.count(F.lit(1)).alias("m"))


def category_members(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """``(category_id, goods_ids)``: per category with pairs, the goods ids of every pair, sorted by
    code point with duplicates kept (a goods record pairs once per category record of its key).

    Ids are first collected and sorted by their first characters, in as many tasks as there are of those. The lists
    of a category then follow each other in order, so a category with most of the goods is never sorted as a whole."""
    keyed = goods_records(goods).select(F.col("grade_two_id").alias("category_id"), "goods_id")
    parts = keyed.groupBy("category_id", F.left("goods_id", F.lit(ID_START)).alias("start")).agg(
        F.array_sort(F.collect_list("goods_id")).alias("ids")
    )
    repeated = F.flatten(F.transform("ids", lambda g: F.array_repeat(g, F.col("m").cast("int"))))
    lists = parts.join(category_multiplicity(categories), "category_id").select("category_id", F.struct("start", repeated.alias("ids")).alias("part"))
    ordered = F.array_sort(F.collect_list("part"))
    return lists.groupBy("category_id").agg(F.flatten(ordered["ids"]).alias("goods_ids"))


def category_counts(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """``(category_id, n)``: pairs per category, goods per key times category records per id."""
    per_key = (
        goods_records(goods)
        .groupBy(F.col("grade_two_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("goods"))
    )
    return per_key.join(category_multiplicity(categories), "category_id", "inner").select(
        "category_id", (F.col("goods") * F.col("m")).alias("n")
    )


def members_text(members: DataFrame) -> DataFrame:
    """``(category,[(category,goods), ...])`` lines from :func:`category_members`."""
    cid = F.col("category_id")
    items = F.transform(
        "goods_ids", lambda g: F.concat(F.lit("("), cid, F.lit(","), g, F.lit(")"))
    )
    return members.select(
        F.concat(F.lit("("), cid, F.lit(",["), F.array_join(items, ", "), F.lit("])")).alias(
            "value"
        )
    )


def orphan_category_keys(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Goods category keys that no category record carries, with the goods rows using them."""
    ids = category_records(categories).select(F.col("category_id").alias("category_key")).distinct()
    return (
        goods_records(goods)
        .groupBy(F.col("grade_two_id").alias("category_key"))
        .agg(F.count(F.lit(1)).alias("goods_rows"))
        .join(ids, "category_key", "left_anti")
    )


def categories_without_goods(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids that no goods record points to, with their record counts."""
    keys = goods_records(goods).select(F.col("grade_two_id").alias("category_id")).distinct()
    return (
        category_multiplicity(categories)
        .join(keys, "category_id", "left_anti")
        .select("category_id", F.col("m").alias("category_rows"))
    )


def duplicate_goods_ids(goods: DataFrame) -> DataFrame:
    """Goods ids on two or more accepted records, with the distinct line texts among them."""
    return (
        goods_records(goods, keep_line=True)
        .groupBy("goods_id")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("value").alias("distinct_lines"))
        .where(F.col("records") >= 2)
    )


def shop_rollup(goods: DataFrame) -> DataFrame:
    """Per shop: goods records, distinct goods ids and distinct category keys."""
    return (
        goods_records(goods)
        .groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("goods_rows"),
            F.countDistinct("goods_id").alias("distinct_goods"),
            F.countDistinct("grade_two_id").alias("categories"),
        )
    )


def well_formed_price(price: Column | str) -> Column:
    """True when the text is digits, a dot and two digits."""
    c = F.col(price) if isinstance(price, str) else price
    return c.rlike(PRICE_PATTERN)


def price_summary(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category that has goods: goods rows and min, max and mean of well-formed prices."""
    ids = category_records(categories).select("category_id").distinct()
    priced = goods_records(goods).select(
        F.col("grade_two_id").alias("category_id"),
        F.when(well_formed_price("price"), F.col("price").try_cast("decimal(18,2)")).alias("p"),
        # The mean also takes prices too long for the reported decimals.
        F.when(well_formed_price("price"), F.col("price").cast("double")).alias("value"),
        well_formed_price("price").alias("ok"),
    )
    return (
        priced.join(ids, "category_id", "left_semi")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("goods_rows"),
            F.count(F.when(F.col("ok"), F.lit(1))).alias("priced_rows"),
            F.min("p").alias("min_price"),
            F.max("p").alias("max_price"),
            F.avg("value").alias("avg_price"),
        )
    )


def unparsable_prices(goods: DataFrame) -> DataFrame:
    """Accepted goods records with a price, shop price or market price that is not well formed."""
    cols = ["price", "shop_price", "market_price"]
    bad = ~(well_formed_price("price") & well_formed_price("shop_price") & well_formed_price("market_price"))
    return goods_records(goods).where(bad).select("goods_id", *cols)


def price_anomalies(goods: DataFrame) -> DataFrame:
    """Accepted goods records whose three prices are well formed but inconsistent: the shop price
    or the price above the market price. ``issue`` names the checks that fail, joined by ','."""
    cols = ["price", "shop_price", "market_price"]
    ok = well_formed_price("price") & well_formed_price("shop_price") & well_formed_price("market_price")
    records = goods_records(goods).where(ok)
    value = {c: F.col(c).try_cast("decimal(38,2)") for c in cols}
    issue = F.concat_ws(
        ",",
        F.when(value["shop_price"] > value["market_price"], F.lit("shop_price_above_market")),
        F.when(value["price"] > value["market_price"], F.lit("price_above_market")),
    )
    return (
        records.select("goods_id", *cols, issue.alias("issue"))
        .where(F.col("issue") != F.lit(""))
    )


INTEGER_PATTERN = r"^-?[0-9]+\z"


def records_by_id(goods: DataFrame) -> DataFrame:
    """``(goods_id, lowest, highest, lines)``: the smallest and largest record of each id, and its lines.

    The two are equal exactly where all records of the id are."""
    record = F.struct(*GOODS_FIELDS)
    return (
        goods_records(goods)
        .groupBy("goods_id")
        .agg(F.min(record).alias("lowest"), F.max(record).alias("highest"), F.count(F.lit(1)).alias("lines"))
    )


def whole_number(text: Column | str) -> Column:
    """The text as a 64-bit integer; null unless it is ASCII digits, with or without a minus sign, and fits."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def typed_goods(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Goods records with prices as decimals, sales and stock as integers (null where malformed or too
    large), and ``category_known``."""
    price, whole = ["price", "shop_price", "market_price"], ["sales", "stock"]

    def typed(name: str) -> Column:
        text = F.col(name)
        if name in price:
            return F.when(text.rlike(PRICE_PATTERN), text.try_cast("decimal(18,2)")).alias(name)
        if name in whole:
            return whole_number(text).alias(name)
        return text

    known = category_multiplicity(categories).select(F.col("category_id").alias("grade_two_id"), F.lit(True).alias("known"))
    return records.join(known, "grade_two_id", "left").select(
        *[typed(name) for name in GOODS_FIELDS], F.coalesce("known", F.lit(False)).alias("category_known")
    )
