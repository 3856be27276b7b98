"""Catalogue jobs over the ``goods_feed`` and ``category_feed`` exports.

The exports are raw text lines. Here they are read from their landed one-column tables; the
``*_from_text`` variants read the same lines straight from text files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalogue as C
from encore.operators import hierarchy as H
from encore.session import fresh_folder
from encore.sinks import write_new_table, write_new_text
from encore.sources.text import export_lines, read_lines


def _goods(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    return export_lines(spark, tables_dir, "goods_feed")


def _categories(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    return export_lines(spark, tables_dir, "category_feed")


def membership_report(
    spark: SparkSession,
    goods: DataFrame,
    categories: DataFrame,
    members_out: str,
    counts_out: str,
) -> tuple[DataFrame, DataFrame]:
    """Write category members and category counts as two new folders from one read of the
    exports: the cut lines are persisted once and both outputs are computed from them."""
    goods_cut = goods.persist(StorageLevel.MEMORY_AND_DISK)
    cats_cut = categories.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_new_table(C.category_members(goods_cut, cats_cut), members_out)
        write_new_table(C.category_counts(goods_cut, cats_cut), counts_out)
    finally:
        goods_cut.unpersist()
        cats_cut.unpersist()
    return spark.read.parquet(members_out), spark.read.parquet(counts_out)


def membership_report_from_text(
    spark: SparkSession, goods_path: str, categories_path: str, members_out: str, counts_out: str
) -> tuple[DataFrame, DataFrame]:
    """:func:`membership_report` over text files of the two exports."""
    return membership_report(
        spark, read_lines(spark, goods_path), read_lines(spark, categories_path), members_out, counts_out
    )


def category_goods_members(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """The goods of each category; writes members and counts as two new folders."""
    members, _ = membership_report(
        spark,
        _goods(spark, tables_dir),
        _categories(spark, tables_dir),
        fresh_folder(spark, "category_goods_members"),
        fresh_folder(spark, "category_goods_counts"),
    )
    return members


def category_goods_counts(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Number of goods pairs per category, written to a new folder."""
    path = out or fresh_folder(spark, "category_goods_counts")
    write_new_table(C.category_counts(_goods(spark, tables_dir), _categories(spark, tables_dir)), path)
    return spark.read.parquet(path)


def goods_line_parse(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods lines with all twelve fields, as named string fields."""
    return C.goods_records(_goods(spark, tables_dir))


def goods_line_rejects(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Goods lines with too few fields, written to a quarantine folder."""
    path = out or fresh_folder(spark, "goods_line_rejects")
    write_new_table(C.rejected_lines(_goods(spark, tables_dir), len(C.GOODS_FIELDS)), path)
    return spark.read.parquet(path)


def category_line_parse(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Category lines with all five fields, as named string fields."""
    return C.category_records(_categories(spark, tables_dir))


def category_line_rejects(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Category lines with too few fields, written to a quarantine folder."""
    path = out or fresh_folder(spark, "category_line_rejects")
    write_new_table(C.rejected_lines(_categories(spark, tables_dir), len(C.CATEGORY_FIELDS)), path)
    return spark.read.parquet(path)


def category_members_text_lines(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Category membership as grouped text lines in a new folder."""
    members = C.category_members(_goods(spark, tables_dir), _categories(spark, tables_dir))
    path = out or fresh_folder(spark, "category_members_text_lines")
    write_new_text(C.members_text(members), path)
    return read_lines(spark, path)


def goods_orphan_categories(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods category keys that match no category record."""
    return C.orphan_category_keys(_goods(spark, tables_dir), _categories(spark, tables_dir))


def categories_without_goods(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Category ids that no goods record points to."""
    return C.categories_without_goods(_goods(spark, tables_dir), _categories(spark, tables_dir))


def goods_duplicate_ids(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods ids on more than one accepted line."""
    return C.duplicate_goods_ids(_goods(spark, tables_dir))


def shop_goods_counts(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods rows, distinct goods and categories per shop."""
    return C.shop_rollup(_goods(spark, tables_dir))


def category_price_summary(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods count and price statistics per category."""
    return C.price_summary(_goods(spark, tables_dir), _categories(spark, tables_dir))


def goods_unparsable_prices(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Accepted goods records with malformed prices, written to their own folder."""
    path = out or fresh_folder(spark, "goods_unparsable_prices")
    write_new_table(C.unparsable_prices(_goods(spark, tables_dir)), path)
    return spark.read.parquet(path)


def goods_price_anomalies(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods whose well-formed prices contradict each other (above the market price)."""
    return C.price_anomalies(_goods(spark, tables_dir))


def category_ancestry(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Every ancestor of every category, with the fewest links to it."""
    return H.ancestry(_categories(spark, tables_dir))


def category_rollup_counts(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Goods under each category and all its descendants."""
    return H.rollup_counts(_goods(spark, tables_dir), _categories(spark, tables_dir))


def category_bestsellers(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """The ten best-selling goods of each category, with all categories below it."""
    return H.bestsellers(_goods(spark, tables_dir), _categories(spark, tables_dir))


def category_level_mismatches(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Categories whose declared level contradicts their depth in the parent tree."""
    return H.level_mismatches(_categories(spark, tables_dir))


def category_parent_cycles(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Categories whose parent links loop back to themselves."""
    return H.parent_cycles(_categories(spark, tables_dir))


def goods_master_load(spark: SparkSession, tables_dir: str | None, out: str | None = None) -> DataFrame:
    """One clean, typed row per goods id, written to ``out/goods``.

    Lines with too few fields go to ``out/short_lines``, all records of ids whose records contradict each other
    to ``out/conflicts``. The load fails unless every line was loaded, collapsed into an equal one or set
    aside."""
    out = out or fresh_folder(spark, "goods_master_load")
    lines = _goods(spark, tables_dir)
    write_new_table(C.rejected_lines(lines, len(C.GOODS_FIELDS)), f"{out}/short_lines")
    write_new_table(C.records_by_id(lines), f"{out}/by_id")
    by_id = spark.read.parquet(f"{out}/by_id")
    agreed = by_id.where("lowest = highest")
    write_new_table(C.typed_goods(agreed.select("lowest.*"), _categories(spark, tables_dir)), f"{out}/goods")
    conflicting = by_id.where("lowest != highest").select("goods_id")
    write_new_table(C.goods_records(lines).join(conflicting, "goods_id", "left_semi"), f"{out}/conflicts")

    goods = spark.read.parquet(f"{out}/goods")
    collapsed = agreed.agg(F.coalesce(F.sum(F.col("lines") - 1), F.lit(0))).first()[0]
    set_aside = sum(spark.read.parquet(f"{out}/{name}").count() for name in ("short_lines", "conflicts"))
    found, placed = lines.count(), goods.count() + collapsed + set_aside
    if found != placed:
        raise RuntimeError(f"goods load: {found} lines read, but {placed} loaded, collapsed or set aside")
    return goods
