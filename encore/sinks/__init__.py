"""Writers for results: new folders that must not exist yet, pair-text lines, ordered text.

Every writer uses Spark's default error-if-exists mode, so a job never overwrites an earlier result.
Ordered text keeps the sort across part files: the range-partitioned, sorted result is
materialised once (a reliable checkpoint in ``spark.checkpoint.dir``), numbered from per-partition
counts, and written partition by partition, so reading the files in name order gives the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import ensure_rdd_checkpoint_dir


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a folder that must not exist yet."""
    df.write.mode("errorifexists").format(fmt).save(path)


def write_new_text(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text lines to a folder that must not exist yet."""
    lines.write.mode("errorifexists").text(path)


def number_sorted_rows(sorted_df: DataFrame, name: str = "line_no") -> DataFrame:
    """Materialise a globally sorted DataFrame and number its rows from 1 in that order.

    No single-partition window: each partition's rows are counted, a running sum over the (few)
    partition counts gives each partition's offset, and rows add their index in the partition.
    """
    spark = sorted_df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    fixed = sorted_df.checkpoint(eager=True)
    ided = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = ided.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + index_in_partition + F.lit(1)
    )
    return numbered.drop("_pid", "_mid", "_off"), fixed


def write_ordered_text(spark: SparkSession, sorted_lines: DataFrame, path: str) -> DataFrame:
    """Write the ``value`` column of a sorted DataFrame so that files read in name order give the
    rows in order; returns ``(line_no, value)``."""
    numbered, fixed = number_sorted_rows(sorted_lines.select("value"))
    # The checkpointed partitions are in sort order and part files are named by partition index.
    write_new_text(fixed.select("value"), path)
    return numbered.select("line_no", "value")
