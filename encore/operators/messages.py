"""Message records from the topic feed and the spool feed: decoding, identity and health.

Topic records are identified by ``(topic, partition, offset)``; copies of one record are
redeliveries and count once. Ordered scans over a partition's offsets (late records, offset gaps)
run in two levels so that one large partition never lands in one task: offsets are cut into
fixed-size blocks, each block is scanned on its own, and a small per-block summary carries what
earlier or later blocks contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import decode_utf8, is_utf8

RECORD_KEY = ["topic", "partition", "offset"]
OFFSET_BLOCK = 1_000_000


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity; copies are identical, so any copy stands for the record."""
    return records.dropDuplicates(RECORD_KEY)


def decoded_records(records: DataFrame) -> DataFrame:
    """Distinct records with ``text`` (UTF-8, invalid subparts replaced) and ``valid_utf8``."""
    return distinct_records(records).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("value").alias("text"),
        is_utf8("value").alias("valid_utf8"),
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Records that occur on two or more rows, with their number of deliveries."""
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, deliveries, offset range, missing offsets, tombstones, times."""
    per_record = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("value").isNull().cast("int")).alias("is_null"),
        F.min("timestamp").alias("ts_min"),
        F.max("timestamp").alias("ts_max"),
    )
    return (
        per_record.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("copies").alias("deliveries"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum("is_null").cast("bigint").alias("null_values"),
            F.min("ts_min").alias("first_ts"),
            F.max("ts_max").alias("last_ts"),
        )
        .withColumn(
            "missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
        )
        .select(
            "topic",
            "partition",
            "records",
            "deliveries",
            "min_offset",
            "max_offset",
            "missing_offsets",
            "null_values",
            "first_ts",
            "last_ts",
        )
    )


def _blocked(records: DataFrame, block: int) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Each maximal run of offsets missing strictly inside a partition's offset range."""
    offsets = _blocked(records.select("topic", "partition", "offset").distinct(), block)
    part = ["topic", "partition"]
    # Within a block, the next offset present; the last offset of a block looks up the first
    # offset of the next non-empty block in a per-block summary (one row per block).
    in_block = Window.partitionBy(*part, "block").orderBy("offset")
    blocks = offsets.groupBy(*part, "block").agg(F.min("offset").alias("first_offset"))
    next_block = Window.partitionBy(*part).orderBy("block")
    blocks = blocks.select(
        *part, "block", F.lead("first_offset").over(next_block).alias("next_block_first")
    )
    with_next = (
        offsets.withColumn("next_in_block", F.lead("offset").over(in_block))
        .join(blocks, [*part, "block"], "left")
        .withColumn("next_offset", F.coalesce("next_in_block", "next_block_first"))
    )
    return with_next.where(F.col("next_offset") > F.col("offset") + 1).select(
        *part,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def late_records(records: DataFrame, lag_seconds: int = 10, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is more than ``lag_seconds`` earlier than the largest timestamp among
    records of the same partition with smaller offsets; ``lag_micros`` is that difference."""
    part = ["topic", "partition"]
    recs = _blocked(distinct_records(records).select(*part, "offset", "timestamp"), block)
    block_max = recs.groupBy(*part, "block").agg(F.max("timestamp").alias("block_max"))
    earlier_blocks = Window.partitionBy(*part).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_max.select(
        *part, "block", F.max("block_max").over(earlier_blocks).alias("before_block")
    )
    earlier_in_block = Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = recs.withColumn("before_in_block", F.max("timestamp").over(earlier_in_block)).join(
        carried, [*part, "block"], "left"
    )
    prior = F.greatest("before_in_block", "before_block")
    lag_micros = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    limit_micros = F.lit(lag_seconds * 1_000_000)
    return (
        scanned.withColumn("lag_micros", lag_micros)
        .where(F.col("lag_micros") > limit_micros)
        .select(*part, "offset", "timestamp", "lag_micros")
    )


def decoded_bodies(events: DataFrame) -> DataFrame:
    """Spooled events with ``text`` (UTF-8, invalid subparts replaced) and ``valid_utf8``."""
    return events.select(
        "spooled_at", "file_path", decode_utf8("body").alias("text"), is_utf8("body").alias("valid_utf8")
    )


def undecodable_bodies(events: DataFrame) -> DataFrame:
    """Spooled events whose bytes are not well-formed UTF-8, bytes kept."""
    return events.where(~is_utf8("body")).select("spooled_at", "file_path", "body")


def file_manifest(events: DataFrame) -> DataFrame:
    """Per spooled file: events, bytes, first and last spool time, undecodable events."""
    return events.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.octet_length("body")).cast("bigint").alias("bytes"),
        F.min("spooled_at").alias("first_spooled_at"),
        F.max("spooled_at").alias("last_spooled_at"),
        F.count(F.when(~is_utf8("body"), F.lit(1))).alias("undecodable"),
    )


def key_skew(records: DataFrame) -> DataFrame:
    """Per topic and producer key (null keys as one group): distinct records and their share of
    the topic's records, to spot hot keys that concentrate a topic partition."""
    per_key = distinct_records(records).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy(F.col("topic").alias("of")).agg(F.sum("records").alias("total"))
    return per_key.join(totals, F.col("topic").eqNullSafe(F.col("of"))).select(
        "topic", "key", "records", (F.col("records") / F.col("total")).alias("share")
    )


def sessions(activity: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessions of each producer key, from its activity per minute and topic.

    A record more than ``gap_seconds`` (60 at least) after the one before it starts a new session. Records of
    one minute always share a session, so a busy producer costs a row per minute and topic, not per record."""
    if gap_seconds < 60:
        raise ValueError("activity is kept by the minute: gap_seconds must be 60 at least")
    by_minute = Window.partitionBy("key").orderBy("minute")
    before = F.max("last").over(by_minute.rangeBetween(Window.unboundedPreceding, -1))
    first = F.min("first").over(Window.partitionBy("key", "minute"))
    silence = F.unix_micros("minute_first") - F.unix_micros("before")
    starts = F.col("before").isNull() | (silence > gap_seconds * 1_000_000)
    session_start = F.max(F.when(starts, F.col("minute_first"))).over(by_minute.rangeBetween(Window.unboundedPreceding, 0))
    return (
        activity.withColumn("before", before)
        .withColumn("minute_first", first)
        .withColumn("session_start", session_start)
        .groupBy("key", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("records").alias("records"),
            F.countDistinct("topic").alias("topics"),
        )
    )
