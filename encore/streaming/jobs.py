"""Stream jobs: each runs a stream to the end of the available input, or until it is stopped
(:mod:`encore.streaming.runner`), and publishes its result.

Every job takes a streaming DataFrame (from :mod:`encore.sources.streams`), an output folder and a
checkpoint folder. Window counts are written batch by batch and added up when read
(:mod:`encore.streaming.batches`), so a late row adds to its window whenever it arrives; running counts are read from
Spark's state store. Calling a job again with the same folders resumes after the last committed
micro-batch; the published result then covers the new input as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.names import name_key
from encore.functions.text import decode_utf8
from encore.operators import tokens as T
from encore.operators.messages import RECORD_KEY
from encore.operators.records import valid_plays
from encore.sources.streams import union_streams
from encore.streaming.batches import batch_sink, read_batches, read_or_empty
from encore.streaming.closing import closing_top_tokens
from encore.streaming.deliveries import first_deliveries
from encore.streaming.runner import run_available, state

WINDOW_COUNTS = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, n BIGINT"
HLL_LG_K = 14
WINDOW_KEYS = ["window_start", "window_end", "word"]


def _batch_counts(
    stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], out: str, checkpoint: str, schema: str
) -> DataFrame:
    """Run ``stream`` and add up what ``reduce_batch`` counts in each batch: ``n`` by all other columns of ``schema``."""
    run_available(stream.writeStream.foreachBatch(batch_sink(out, reduce_batch)), checkpoint, spark=stream.sparkSession)
    rows = read_batches(stream.sparkSession, out, schema).drop("batch_id")
    return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n"))


# Socket-like line streams: (received_at, line) -------------------------------------------------


def line_window_counts(
    lines: DataFrame, out: str, checkpoint: str, sliding: bool = False, ts: str = "received_at",
    text: str = "line",
) -> DataFrame:
    """Token counts per window of a line stream; late rows count in their own window."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return T.window_token_counts(T.tokens(batch, text, [ts]), ts, sliding)

    return _batch_counts(lines, reduce_batch, out, checkpoint, WINDOW_COUNTS)


def minute_token_counts(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """``(minute, word, n)`` of a line stream; late lines count in their own minute."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        minute = F.window("received_at", "1 minute")["start"].alias("minute")
        return T.tokens(batch.select(minute, "line"), "line", ["minute"]).groupBy("minute", "word").agg(F.count(F.lit(1)).alias("n"))

    return _batch_counts(lines, reduce_batch, out, checkpoint, "minute TIMESTAMP, word STRING, n BIGINT")


def closed_window_top_k(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    k: int = 3,
    lateness_seconds: int | None = None,
    ts: str = "received_at",
    text: str = "line",
) -> DataFrame:
    """Top ``k`` tokens per sliding window, from all its lines.

    Windows are ranked when the stream has delivered its input. With ``lateness_seconds`` a window is
    reported in the batch where the latest time seen, less the lateness, passes its end; a line that comes
    later still puts that report right (:mod:`encore.streaming.closing`)."""
    if lateness_seconds is None:
        counts = line_window_counts(lines, f"{out}/counts", checkpoint, True, ts, text)
        top = T.top_k(counts, k, ["window_start"])
    else:
        messages = lines.select(
            F.lit("lines").alias("feed"),
            F.lit(None).cast("int").alias("part"),
            F.lit(None).cast("bigint").alias("number"),
            F.col(ts).alias("at"),
            F.col(text).alias("text"),
        )
        top = closing_top_tokens(messages, out, checkpoint, k, sliding=True, line_delay_seconds=lateness_seconds)
    return top.select("window_start", "window_end", "place", "word", "n")


def running_token_counts(words: DataFrame, checkpoint: str) -> DataFrame:
    """Running count per token, which never expires. The counts are in Spark's state store and are read from there, as
    they were after the last micro-batch; there is no other copy of them."""
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.outputMode("update").format("noop"), checkpoint, spark=words.sparkSession)
    return state(words.sparkSession, checkpoint, "word STRING, n BIGINT")


def new_tokens_per_window(lines: DataFrame, checkpoint: str) -> DataFrame:
    """Per 5-second window with rows: tokens whose earliest occurrence falls in it.

    One streaming aggregation keeps, in checkpointed state, the earliest time of every token and
    every window that holds rows (keyed by kind and value), so a late row can still move a token to an
    earlier window."""
    token_keys = T.tokens(lines, "line", ["received_at"]).select(
        F.lit("token").alias("kind"), F.col("word").alias("key"), "received_at"
    )
    window_keys = T.windowed(lines, "received_at").select(
        F.lit("window").alias("kind"),
        F.col("window_start").cast("string").alias("key"),
        F.col("window_start").alias("received_at"),
    )
    earliest = (
        token_keys.unionByName(window_keys)
        .groupBy("kind", "key")
        .agg(F.min("received_at").alias("first_seen"))
    )
    run_available(earliest.writeStream.outputMode("update").format("noop"), checkpoint, spark=lines.sparkSession)
    seen = state(lines.sparkSession, checkpoint, "kind STRING, key STRING, first_seen TIMESTAMP")
    # A window with rows has its own key, so one pass over the state finds it even where no token is new.
    new_tokens = F.count(F.when(F.col("kind") == "token", F.lit(1))).alias("new_tokens")
    return T.windowed(seen, "first_seen").groupBy("window_start").agg(new_tokens)


def distinct_tokens_per_window(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Approximate distinct tokens per 5-second window from mergeable HLL sketches: each batch
    lands one sketch per window, and sketches of the same window are unioned."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        words = T.tokens(batch, "line", ["received_at"]).select("received_at", "word")
        # A line of commas has no token, but its window counts all the same.
        lines = batch.select("received_at", F.lit(None).cast("string").alias("word"))
        # Sketch a 64-bit hash of the token: the sketch ignores empty strings, the hash does not.
        token = F.when(F.col("word").isNotNull(), F.xxhash64("word"))
        return (
            T.windowed(words.unionByName(lines), "received_at")
            .groupBy("window_start")
            .agg(F.hll_sketch_agg(token, HLL_LG_K).alias("sketch"))
        )

    run_available(lines.writeStream.foreachBatch(batch_sink(out, reduce_batch)), checkpoint, spark=lines.sparkSession)
    sketches = read_batches(lines.sparkSession, out, "window_start TIMESTAMP, sketch BINARY")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct")
    return sketches.groupBy("window_start").agg(estimate)


# Spooled events: (spooled_at, file_path, body) -------------------------------------------------


def spool_window_counts(events: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Token counts per 5-second window of spooled event bodies (decoded as UTF-8)."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        text = batch.select("spooled_at", decode_utf8("body").alias("text"))
        return T.window_token_counts(T.tokens(text, "text", ["spooled_at"]), "spooled_at")

    return _batch_counts(events, reduce_batch, out, checkpoint, WINDOW_COUNTS)


# Topic records: (key, value, topic, partition, offset, timestamp, timestampType) --------------


def _topic_tokens(records: DataFrame) -> DataFrame:
    text = records.select("topic", "timestamp", decode_utf8("value").alias("text"))
    return T.tokens(text, "text", ["topic", "timestamp"])


def topic_window_counts(
    records: DataFrame, out: str, checkpoint: str, sliding: bool = False
) -> DataFrame:
    """Per-topic token counts per window; each record counts once however often delivered."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return T.window_token_counts(_topic_tokens(batch), "timestamp", sliding, by=["topic"])

    return _batch_counts(first_deliveries(records), reduce_batch, out, checkpoint, f"topic STRING, {WINDOW_COUNTS}")


def topic_running_token_counts(records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running token counts over all topics; each record counts once however often delivered."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        return _topic_tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    return _batch_counts(first_deliveries(records), reduce_batch, out, checkpoint, "word STRING, n BIGINT")


def artist_mentions(records: DataFrame, names: str, out: str, checkpoint: str) -> DataFrame:
    """Count how often topic records name artists. ``names`` is a Parquet folder of ``(name_key, artists)``.

    Each batch writes its mentions alone, not all of its tokens. :func:`mentions` reads them, also while this runs."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        counts = T.window_token_counts(_topic_tokens(batch), "timestamp", by=["topic"])
        # Keys are made for the different tokens of a window, not for each occurrence.
        keyed = counts.withColumn("name_key", name_key("word")).groupBy("window_start", "topic", "name_key")
        known = batch.sparkSession.read.parquet(names).select("name_key")
        return keyed.agg(F.sum("n").alias("n")).join(known, "name_key", "left_semi")

    run_available(first_deliveries(records).writeStream.foreachBatch(batch_sink(out, reduce_batch)), checkpoint, spark=records.sparkSession)
    return mentions(records.sparkSession, names, out)


def mentions(spark: SparkSession, names: str, out: str) -> DataFrame:
    """``(window_start, name_key, mentions, topics, artists)`` of the batches that :func:`artist_mentions` has written."""
    rows = read_batches(spark, out, "window_start TIMESTAMP, topic STRING, name_key STRING, n BIGINT")
    counts = rows.groupBy("window_start", "name_key").agg(F.sum("n").alias("mentions"), F.countDistinct("topic").alias("topics"))
    return counts.join(spark.read.parquet(names), "name_key").select("window_start", "name_key", "mentions", "topics", "artists")


def producer_activity(records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """First and last time and number of records per producer key, minute since the epoch and topic.

    Each record counts once however often delivered; records without a key are left out."""
    by = ["key", "minute", "topic"]

    def reduce_batch(batch: DataFrame) -> DataFrame:
        minute = F.floor(F.unix_seconds("timestamp") / 60).cast("bigint").alias("minute")
        return batch.groupBy("key", minute, "topic").agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records")
        )

    fresh = first_deliveries(records.where("key is not null"))
    run_available(fresh.writeStream.foreachBatch(batch_sink(out, reduce_batch)), checkpoint, spark=records.sparkSession)
    schema = "key BINARY, minute BIGINT, topic STRING, first TIMESTAMP, last TIMESTAMP, records BIGINT"
    rows = read_batches(records.sparkSession, out, schema)
    return rows.groupBy(*by).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))


def land_topic_records(records: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Land records verbatim, once each, into ``table`` partitioned by topic. Spark's file sink notes the files
    of each finished batch in the table itself, and readers see no others."""
    landing = first_deliveries(records).writeStream.format("parquet").partitionBy("topic").option("path", table)
    run_available(landing, checkpoint, spark=records.sparkSession)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in records.schema)
    return read_or_empty(records.sparkSession, table, schema).select(*records.columns)


def watermarked_window_counts(
    records: DataFrame, out: str, checkpoint: str, delay: str = "30 seconds"
) -> DataFrame:
    """Sliding 10-second counts on record time that a watermark closes: rows older than the
    watermark are dropped, copies within the watermark collapse, and each window is written once
    when the watermark passes its end (append mode into a Parquet folder)."""
    timed = records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    counts = (
        _topic_tokens(timed)
        .groupBy(F.window("timestamp", "10 seconds", "5 seconds").alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
        )
    )
    run_available(counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, spark=records.sparkSession)
    return read_or_empty(records.sparkSession, out, WINDOW_COUNTS)


# Several sources together ----------------------------------------------------------------------


def all_source_window_counts(
    socket: DataFrame, topics: DataFrame, spool: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Token counts per 5-second window over three sources in one query (one checkpoint tracks
    each source's progress), with per-source counts."""

    def text_of(rows: DataFrame, source: str, at: str, text: Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(at).alias("at"), text.alias("text"))

    texts = union_streams(
        [
            text_of(socket, "socket", "received_at", F.col("line")),
            text_of(first_deliveries(topics), "topic", "timestamp", decode_utf8("value")),
            text_of(spool, "spool", "spooled_at", decode_utf8("body")),
        ]
    )

    def reduce_batch(batch: DataFrame) -> DataFrame:
        placed = T.windowed(T.tokens(batch, "text", ["source", "at"]), "at")
        return placed.groupBy("source", "window_start", "word").agg(F.count(F.lit(1)).alias("n"))

    schema = "source STRING, window_start TIMESTAMP, word STRING, n BIGINT"
    partials = _batch_counts(texts, reduce_batch, out, checkpoint, schema)

    def share(name: str):
        return F.coalesce(F.sum(F.when(F.col("source") == name, F.col("n"))), F.lit(0)).cast("bigint")

    return (
        partials.groupBy("window_start", "word")
        .agg(share("socket").alias("socket_n"), share("topic").alias("topic_n"), share("spool").alias("spool_n"))
        .withColumn("n", F.col("socket_n") + F.col("topic_n") + F.col("spool_n"))
    )


# Keyed totals ----------------------------------------------------------------------------------


def user_artist_totals(plays: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Totals per ``(user_id, artist_id)``, kept up by merging every micro-batch of listening rows into ``table``."""

    def reduce_batch(batch: DataFrame) -> DataFrame:
        total = F.sum(F.col("play_count").cast("bigint")).alias("total_plays")
        return valid_plays(batch).groupBy("user_id", "artist_id").agg(total, F.count(F.lit(1)).alias("play_rows"))

    run_available(plays.writeStream.foreachBatch(batch_sink(table, reduce_batch)), checkpoint, spark=plays.sparkSession)
    schema = "user_id BIGINT, artist_id BIGINT, total_plays BIGINT, play_rows BIGINT"
    rows = read_batches(plays.sparkSession, table, schema)
    return rows.groupBy("user_id", "artist_id").agg(
        F.sum("total_plays").alias("total_plays"), F.sum("play_rows").alias("play_rows")
    )
