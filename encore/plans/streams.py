"""Stream jobs over the replayed feeds: ``socket_lines``, ``spool_events`` and ``topic_records``.

Where a job takes the tables folder, it also takes live sources: a mapping from table names to streams with the
columns of those tables (:mod:`encore.sources.streams` has readers for sockets, topics and spool folders).

Each job reads its table as a file stream (every file once, progress in the checkpoint), runs to
the end of the available input, and returns the published result. Output and checkpoint folders
are new folders below ``spark.checkpoint.dir`` unless given; passing the same folders again resumes
the stream where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import decode_utf8
from encore.operators import messages as M
from encore.operators import tokens as T
from encore.operators.artists import named_keys
from encore.session import fresh_folder
from encore.sinks import write_new_table
from encore.sources.streams import table_stream, union_streams
from encore.sources.tables import TABLE_COLUMNS, read_table, table_path
from encore.streaming import jobs as J
from encore.streaming.closing import closing_top_tokens
from encore.streaming.ordered import ordered_top_tokens

#: Input of a micro-batch. Each one has costs of its own for every partition of the state, so small files go together.
MAX_BYTES_PER_TRIGGER = 1 << 30
#: Files of a micro-batch instead, where a number is set.
MAX_FILES_PER_TRIGGER: int | None = None


def _folders(spark: SparkSession, job: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_folder(spark, job)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _stream(
    spark: SparkSession, tables_dir: str | Mapping[str, DataFrame], name: str, max_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    if isinstance(tables_dir, Mapping):
        return tables_dir[name].select(*TABLE_COLUMNS[name])
    return table_stream(
        spark, table_path(tables_dir, name), TABLE_COLUMNS[name], MAX_FILES_PER_TRIGGER, max_bytes
    )


def _write_report(spark: SparkSession, report: DataFrame, out: str) -> DataFrame:
    """Write a top-k report to a new folder of its own under ``out`` (a resumed job writes a
    fresh report next to the earlier ones) and return it."""
    path = f"{out}/reports/{uuid.uuid4().hex}"
    write_new_table(report, path)
    return spark.read.parquet(path)


# Socket lines ----------------------------------------------------------------------------------


def message_tokens(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """One row per token of every socket line, with its position in the line."""
    lines = read_table(spark, tables_dir, "socket_lines")
    return T.positioned_tokens(lines, "line", ["received_at"]).select(
        "received_at", F.col("position").cast("int").alias("position"), "word"
    )


def stream_batch_token_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Token counts per 5-second window of the socket stream."""
    out, checkpoint = _folders(spark, "stream_batch_token_counts", out, checkpoint)
    return J.line_window_counts(_stream(spark, tables_dir, "socket_lines"), out, checkpoint)


def stream_sliding_token_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Token counts over 10-second windows sliding every 5 seconds."""
    out, checkpoint = _folders(spark, "stream_sliding_token_counts", out, checkpoint)
    return J.line_window_counts(_stream(spark, tables_dir, "socket_lines"), out, checkpoint, sliding=True)


def stream_hot_words(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Top 3 tokens per sliding window, late lines included. Windows are ranked after the stream has
    delivered all its rows; with ``lateness_seconds``, as soon as that time has passed since their end."""
    out, checkpoint = _folders(spark, "stream_hot_words", out, checkpoint)
    report = J.closed_window_top_k(
        _stream(spark, tables_dir, "socket_lines"), out, checkpoint, 3, lateness_seconds
    )
    return _write_report(spark, report, out)


def stream_running_token_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Running count of every token since the stream started, kept in the state store."""
    _, checkpoint = _folders(spark, "stream_running_token_counts", None, checkpoint)
    words = T.tokens(_stream(spark, tables_dir, "socket_lines"), "line")
    return J.running_token_counts(words, checkpoint)


def stream_new_tokens_per_batch(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Tokens seen for the first time, per 5-second window."""
    _, checkpoint = _folders(spark, "stream_new_tokens_per_batch", None, checkpoint)
    return J.new_tokens_per_window(_stream(spark, tables_dir, "socket_lines"), checkpoint)


def stream_distinct_tokens_approx(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Approximate distinct tokens per 5-second window from HLL sketches."""
    out, checkpoint = _folders(spark, "stream_distinct_tokens_approx", out, checkpoint)
    return J.distinct_tokens_per_window(_stream(spark, tables_dir, "socket_lines"), out, checkpoint)


def stream_trending_words(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The ten tokens of each minute that rise most above their level in the ten minutes before."""
    out, checkpoint = _folders(spark, "stream_trending_words", out, checkpoint)
    counts = J.minute_token_counts(_stream(spark, tables_dir, "socket_lines"), f"{out}/counts", checkpoint)
    # Several steps read the merged counts, so they are written once.
    return _write_report(spark, T.trending(_write_report(spark, counts, f"{out}/merged"), 10), out)


def stream_hot_words_final(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Top 3 tokens per sliding window of the relayed lines, reported once when a watermark 10 seconds behind
    closes the window. Lines too late for a window are under ``out/kind=late`` with the window they missed."""
    out, checkpoint = _folders(spark, "stream_hot_words_final", out, checkpoint)
    # One task sees all lines of a batch, in their order.
    lines = _stream(spark, tables_dir, "relayed_lines", 64 << 20).select(
        F.col("line_id").alias("number"), F.col("received_at").alias("at"), F.col("line").alias("text")
    )
    return ordered_top_tokens(lines, out, checkpoint, 3)


def stream_batch_totals(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Lines, tokens, empty tokens and distinct tokens per 5-second window."""
    lines = T.windowed(read_table(spark, tables_dir, "socket_lines"), "received_at")
    per_window_lines = lines.groupBy("window_start").agg(F.count(F.lit(1)).alias("lines"))
    per_window_tokens = (
        T.tokens(lines, "line", ["window_start"])
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count(F.when(T.is_empty_token(), F.lit(1))).alias("empty_tokens"),
            F.countDistinct("word").alias("distinct_tokens"),
        )
    )
    return per_window_lines.join(per_window_tokens, "window_start", "left").select(
        "window_start",
        "lines",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["tokens", "empty_tokens", "distinct_tokens"]],
    )


# Spooled events --------------------------------------------------------------------------------


def spool_top_tokens(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Top 30 tokens per 5-second window of spooled lines, written as a report folder."""
    out, checkpoint = _folders(spark, "spool_top_tokens", out, checkpoint)
    counts = J.spool_window_counts(_stream(spark, tables_dir, "spool_events"), f"{out}/counts", checkpoint)
    report = T.top_k(counts, 30, ["window_start"]).select(
        "window_start", "window_end", "place", "word", "n"
    )
    return _write_report(spark, report, out)


def spool_body_decode(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Spooled bodies decoded as UTF-8, flagged when not well formed."""
    return M.decoded_bodies(read_table(spark, tables_dir, "spool_events"))


def spool_undecodable_bodies(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Spooled events that are not valid UTF-8, bytes kept, written to their own folder."""
    path = out or fresh_folder(spark, "spool_undecodable_bodies")
    write_new_table(M.undecodable_bodies(read_table(spark, tables_dir, "spool_events")), path)
    return spark.read.parquet(path)


def spool_file_token_counts(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Token counts per spooled source file (null file path as its own group)."""
    events = read_table(spark, tables_dir, "spool_events")
    text = events.select("file_path", decode_utf8("body").alias("text"))
    return T.tokens(text, "text", ["file_path"]).groupBy("file_path", "word").agg(
        F.count(F.lit(1)).alias("n")
    )


def spool_file_manifest(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Events, bytes, time span and undecodable events per spooled file."""
    return M.file_manifest(read_table(spark, tables_dir, "spool_events"))


# Topic records ---------------------------------------------------------------------------------


def topic_batch_token_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per-topic token counts per 5-second window; each record once."""
    out, checkpoint = _folders(spark, "topic_batch_token_counts", out, checkpoint)
    return J.topic_window_counts(_stream(spark, tables_dir, "topic_records"), out, checkpoint)


def topic_fanin_token_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Token counts per 5-second window over all topics.

    One query reads all topics, so they count side by side while it runs, and a topic that appears later joins in."""
    out, checkpoint = _folders(spark, "topic_fanin_token_counts", out, checkpoint)
    counts = J.topic_window_counts(_stream(spark, tables_dir, "topic_records"), out, checkpoint)
    return counts.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))


def topic_hot_words(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Top 3 tokens per topic and sliding window, ranked after all records are in."""
    out, checkpoint = _folders(spark, "topic_hot_words", out, checkpoint)
    counts = J.topic_window_counts(
        _stream(spark, tables_dir, "topic_records"), f"{out}/counts", checkpoint, sliding=True
    )
    report = T.top_k(counts, 3, ["topic", "window_start"]).select(
        "topic", "window_start", "window_end", "place", "word", "n"
    )
    return _write_report(spark, report, out)


def topic_running_token_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running token counts across all topics, each record once."""
    out, checkpoint = _folders(spark, "topic_running_token_counts", out, checkpoint)
    return J.topic_running_token_counts(_stream(spark, tables_dir, "topic_records"), out, checkpoint)


def topic_raw_ingest(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Records landed verbatim and once each into a table partitioned by topic."""
    out, checkpoint = _folders(spark, "topic_raw_ingest", out, checkpoint)
    return J.land_topic_records(_stream(spark, tables_dir, "topic_records"), out, checkpoint)


def topic_watermarked_window_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Sliding 10-second counts on record time, closed by a watermark, late records dropped."""
    out, checkpoint = _folders(spark, "topic_watermarked_window_counts", out, checkpoint)
    return J.watermarked_window_counts(_stream(spark, tables_dir, "topic_records"), out, checkpoint)


def producer_sessions(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Sessions of each producer over all topics; more than 60 seconds without a record end one."""
    out, checkpoint = _folders(spark, "producer_sessions", out, checkpoint)
    activity = J.producer_activity(_stream(spark, tables_dir, "topic_records"), out, checkpoint)
    return M.sessions(activity)


def live_artist_mentions(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """How often tokens of all topics name artists of the directory, per 5-second window and name.

    Names agree if they differ only in case, white space and Unicode form. The directory is read when the job starts;
    a resumed job counts names that were added meanwhile from then on, and leaves out names that are gone. With live
    sources, ``tables_dir["artist_names"]`` is a DataFrame of the directory."""
    out, checkpoint = _folders(spark, "live_artist_mentions", out, checkpoint)
    live = isinstance(tables_dir, Mapping)
    directory = tables_dir["artist_names"] if live else read_table(spark, tables_dir, "artist_names")
    names = f"{out}/names/{uuid.uuid4().hex}"
    by_name = named_keys(directory).where("name_key != ''").groupBy("name_key")
    write_new_table(by_name.agg(F.countDistinct("artist_id").alias("artists")), names)
    return J.artist_mentions(_stream(spark, tables_dir, "topic_records"), names, f"{out}/mentions", checkpoint)


def topic_value_decode(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Each distinct record's value decoded once, flagged when not valid UTF-8."""
    return M.decoded_records(read_table(spark, tables_dir, "topic_records"))


def topic_redeliveries(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Records delivered more than once."""
    return M.redeliveries(read_table(spark, tables_dir, "topic_records"))


def topic_late_records(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Records more than 10 seconds older than earlier records of their partition."""
    return M.late_records(read_table(spark, tables_dir, "topic_records"))


def topic_partition_summary(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Health summary per topic partition."""
    return M.partition_summary(read_table(spark, tables_dir, "topic_records"))


def topic_key_skew(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Records per producer key and topic, with the key's share of its topic."""
    return M.key_skew(read_table(spark, tables_dir, "topic_records"))


def topic_offset_gaps(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Runs of missing offsets inside each partition's offset range."""
    return M.offset_gaps(read_table(spark, tables_dir, "topic_records"))


# All sources -----------------------------------------------------------------------------------


def all_sources_token_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Token counts per 5-second window over socket, topic and spool feeds, per source."""
    out, checkpoint = _folders(spark, "all_sources_token_counts", out, checkpoint)
    return J.all_source_window_counts(
        _stream(spark, tables_dir, "socket_lines"),
        _stream(spark, tables_dir, "topic_records"),
        _stream(spark, tables_dir, "spool_events"),
        out,
        checkpoint,
    )


def live_top_tokens(
    spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Top 30 tokens per 5-second window of the spooled lines and of each topic, reported when it closes.

    With ``spark.encore.trigger.interval`` set, the job runs until its query is stopped;
    :func:`encore.streaming.closing.reported` reads the reports meanwhile. Topic records more than 10 seconds behind
    their partition miss windows that are over; :func:`encore.streaming.closing.late_messages` reads those."""
    out, checkpoint = _folders(spark, "live_top_tokens", out, checkpoint)
    spool = _stream(spark, tables_dir, "spool_events").select(
        F.lit("spool").alias("feed"),
        F.lit(None).cast("int").alias("part"),
        F.lit(None).cast("bigint").alias("number"),
        F.col("spooled_at").alias("at"),
        decode_utf8("body").alias("text"),
    )
    topics = _stream(spark, tables_dir, "topic_records").select(
        F.concat(F.lit("topic/"), "topic").alias("feed"),
        F.col("partition").cast("int").alias("part"),
        F.col("offset").alias("number"),
        F.col("timestamp").alias("at"),
        decode_utf8("value").alias("text"),
    )
    top = closing_top_tokens(union_streams([spool, topics]), out, checkpoint, 30)
    return top.select("feed", "window_start", "place", "word", "n")


# Keyed upsert ----------------------------------------------------------------------------------


def user_artist_totals_upsert(
    spark: SparkSession, tables_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per-(user, artist) totals maintained by merging micro-batches of listening rows."""
    table, checkpoint = _folders(spark, "user_artist_totals_upsert", table, checkpoint)
    return J.user_artist_totals(_stream(spark, tables_dir, "artist_plays"), table, checkpoint)
