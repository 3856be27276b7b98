"""Top tokens of each window of many feeds, reported when the window closes.

The input has one row per message: ``feed``, ``part``, ``number``, ``at`` and ``text``. A message whose feed, part and
number were there before is a copy. The watermark at a message is the latest time among smaller numbers of its part,
less a delay, and the message is late for every window that ends by then. Put the other way round: for each part and
window there is a first number whose time is past the window's end by the delay, and messages behind it are late. So
whether a message counts depends on the messages alone, not on the order in which files or batches bring them.

A feed without parts and numbers (both null) has no late messages: its lines are stamped as they are taken.

A window closes once all parts of its feed seen so far have passed its end by the delay. Each batch writes its messages,
and a summary of them by second. It then works out the windows that it closes, and those closed ones whose messages or
first late number it changes. A later report of a window replaces the one before. A batch reads the messages of the
hours in which such windows lie, and the summaries; only the messages of these windows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import tokens as T
from encore.sources.streams import union_streams
from encore.streaming.batches import read_batches, write_batch
from encore.streaming.runner import run_available

PART = ["feed", "part"]
WINDOW = ["feed", "window_start", "window_end"]
WINDOWS = "feed STRING, window_start TIMESTAMP, window_end TIMESTAMP"
MESSAGES = "feed STRING, part INT, number BIGINT, at TIMESTAMP, text STRING, hour BIGINT"
SECONDS = "feed STRING, part INT, at TIMESTAMP, low BIGINT, high BIGINT, latest TIMESTAMP"


def _hour(at: str):
    return F.floor(F.unix_seconds(at) / 3600).cast("bigint")


def _seconds(messages: DataFrame) -> DataFrame:
    """Lowest and highest number and latest time of each second of each part."""
    return messages.groupBy(*PART, F.date_trunc("second", "at").alias("at")).agg(
        F.min("number").alias("low"), F.max("number").alias("high"), F.max("at").alias("latest")
    )


def first_late_numbers(windows: DataFrame, seconds: DataFrame, delay_seconds: int) -> DataFrame:
    """For each part and window end in ``windows``, the ``limit`` behind which numbers are late; null if there is none."""
    asked = windows.select(
        *PART, "window_end", (F.col("window_end") + F.make_dt_interval(secs=F.lit(delay_seconds))).alias("at")
    ).distinct()
    known = seconds.where("low is not null").select(*PART, "at", "low")
    # From the latest time backwards, the lowest number so far.
    later = Window.partitionBy(*PART).orderBy(F.desc("at"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("limit", F.min("low").over(later))
    return both.where("window_end is not null").select(*PART, "window_end", "limit")


def judged(messages: DataFrame, windows: DataFrame, seconds: DataFrame, delay_seconds: int, sliding: bool) -> DataFrame:
    """Each message once in each of its windows that is in ``windows``, with ``late``."""
    asked = T.windowed(messages, "at", sliding).join(windows, WINDOW, "left_semi")
    numbered = asked.where("number is not null").dropDuplicates([*PART, "number", "window_end"])
    placed = numbered.unionByName(asked.where("number is null"))
    limits = first_late_numbers(placed, seconds, delay_seconds)
    late = F.coalesce(F.col("number") > F.col("limit"), F.lit(False))
    return placed.join(limits, [*PART, "window_end"], "left").withColumn("late", late).drop("limit")


def _top(placed: DataFrame, k: int) -> DataFrame:
    counts = T.tokens(placed.where("not late"), "text", WINDOW).groupBy(*WINDOW, "word").agg(F.count(F.lit(1)).alias("n"))
    return T.top_k(counts, k, WINDOW).select(*WINDOW, "place", "word", "n")


def _turned_late(seconds: DataFrame, batch_id: int, sliding: bool, delay_seconds: int) -> DataFrame:
    """Windows with messages from before batch ``batch_id`` that its numbers may turn late."""
    earlier = seconds.where(F.col("batch_id") != batch_id)
    held = T.windowed(earlier, "at", sliding).groupBy(*PART, "window_start", "window_end").agg(F.max("high").alias("high"))
    limits = first_late_numbers(held, seconds, delay_seconds)
    limits_before = first_late_numbers(held, earlier, delay_seconds).withColumnRenamed("limit", "limit_before")
    both = held.join(limits, [*PART, "window_end"]).join(limits_before, [*PART, "window_end"])
    lower = F.col("limit") < F.coalesce("limit_before", F.col("high"))
    return both.where(lower & (F.col("limit") < F.col("high"))).select(*WINDOW).distinct()


def _changed_windows(seconds: DataFrame, batch_id: int, sliding: bool, delay_seconds: int, line_delay_seconds: int) -> DataFrame:
    """Windows that batch ``batch_id`` has messages for, closes, or may judge anew, and whether they are ``closed``."""
    delay = F.make_dt_interval(secs=F.when(F.col("part").isNull(), line_delay_seconds).otherwise(delay_seconds))
    is_new = F.col("batch_id") == batch_id
    parts = seconds.groupBy(*PART).agg(
        (F.max("latest") - delay).alias("now"),
        (F.max(F.when(~is_new, F.col("latest"))) - delay).alias("before"),
    )
    feeds = parts.groupBy("feed").agg(F.min("now").alias("now"), F.min("before").alias("before"))
    windows = T.windowed(seconds, "at", sliding).groupBy(*WINDOW).agg(F.bool_or(is_new).alias("is_new"))
    closed = F.col("window_end") <= F.col("now")
    closes = closed & F.coalesce(F.col("window_end") > F.col("before"), F.lit(True))
    turned = _turned_late(seconds, batch_id, sliding, delay_seconds).withColumn("turned", F.lit(True))
    known = windows.join(feeds, "feed").join(turned, WINDOW, "left")
    return known.where(F.col("is_new") | closes | F.col("turned")).select(*WINDOW, closed.alias("closed"))


def closing_top_tokens(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    k: int,
    sliding: bool = False,
    delay_seconds: int = 10,
    line_delay_seconds: int = 0,
) -> DataFrame:
    """Places 1 to ``k`` of each feed and window, as ``(feed, window_start, window_end, place, word, n)``.

    Windows of numbered feeds close ``delay_seconds`` behind the latest time, those of other feeds
    ``line_delay_seconds``.

    Reports can be read as soon as windows close (:func:`reported`), late messages as they come
    (:func:`late_messages`). The end of the input closes what is still open: the returned rows hold those windows too.
    They are not written as reports, so a run that resumes still reports them once they close."""
    spark = messages.sparkSession

    def placed_in(windows: DataFrame, seconds: DataFrame) -> DataFrame:
        ends = windows.select(_hour("window_start").alias("a"), _hour("window_end").alias("b"))
        hours = [r.hour for r in ends.select(F.explode(F.array("a", "b")).alias("hour")).distinct().collect()]
        held = read_batches(spark, f"{out}/messages", MESSAGES).where(F.col("hour").isin(hours)).drop("hour", "batch_id")
        return judged(held, windows, seconds, delay_seconds, sliding)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("at is not null").withColumn("hour", _hour("at")), f"{out}/messages", batch_id, ["hour"])
        write_batch(_seconds(batch.where("at is not null")), f"{out}/seconds", batch_id)
        seconds = read_batches(spark, f"{out}/seconds", SECONDS)
        changed = _changed_windows(seconds, batch_id, sliding, delay_seconds, line_delay_seconds).persist()
        placed = placed_in(changed, seconds).persist()
        write_batch(placed.where("late").select(*PART, "number", "window_start", "window_end", "at", "text"), f"{out}/late", batch_id)
        write_batch(_top(placed.join(changed.where("closed"), WINDOW, "left_semi"), k), f"{out}/reports", batch_id)
        # Readers go by this list, so it comes last.
        write_batch(changed, f"{out}/windows", batch_id)
        placed.unpersist()
        changed.unpersist()

    run_available(messages.writeStream.foreachBatch(sink), checkpoint, spark=spark)
    still_open = _latest_windows(spark, out).where("not closed")
    top = _top(placed_in(still_open, read_batches(spark, f"{out}/seconds", SECONDS)), k)
    return union_streams([reported(spark, out), top])


def _latest_windows(spark: SparkSession, out: str) -> DataFrame:
    """The latest batch that worked out each window."""
    rows = read_batches(spark, f"{out}/windows", f"{WINDOWS}, closed BOOLEAN")
    return rows.groupBy(*WINDOW).agg(F.max("batch_id").alias("batch_id"), F.bool_or("closed").alias("closed"))


def reported(spark: SparkSession, out: str) -> DataFrame:
    """The reports of all windows closed so far."""
    rows = read_batches(spark, f"{out}/reports", f"{WINDOWS}, place INT, word STRING, n BIGINT")
    current = rows.join(_latest_windows(spark, out).where("closed"), [*WINDOW, "batch_id"], "left_semi")
    return current.select(*WINDOW, "place", "word", "n")


def late_messages(spark: SparkSession, out: str) -> DataFrame:
    """Each late message with each window that it missed."""
    schema = "feed STRING, part INT, number BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, at TIMESTAMP, text STRING"
    rows = read_batches(spark, f"{out}/late", schema)
    return rows.join(_latest_windows(spark, out), [*WINDOW, "batch_id"], "left_semi").select(*[f.split()[0] for f in schema.split(", ")])
