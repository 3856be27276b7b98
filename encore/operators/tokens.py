"""Tokenising, windowed counts and top-k, shared by batch and streaming jobs.

Tokens are the comma-separated parts of a text with JVM split semantics (trailing empty tokens
dropped, a text of only commas has none, an empty text has one empty token). They stay verbatim:
case, blanks, tabs and Unicode form distinguish tokens, and the empty token counts like any other.
Windows are event-time windows on a timestamp column, aligned to the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.fields import split_fields
from encore.functions.windows import sliding_window, tumbling_window

TOKEN_SEPARATOR = ","


def tokens(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text`` as ``word``, with the ``keep`` columns carried along.
    Null texts give no tokens."""
    keep = keep or []
    return df.select(*keep, F.explode(split_fields(text, TOKEN_SEPARATOR)).alias("word"))


def positioned_tokens(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """As :func:`tokens`, with the token's 0-based ``position`` in its text."""
    keep = keep or []
    return df.select(
        *keep, F.posexplode(split_fields(text, TOKEN_SEPARATOR)).alias("position", "word")
    )


def windowed(df: DataFrame, ts: str, sliding: bool = False) -> DataFrame:
    """Add ``window_start`` and ``window_end``: the 5-second window holding ``ts``, or, with
    ``sliding``, each of the two 10-second windows sliding every 5 seconds that hold it."""
    w = sliding_window(ts) if sliding else tumbling_window(ts)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def window_token_counts(
    token_rows: DataFrame, ts: str, sliding: bool = False, by: list[str] | None = None
) -> DataFrame:
    """``(*by, window_start, window_end, word, n)`` occurrence counts per window and token."""
    by = by or []
    return (
        windowed(token_rows, ts, sliding)
        .groupBy(*by, "window_start", "window_end", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_k(counts: DataFrame, k: int, per: list[str], count: str = "n") -> DataFrame:
    """Places 1..k per group ``per``: ``count`` descending, then ``word`` by code point."""
    order = Window.partitionBy(*per).orderBy(F.desc(count), F.asc("word"))
    return counts.withColumn("place", F.row_number().over(order).cast("int")).where(
        F.col("place") <= k
    )


def trending(counts: DataFrame, k: int, before: int = 10) -> DataFrame:
    """Places 1..k of each minute by rise, from counts ``(minute, word, n)``.

    ``expected`` is the token's share of the ``before`` minutes that went before, applied to all tokens of this
    minute (0 if there were none); the rise is ``n / (1 + expected)``. Ties go to the larger ``n``, then to
    the token by code point."""
    number = (F.unix_seconds("minute") / 60).cast("bigint")
    last_minutes = Window.partitionBy("word").orderBy("number").rangeBetween(-before, -1)
    numbered = counts.withColumn("number", number)
    totals = numbered.groupBy("number").agg(F.sum("n").alias("total"))
    # Each minute adds its total to the minutes after it.
    totals_before = (
        totals.select(F.explode(F.sequence(F.col("number") + 1, F.col("number") + before)).alias("number"), "total")
        .groupBy("number")
        .agg(F.sum("total").alias("total_before"))
    )
    expected = F.col("n_before").cast("double") * F.col("total") / F.col("total_before")
    risen = (
        numbered.withColumn("n_before", F.sum("n").over(last_minutes))
        .join(totals.join(totals_before, "number", "left"), "number")
        .withColumn("expected", F.coalesce(expected, F.lit(0.0)))
        .withColumn("rise", F.col("n") / (1 + F.col("expected")))
    )
    order = Window.partitionBy("minute").orderBy(F.desc("rise"), F.desc("n"), "word")
    return (
        risen.withColumn("place", F.row_number().over(order).cast("int"))
        .where(F.col("place") <= k)
        .select("minute", "place", "word", "n", "expected", "rise")
    )


def is_empty_token(word: Column | str = "word") -> Column:
    c = F.col(word) if isinstance(word, str) else word
    return c == F.lit("")
