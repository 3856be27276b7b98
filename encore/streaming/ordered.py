"""Top tokens of each window of one ordered source, reported once by a timer when the window closes.

Lines carry growing numbers and arrive in their order; a number that was there before is a copy. The watermark at a
line is the latest time of the lines before it, less a delay, and the line is late for windows that end by then.

All this is in Spark's own keyed state. Spark drops copies, by the numbers seen. A first processor knows the latest time
and places each line in its windows; it has all lines of a batch at once, so batches must be bounded. A second one holds the counts of each open window and a timer for its end. Spark's
watermark never runs ahead of that of the next line, so when the timer goes off, all lines to come are late. Reports and
late lines go to one table, whose files Spark notes batch by batch, so each is there once whatever fails.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from encore.functions.fields import split_fields
from encore.functions.windows import WINDOW_LENGTH, WINDOW_SLIDE
from encore.operators import tokens as T
from encore.streaming.batches import read_or_empty
from encore.streaming.runner import run_available, state_variable

PLACED = "window_start TIMESTAMP, window_end TIMESTAMP, clock TIMESTAMP, late BOOLEAN, number BIGINT, at TIMESTAMP, text STRING"
RESULT = (
    "kind STRING, window_start TIMESTAMP, window_end TIMESTAMP, place INT, word STRING, n BIGINT, "
    "number BIGINT, at TIMESTAMP, text STRING"
)
LENGTH, SLIDE = pd.Timedelta(WINDOW_LENGTH), pd.Timedelta(WINDOW_SLIDE)


class _Clock(StatefulProcessor):
    """Gives each line its windows and whether it is late for them.

    ``clock`` is a time that Spark does not take for late: a window's end while lines still count in it."""

    def __init__(self, delay_seconds: int) -> None:
        self._delay = pd.Timedelta(seconds=delay_seconds)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._latest = handle.getValueState("latest", "latest timestamp")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        (latest,) = self._latest.get() or (None,)
        lines = pd.concat(list(rows)).sort_values("number")
        before = lines["at"].cummax().shift()
        if latest is not None:
            before = before.fillna(pd.Timestamp(latest)).clip(lower=pd.Timestamp(latest))
        for back in range(LENGTH // SLIDE):
            start = lines["at"].dt.floor(SLIDE) - back * SLIDE
            late = start + LENGTH <= before - self._delay
            times = {"window_start": start, "window_end": start + LENGTH, "clock": before.where(late, start + LENGTH)}
            yield pd.DataFrame(times | {"late": late, "number": lines["number"], "at": lines["at"], "text": lines["text"]})
        newest = max(t for t in (before.iloc[-1], lines["at"].iloc[-1]) if not pd.isna(t))
        self._latest.update((newest.to_pydatetime(),))

    def close(self) -> None:
        pass


class _OpenWindow(StatefulProcessor):
    """Counts the tokens of a window until its timer goes off, and passes late lines on."""

    def __init__(self, k: int) -> None:
        self._k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._counts = handle.getListState("counts", "word string, n bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        for part in rows:
            late = part[part["late"]]
            if len(late):
                yield late.assign(kind="late", place=None, word=None, n=None)[_names(RESULT)]
            counts = Counter(chain.from_iterable(part.loc[~part["late"], "words"].dropna()))
            if counts:
                self._handle.registerTimer(int((key[0] + LENGTH.to_pytimedelta()).timestamp() * 1000))
                self._counts.appendList(list(counts.items()))

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[pd.DataFrame]:
        counts = pd.DataFrame(list(self._counts.get()), columns=["word", "n"]).groupby("word", as_index=False)["n"].sum()
        self._counts.clear()
        # Python compares strings by code point, as Spark does.
        best = sorted(zip(-counts["n"], counts["word"], strict=True))[: self._k]
        report = pd.DataFrame({"place": range(1, len(best) + 1), "word": [w for _, w in best], "n": [-n for n, _ in best]})
        start = pd.Timestamp(key[0])
        yield report.assign(kind="report", window_start=start, window_end=start + LENGTH, number=None, at=pd.NaT, text=None)[
            _names(RESULT)
        ]

    def close(self) -> None:
        pass


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def ordered_top_tokens(lines: DataFrame, out: str, checkpoint: str, k: int, delay_seconds: int = 10) -> DataFrame:
    """Places 1 to ``k`` of each sliding window of ``lines`` (number, at, text), as (window_start, window_end, place,
    word, n).

    Windows are reported under ``out`` as they close (:func:`reported`), lines that came too late for a window beside
    them (:func:`late_lines`). The end of the input closes what is still open: the returned rows hold those windows
    too, while their counts stay in the state for a run that resumes."""
    placed = (
        lines.dropDuplicates(["number"])  # before the watermark, as Spark would drop late lines with it
        .withWatermark("at", f"{delay_seconds} seconds")
        .withColumn("source", F.lit(0))
        .groupBy("source")
        .transformWithStateInPandas(_Clock(delay_seconds), PLACED, "Append", "None", eventTimeColumnName="clock")
    )
    # Late lines are passed on as they are; of the others, only the tokens count.
    words = F.when(~F.col("late"), split_fields("text", T.TOKEN_SEPARATOR))
    results = (
        placed.withColumns({"words": words, "text": F.when(F.col("late"), F.col("text"))})
        .groupBy("window_start")
        .transformWithStateInPandas(_OpenWindow(k), RESULT, "Append", "EventTime")
    )
    spark = lines.sparkSession
    run_available(results.writeStream.format("parquet").partitionBy("kind").option("path", out), checkpoint, spark=spark)
    counts = state_variable(spark, checkpoint, "counts", 0, "window_start TIMESTAMP, word STRING, n BIGINT")
    length = F.expr(f"INTERVAL {WINDOW_LENGTH}")
    still_open = (
        counts.groupBy("window_start", (F.col("window_start") + length).alias("window_end"), "word").agg(F.sum("n").alias("n"))
    )
    top = T.top_k(still_open, k, ["window_start"]).select("window_start", "window_end", "place", "word", "n")
    return reported(spark, out).unionByName(top)


def reported(spark: SparkSession, out: str) -> DataFrame:
    """The reports of all windows closed so far."""
    rows = read_or_empty(spark, out, RESULT).where("kind = 'report'")
    return rows.select("window_start", "window_end", "place", "word", "n")


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Each late line with each window that it missed."""
    return read_or_empty(spark, out, RESULT).where("kind = 'late'").select("number", "window_start", "window_end", "at", "text")
