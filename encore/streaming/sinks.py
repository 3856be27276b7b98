"""Stream sinks for operators and people: console previews, top-k reports, no-op runs,
and a long-running start with a processing-time trigger."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from heapq import nsmallest

from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from encore.functions.windows import BATCH_INTERVAL


def console_preview(stream: DataFrame, rows: int = 10, output_mode: str = "update") -> DataStreamWriter:
    """Print the first ``rows`` rows of every micro-batch to the console."""
    return (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", rows)
        .option("truncate", False)
    )


def noop(stream: DataFrame, output_mode: str = "append") -> DataStreamWriter:
    """Run the stream's transformations without writing anything."""
    return stream.writeStream.format("noop").outputMode(output_mode)


class TopReport(DataSource):
    """A sink that reports the most frequent tokens of each window of a batch, once the whole batch is in.

    Takes rows with ``word``, ``n`` and any other columns, which tell the windows apart. Options are ``k`` and ``path``,
    a folder for one text file per batch; without it reports are printed. A batch must hold all counts of its
    windows, as in append mode behind a watermark. Each task hands on its best ``k`` rows of each window, and a
    batch that fails midway reports nothing until it is run again."""

    @classmethod
    def name(cls) -> str:
        return "top_report"

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
        return _ReportWriter(schema.names, int(self.options["k"]), self.options.get("path"))


@dataclass
class _Best(WriterCommitMessage):
    rows: list[tuple]


class _ReportWriter(DataSourceStreamWriter):
    def __init__(self, columns: list[str], k: int, path: str | None) -> None:
        self._columns, self._k, self._path = columns, k, path

    def _best(self, rows: Iterable[tuple]) -> list[tuple]:
        """The first ``k`` rows of each window, by count and then by token."""
        word, n = self._columns.index("word"), self._columns.index("n")
        windows = defaultdict(list)
        for row in rows:
            window = windows[tuple(v for i, v in enumerate(row) if i not in (word, n))]
            window.append(row)
            if len(window) > 100 * self._k:
                window[:] = nsmallest(self._k, window, key=lambda r: (-r[n], r[word]))
        return [r for w in sorted(windows) for r in nsmallest(self._k, windows[w], key=lambda r: (-r[n], r[word]))]

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        return _Best(self._best(map(tuple, iterator)))

    def commit(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        rows = self._best(row for message in messages if message for row in message.rows)
        lines = [f"top {self._k}, batch {batchId}: {', '.join(self._columns)}", *(" | ".join(map(str, row)) for row in rows)]
        if self._path is None:
            print("\n".join(lines))
            return
        os.makedirs(self._path, exist_ok=True)
        with suppress(FileExistsError), open(f"{self._path}/{batchId}.txt", "x", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")

    def abort(self, messages: list[WriterCommitMessage | None], batchId: int) -> None:
        """Nothing was reported yet."""


def top_report(counts: DataFrame, k: int, path: str | None = None) -> DataStreamWriter:
    """Report the ``k`` most frequent tokens of each window of ``counts`` as :class:`TopReport` does."""
    counts.sparkSession.dataSource.register(TopReport)
    writer = counts.writeStream.format(TopReport.name()).outputMode("append").option("k", k)
    return writer.option("path", path) if path else writer


def start_continuous(
    writer: DataStreamWriter, checkpoint: str, interval: str = BATCH_INTERVAL, name: str | None = None
) -> StreamingQuery:
    """Start a stream that runs a micro-batch every ``interval`` until stopped; the caller waits
    with ``awaitTermination()`` or stops it."""
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()

