"""Stream readers.

* :func:`table_stream` replays a landed table as a file stream: every new file is consumed once,
  progress is kept in the query's checkpoint, and ``max_bytes_per_trigger`` or ``max_files_per_trigger``
  bounds a micro-batch.
  This is the replayable form of the socket, topic and spool feeds.
* :func:`socket_stream`, :func:`topic_stream` and :func:`spool_directory_stream` read the live
  sources. The socket source is not replayable, so production jobs read topics or spool folders.
"""

from __future__ import annotations

import glob as _glob
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _single_file_glob(path: str) -> str:
    """A glob that matches exactly the one file ``path`` (file streams need a glob or a folder)."""
    head, last = _glob.escape(path[:-1]), path[-1]
    return f"{head}[{last}]"


def table_stream(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files at ``path`` (a folder or one file) as a streaming DataFrame.

    A micro-batch takes files of ``max_bytes_per_trigger`` together, or ``max_files_per_trigger``
    files where that is given."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    source = path if not os.path.isfile(path) else _single_file_glob(path)
    df = reader.parquet(source)
    return df.select(*columns) if columns else df


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as ``(received_at, line)``, stamped on arrival."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .select(F.col("timestamp").alias("received_at"), F.col("value").alias("line"))
    )


def topic_options(
    bootstrap_servers: str,
    topics: list[str] | str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of the Kafka source: a list of topics is read as it is, a text is a pattern that topics may match later."""
    chosen = {"subscribePattern": topics} if isinstance(topics, str) else {"subscribe": ",".join(topics)}
    split = {"minPartitions": str(min_partitions)} if min_partitions else {}
    return {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting_offsets, **chosen, **split}


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """Records of message-log topics with the source schema ``key, value, topic, partition,
    offset, timestamp, timestampType``; offsets are tracked in the query checkpoint.

    ``topics`` is a list of names, or a pattern: topics that match it join in when they appear."""
    options = topic_options(bootstrap_servers, topics, starting_offsets, min_partitions)
    return spark.readStream.format("kafka").options(**options).load()


def spool_directory_stream(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of files dropped into a spool folder as ``(spooled_at, file_path, body)``.

    The body keeps the line's bytes; the file path comes from the file metadata, the spool time is
    the file's modification time.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(directory).select(
        F.col("_metadata.file_modification_time").alias("spooled_at"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").cast("binary").alias("body"),
    )


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """Fan-in of several distinct sources, duplicates kept. Never union a source with itself:
    independent readers of one source each deliver every record."""
    return reduce(lambda a, b: a.unionByName(b), streams)
