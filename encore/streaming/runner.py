"""Running streams to the end of their available input, or until stopped.

By default a job ends with the input that is there. Where the session sets
``spark.encore.trigger.interval`` (such as ``5 seconds``), it runs a micro-batch at that interval until its
query is stopped, and then returns what it has published.

Each micro-batch is reduced on its own, so a late row counts whenever it comes (:mod:`encore.streaming.batches`). What
a query must remember for good (running counts, first sightings, delivered offsets) is in Spark's state store, below
the checkpoint folder, and :func:`state` reads it from there.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_INTERVAL = "spark.encore.trigger.interval"
#: Most partitions that a query starts with, where the session has more for its shuffles. A micro-batch is bounded, so a
#: longer input needs no more of them, and what their tasks report to Spark's driver grows with their square.
STREAM_PARTITIONS = "spark.encore.stream.partitions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk, not in memory, and is the only one that holds state of several kinds.
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(
    writer: DataStreamWriter, checkpoint: str, name: str | None = None, spark: SparkSession | None = None
) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint`` and process everything available now, or, with a trigger
    interval set in the session, whatever arrives until the query is stopped.

    A later call with the same checkpoint resumes after the last committed micro-batch. A session that names no
    state store gets RocksDB, for this query and later ones. The query shuffles into 64 partitions at most, or as many as
    ``spark.encore.stream.partitions`` says; a resumed one keeps those of its first start. ``spark`` is the session of the
    stream, where that may not be the active one.
    """
    if name:
        writer = writer.queryName(name)
    conf = (spark or SparkSession.active()).conf
    interval = conf.get(TRIGGER_INTERVAL, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    if conf.get(STATE_STORE, None) is None:
        conf.set(STATE_STORE, ROCKS_DB)
    partitions = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(min(int(partitions), int(conf.get(STREAM_PARTITIONS, "64")))))
    try:  # the query takes a copy of the settings when it starts
        query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, partitions)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def state(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """The key and value columns that the aggregation of a query holds after its last micro-batch."""
    return _state(spark, checkpoint, schema, {}, "value.*")


def state_variable(spark: SparkSession, checkpoint: str, name: str, operator: int, schema: str) -> DataFrame:
    """The keys and elements of a list in the state of a query's stateful operator number ``operator``."""
    return _state(spark, checkpoint, schema, {"stateVarName": name, "operatorId": operator}, "list_element.*")


def _state(spark: SparkSession, checkpoint: str, schema: str, options: dict, value: str) -> DataFrame:
    try:
        rows = spark.read.format("statestore").options(**options).load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":  # no micro-batch yet
            raise
        return spark.createDataFrame([], schema)
    return rows.select("key.*", value).toDF(*[field.split()[0] for field in schema.split(", ")])
