"""Results of micro-batches: each batch writes rows of its own, and readers put them together.

A batch that is run again after a failure writes a new attempt beside the first. An attempt counts once it is marked
as done, and one attempt counts for each batch, so every input row counts once. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPT = "batch_id BIGINT, attempt STRING"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet rows under ``path``; none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, table: str, batch_id: int, by: list[str] | None = None) -> None:
    """Write the rows of a batch, in folders by the columns ``by`` if there are any."""
    attempt = uuid.uuid4().hex
    rows.write.partitionBy(*by or []).parquet(f"{table}/rows/batch_id={batch_id}/attempt={attempt}")
    done = rows.sparkSession.createDataFrame([(batch_id, attempt)], ATTEMPT)
    done.coalesce(1).write.mode("append").parquet(f"{table}/done")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches so far, with their ``batch_id``."""
    rows = read_or_empty(spark, f"{table}/rows", f"{schema}, {ATTEMPT}")
    done = read_or_empty(spark, f"{table}/done", ATTEMPT).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(done, ["batch_id", "attempt"], "left_semi").select(*[c for c in rows.columns if c != "attempt"])


def batch_sink(table: str, reduce_batch: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``reduce_batch(batch)``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(reduce_batch(batch), table, batch_id)

    return sink
