"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.session import fresh_folder


def landed(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    What follows no longer depends on the executors that computed it, and several readers share one
    computation.
    """
    path = fresh_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
