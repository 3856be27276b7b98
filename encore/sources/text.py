"""Raw text-line readers for the delimited exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import read_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files at ``path`` as ``value: string``, verbatim (no quoting or trimming).

    Only a line feed ends a line; carriage returns belong to the text."""
    return spark.read.text(path, lineSep="\n")


def export_lines(spark: SparkSession, tables_dir: str | None, name: str) -> DataFrame:
    """Lines of an export already landed as a one-column ``value`` table."""
    return read_table(spark, tables_dir, name)
