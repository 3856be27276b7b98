"""Batch readers for the input tables.

Tables live as Parquet under a tables folder (``<folder>/<name>.parquet``, a file or a folder of
part files) or in the session catalog. Each reader selects the table's declared columns by name, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared columns of each input, in position order, as the jobs read them.
TABLE_COLUMNS = {
    "artist_plays": ["user_id", "artist_id", "play_count"],
    "artist_names": ["artist_id", "artist_name"],
    "member_plays": ["user_id", "artist_id", "play_count"],
    "goods_feed": ["value"],
    "category_feed": ["value"],
    "socket_lines": ["received_at", "line"],
    "relayed_lines": ["line_id", "received_at", "line"],
    "topic_records": ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    "spool_events": ["spooled_at", "file_path", "body"],
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str | None, name: str, database: str | None = None
) -> DataFrame:
    """Read table ``name`` with its declared columns.

    With ``tables_dir`` the table is ``<tables_dir>/<name>.parquet``; without it the name is looked
    up in the session catalog (a metastore table or a temporary view) in ``database`` or, when
    that is not given, in the current database (``spark.catalog.setCurrentDatabase``).
    """
    if tables_dir:
        df = spark.read.parquet(table_path(tables_dir, name))
    else:
        df = spark.table(f"{database}.{name}" if database else name)
    return df.select(*TABLE_COLUMNS[name])
