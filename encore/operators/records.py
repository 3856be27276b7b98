"""Required-column filters and null quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_COLUMNS = ["user_id", "artist_id", "play_count"]
ARTIST_COLUMNS = ["artist_id", "artist_name"]


def all_present(columns: list[str]) -> Column:
    """``c1 IS NOT NULL AND c2 IS NOT NULL ...``; written as plain null tests so Parquet scans get
    them as pushed filters (``dropna`` compiles to an expression that is not pushed)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def require_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with every one of ``columns`` non-null."""
    return df.where(all_present(columns))


def quarantine_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows lacking at least one of ``columns``, with ``missing`` naming the null columns in
    order, joined by ',' (for example ``user_id,play_count``). Together with
    :func:`require_present` it partitions the input exactly."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.where(~all_present(columns)).withColumn("missing", missing)


def valid_plays(plays: DataFrame) -> DataFrame:
    """Listening rows with a user, an artist and a count."""
    return require_present(plays, PLAY_COLUMNS)


def valid_artists(artists: DataFrame) -> DataFrame:
    """Artist rows with an id and a name; empty names stay."""
    return require_present(artists, ARTIST_COLUMNS)
