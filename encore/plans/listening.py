"""Listening jobs over ``artist_plays`` and ``artist_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import pair_text
from encore.operators import artists as A
from encore.operators import listening as L
from encore.operators.records import ARTIST_COLUMNS, PLAY_COLUMNS, quarantine_missing
from encore.session import fresh_folder
from encore.sinks import write_new_table, write_new_text, write_ordered_text
from encore.sources.tables import read_table


def _plays(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    return read_table(spark, tables_dir, "artist_plays")


def _artists(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    return read_table(spark, tables_dir, "artist_names")


def _written(spark: SparkSession, df: DataFrame, job: str, out: str | None) -> DataFrame:
    path = out or fresh_folder(spark, job)
    write_new_table(df, path)
    return spark.read.parquet(path)


def enriched_plays(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Valid plays joined to every valid directory row of their artist."""
    return L.enriched_plays(_plays(spark, tables_dir), _artists(spark, tables_dir))


def user_play_totals(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Total plays per listener over known artists, written to a new folder."""
    totals = L.user_totals(_plays(spark, tables_dir), _artists(spark, tables_dir))
    return _written(spark, totals, "user_play_totals", out)


def artist_totals_by_id(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Total plays per artist id over the enriched plays."""
    return L.artist_totals(_plays(spark, tables_dir), _artists(spark, tables_dir))


def artist_play_ranking(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Artists ranked by total plays (double directory join), written as an ordered folder."""
    ranking = L.artist_ranking(_plays(spark, tables_dir), _artists(spark, tables_dir))
    path = out or fresh_folder(spark, "artist_play_ranking")
    write_new_table(ranking, path)
    return spark.read.parquet(path).orderBy(F.desc("total_plays"), F.asc("artist_name"))


def artist_play_ranking_rows(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """The ranking without writing it: the flagship query."""
    return L.artist_ranking(_plays(spark, tables_dir), _artists(spark, tables_dir))


def plays_null_quarantine(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Listening rows lacking a user, artist or count, with the missing columns named."""
    rows = quarantine_missing(_plays(spark, tables_dir), PLAY_COLUMNS)
    return _written(spark, rows, "plays_null_quarantine", out)


def artist_names_quarantine(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Directory rows lacking an id or a name, with the missing columns named."""
    rows = quarantine_missing(_artists(spark, tables_dir), ARTIST_COLUMNS)
    return _written(spark, rows, "artist_names_quarantine", out)


def user_totals_text_lines(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """Per-listener totals as ``(user_id,total)`` text lines in a new folder."""
    totals = L.user_totals(_plays(spark, tables_dir), _artists(spark, tables_dir))
    path = out or fresh_folder(spark, "user_totals_text_lines")
    write_new_text(totals.select(pair_text("user_id", "total_plays").alias("value")), path)
    return spark.read.text(path)


def artist_ranking_text_lines(
    spark: SparkSession, tables_dir: str | None, out: str | None = None
) -> DataFrame:
    """The ranking as ordered ``(name,total)`` lines; files in name order give the ranking."""
    ranking = L.artist_ranking(_plays(spark, tables_dir), _artists(spark, tables_dir))
    lines = ranking.select(pair_text("artist_name", "total_plays").alias("value"))
    path = out or fresh_folder(spark, "artist_ranking_text_lines")
    return write_ordered_text(spark, lines, path)


def plays_duplicate_pairs(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Listener-artist pairs carried by more than one valid row."""
    return L.duplicate_pairs(_plays(spark, tables_dir))


def artist_duplicate_ids(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Artist ids held more than once by the directory."""
    return L.duplicate_artist_ids(_artists(spark, tables_dir))


def orphan_plays_by_artist(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Plays the artist join loses, per unknown artist id."""
    return L.orphan_plays(_plays(spark, tables_dir), _artists(spark, tables_dir))


def user_top_artists(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Each listener's ten most played known artists."""
    return L.user_top_artists(_plays(spark, tables_dir), _artists(spark, tables_dir))


def artist_listener_counts(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Distinct listeners, rows and total plays per artist id."""
    return L.artist_reach(_plays(spark, tables_dir))


def user_listening_profile(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Per-listener totals, breadth and favourite-artist concentration."""
    return L.listening_profile(_plays(spark, tables_dir))


def user_total_distribution(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Listeners by order of magnitude of their total plays."""
    return L.user_total_distribution(_plays(spark, tables_dir))


def artist_master_load(spark: SparkSession, tables_dir: str | None, out: str | None = None) -> DataFrame:
    """One clean row per artist, with the ids that share its names merged, written to ``out/artists``.

    ``out/merged_ids`` leads from every directory id to its artist, and ``out/quarantine`` has the directory rows
    without an id or a name."""
    out = out or fresh_folder(spark, "artist_master_load")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        return _written(spark, rows, name, f"{out}/{name}")

    directory = _artists(spark, tables_dir)
    keep(quarantine_missing(directory, ARTIST_COLUMNS), "quarantine")
    keyed = keep(A.named_keys(directory), "names")
    merged = keep(A.merged_ids(keyed, keep), "merged_ids")
    return keep(A.artist_master(keyed, merged, _plays(spark, tables_dir)), "artists")
