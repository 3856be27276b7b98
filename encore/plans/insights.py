"""Listening insights: approximate aggregates, co-listening graphs, name variants and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.names import name_key
from encore.operators import graph as G
from encore.operators import models as ML
from encore.operators import rules as R
from encore.operators import sketches as S
from encore.operators import tokens as T
from encore.operators.listening import user_play_sums
from encore.operators.records import valid_artists
from encore.session import fresh_folder
from encore.sinks import write_new_table
from encore.sources.tables import read_table


def _plays(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    return read_table(spark, tables_dir, "artist_plays")


def artist_listener_counts_approx(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Approximate distinct listeners per artist from HLL sketches."""
    return S.approx_listeners(_plays(spark, tables_dir))


def user_total_quantiles_approx(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Approximate median and upper quantiles of per-listener total plays."""
    return S.approx_quantiles(user_play_sums(_plays(spark, tables_dir)), "total_plays")


def token_heavy_hitters_approx(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Tokens with at least 1% of the socket stream's tokens, from Misra-Gries summaries."""
    words = T.tokens(read_table(spark, tables_dir, "socket_lines"), "line")
    return S.heavy_hitters(words)


def artist_pair_colisteners(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Shared listeners for pairs among the 500 most-listened artists."""
    pairs, _ = G.colisteners(_plays(spark, tables_dir))
    return pairs


def artist_similarity_scores(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Cosine similarity of listener sets for pairs among the 500 most-listened artists."""
    return G.similarity(_plays(spark, tables_dir))


def artist_colisten_rank(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """PageRank of the 500 most-listened artists on the co-listening graph."""
    return G.colisten_rank(_plays(spark, tables_dir))


def listening_components(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Connected communities of the listener-artist graph, per artist."""
    return G.components(_plays(spark, tables_dir))


def artist_name_variants(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Artist ids whose names agree after case, white space and Unicode normalisation."""
    artists = valid_artists(read_table(spark, tables_dir, "artist_names"))
    keyed = artists.select(name_key("artist_name").alias("name_key"), "artist_id").distinct()
    return (
        keyed.where(F.col("name_key") != F.lit(""))
        .groupBy("name_key")
        .agg(F.array_sort(F.collect_list("artist_id")).alias("artist_ids"))
        .where(F.size("artist_ids") >= 2)
    )


def artist_recommendations(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Ten unplayed artists per listener from an implicit-feedback ALS model."""
    return ML.recommend(_plays(spark, tables_dir), read_table(spark, tables_dir, "artist_names"))


def listener_taste_clusters(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """K-means taste clusters of listeners' play profiles."""
    return ML.taste_clusters(_plays(spark, tables_dir))


def artist_association_rules(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    """Rules from one or two artists to another that members who play them also play."""
    folder = fresh_folder(spark, "artist_association_rules")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        write_new_table(rows, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    baskets = keep(R.baskets(read_table(spark, tables_dir, "member_plays")), "baskets")
    return R.association_rules(baskets, keep)
