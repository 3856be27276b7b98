"""Prepare a training corpus: quality filter, exact and near de-duplication, source mix, tokens.

Each stage takes (spark, docs, tables_dir) and returns what is left of ``docs``. Between stages the rows
are written to Parquet and read again, so a stage never depends on the executors of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import exact_dedup, mixing, near_dedup, quality_classifier, tokenizer
from encore.llm.store import landed
from encore.sources.tables import table_path


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns that a stage does not use put away, so that their names clash with none."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return packed.select(*[F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels beside the documents."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    used = "doc_id", "text", "source", "lang"
    weights = quality_classifier.word_weights(docs, labels)
    judged = landed(quality_classifier.with_pattern(_packed(docs, *used), weights), "judged")
    evidence = quality_classifier.fit(judged, labels)
    sites = judged.select("source", "lang", "pattern")
    return _unpacked(quality_classifier.classify(judged, evidence, counted=sites).where("kept"), docs, *used)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text, white space aside."""
    used = "doc_id", "text"
    return _unpacked(exact_dedup.owners(_packed(docs, *used)), docs, *used)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of rows that repeat id and text one."""
    used = "doc_id", "text"
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("keep_id")).distinct()
    left = _packed(docs, *used).join(kept, F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    return _unpacked(left.dropDuplicates(["doc_id", "text"]), docs, *used)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix by source weights takes them."""
    used = "doc_id", "text", "source"
    sized = _packed(docs, *used).withColumns({"size": mixing.word_count("text"), "order": F.xxhash64("doc_id", "text")})
    taken = mixing.sample(landed(sized, "sizes")).where("copies > 0")
    return _unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))), docs, *used)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number.

    ``same_text`` tells whether the ids decode to the text again.
    """
    coder = tokenizer.Tokenizer(spark, tokenizer.read_vocabulary())
    ids = docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"), coder.encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        "ids",
        (coder.decode("ids") == F.col("text")).alias("same_text"),
    )


STAGES = [
    ("quality", good_documents),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; returns their tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, tables_dir), name)
    return docs
