"""The operators of this subpackage over whole tables: functions of (spark, tables_dir), or of the table itself
where a caller may want to change it first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import (
    chat,
    conversation_repair,
    exact_dedup,
    hard_negatives,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    substring_dedup,
    tokenizer,
    url_rules,
)
from encore.llm.store import landed
from encore.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points)."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.extracted("html").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of each conversation in ``rows`` (conv_id, turn, role, text), as read back from its formatted text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = rows.withColumn("node", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.length("text").alias("score"),
    )
    said = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("back.learned", "")
    return chat.conversations(messages).withColumn("back", chat.read_back()).select(
        F.col("tree").alias("conv_id"),
        F.size("back.turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def page_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, rule and verdict of each url in ``pages`` (page_id, url)."""
    return url_rules.judge(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """Faults of each conversation in ``rows`` (conv_id, turn, role, text), and its cheapest repair."""
    return conversation_repair.repair(rows)


def mined_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives for each anchor and positive in ``vectors`` (vec_id, label, embedding)."""
    return hard_negatives.mine(vectors, is_anchor)


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing lines that many documents share leaves of each: counts of lines and a hash of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document: counts of words and a hash of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of each document and whether it passes the base rules and the full policy."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.ledger(docs).select(
        "doc_id",
        *[F.col("measured").getField(c).alias(c) for c in measured],
        (~quality_rules.passes(quality_rules.POLICIES["base"])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["v2"]).alias("kept"),
        "failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document: doc_id, n_shingles, component_id, kept."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents")).drop("class")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, by a classifier fitted on all labels: doc_id, quality, kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = _table(spark, tables_dir, "labels")
    weights = quality_classifier.word_weights(docs, labels)
    patterns = landed(quality_classifier.with_pattern(docs, weights).drop("text"), "patterns")
    evidence = quality_classifier.fit(patterns, labels)
    return quality_classifier.classify(patterns, evidence)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document: size, source_size, target, taken (in words)."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("order")
    )
    return mixing.sample(landed(docs, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.membership(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to compare tokenisers by."""
    tokens = tokenizer.Tokenizer(spark, tokenizer.read_vocabulary())
    ids = _table(spark, tables_dir, "documents").select("doc_id", tokens.encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )
