"""The corpus pipeline: columns, what each stage leaves, odd rows."""

import random
import re

import pytest

import corpus_pipeline
from encore.llm import tokenizer


@pytest.fixture()
def made_up(spark, tmp_path):
    rng = random.Random(21)
    clean = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(50, 150))) for _ in range(120)]
    junk = [" ".join(f"w{rng.randrange(900)}###" for _ in range(60)) for _ in range(40)]
    near = [text + " end" for text in clean[:10]]
    texts = [*clean, *junk, *near, clean[0], clean[0], None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), f"x{i}", i) for i, t in enumerate(texts)]
    rows += [rows[0], (None, clean[1], None, None, None, None, None)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, pattern int"
    labels = [(i, int(i < 120)) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return spark.createDataFrame(rows, columns), clean, str(tmp_path)


def test_stages(spark, made_up):
    docs, clean, folder = made_up
    rows = {tuple(r) for r in docs.collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        left[name] = docs.collect()
        assert {tuple(r) for r in left[name]} <= rows
    assert not any("###" in (r["text"] or "") for r in left["quality"])
    assert {r["text"] for r in left["quality"]} >= set(clean)
    assert len({re.sub(r"\s", "", r["text"] or "") for r in left["exact_copies"]}) == len(left["exact_copies"])
    assert {r["doc_id"] for r in left["near_copies"]} >= set(range(120))
    assert not any((r["text"] or "").endswith(" end") for r in left["near_copies"])
    tokens = corpus_pipeline.tokens(spark, docs, folder)
    assert tokens.where("not same_text").count() == 0 and tokens.count() == len(left["mix"])
    table = tokenizer.PrefixTable(tokenizer.read_vocabulary())
    assert {bytes(r["ids"]) for r in tokens.collect()} == {table.encode(r["text"]) for r in left["mix"]}


def test_stages_over_no_documents(spark, made_up):
    docs, _, folder = made_up
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
