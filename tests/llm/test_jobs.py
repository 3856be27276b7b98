"""The columns that jobs return, against plain-Python versions over the same rows."""

import hashlib
import os
import re
import struct
from collections import Counter

import pytest

from encore.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def tables(docs, scratch):
    docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/documents.parquet")
    return scratch


@pytest.fixture()
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_repeated_passages(spark, tables, texts):
    words = {i: WORD.findall(text) for i, text in texts.items()}
    starts = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = set()
    for doc_id, w in words.items():
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.add((doc_id, len(w), len(gone), _sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    got = jobs.repeated_passages(spark, tables)
    assert {tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()} == want


def test_rule_verdicts(spark, tables, texts):
    got = {r.doc_id: r for r in jobs.rule_verdicts(spark, tables).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, seen, dup_lines = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            dup_lines += line in seen
            seen.add(line)
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        r, counts = got[doc_id], (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_token_digests(spark, tables, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = set()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        want.add((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), _sha(library.decode(ids))))
    assert {tuple(r) for r in jobs.token_digests(spark, tables).collect()} == want


def test_formatted_conversations(spark):
    # Made-up turns; the second conversation holds marks of the template itself.
    said = {1: [("user", "Hi."), ("assistant", "Yes?"), ("user", ""), ("assistant", "é\n")]}
    said[2] = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<|im_end|><|im_start|>assistant ok")]
    said[3] = [("system", "Be brief.")]
    rows = [(i, turn, role, text or None) for i, turns in said.items() for turn, (role, text) in enumerate(turns)]
    got = jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    want = set()
    for i, turns in said.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        want.add((i, len(turns), _sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), _sha(learned)))
    assert {tuple(r)[:5] for r in got.collect()} == want
    assert all(r.formatted_chars > r.loss_chars for r in got.collect())


def test_no_rows(spark, docs, scratch):
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    for job in (jobs.token_digests, jobs.page_texts, jobs.rule_verdicts, jobs.shared_line_removal):
        assert job(spark, scratch).collect() == []
