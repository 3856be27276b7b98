"""Removal of shared lines against a brute-force version."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.llm import line_dedup

WHITE = " \t\n\x0b\f\r"


def _key(line):
    key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))
    return key if len(key) >= 20 else None


def _expected(rows):
    """``rows``: (doc_id, text). Returns (text, lines, dropped) for each."""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")} - {None}:
            holders[key].append((doc_id is not None, doc_id))
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = {k for k in map(_key, lines) if k and len(holders[k]) > 2 and max(holders[k])[1] != doc_id}
        left = [line for line in lines if _key(line) not in gone]
        found.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return found


#: Made-up lines: shared ones with odd white space and case, one of 19 letters and one just long enough.
SHARED = ["Subscribe to our newsletter", "ÄÖÜ all rights reserved ©", "x" * 19, "y" * 20, "　kept wide blank here　 "]


@pytest.fixture()
def rows(corpus):
    made = [(doc_id, text) for doc_id, text, *_ in corpus]
    for i in range(40):
        lines = [f"line {i} of its own, long enough", *(s for j, s in enumerate(SHARED) if (i + j) % 3), ""]
        lines += [SHARED[0].upper() + " \t", "twice " * (3 if i < 2 else i)]
        made.append((1000 + i * 7 % 40, "\r\n".join(lines)))
    return [*made, (None, SHARED[0]), (None, SHARED[0]), made[-1]]


@pytest.mark.parametrize(("batches", "common"), [(1, 10_000), (4, 10_000), (5, 10)])
def test_lines_go_from_all_but_the_last_document(spark, rows, batches, common, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id bigint, text string, line int, gone string")
    got = line_dedup.drop_shared_lines(docs.repartition(6), batches=batches)
    assert got.columns == ["doc_id", "line", "gone", "text", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.orderBy("line").collect()]
    assert got == _expected(rows)
    assert sum(r[3] for r in got) > 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_dedup.drop_shared_lines(docs).collect() == []


def test_first_batch_keeps_the_line(spark):
    def batch(*lines):
        return spark.createDataFrame([(s.encode(), i) for s, i in lines], "line binary, doc_id bigint")

    batches = [batch(("a", 9), ("b", 8), ("a", 7)), batch(("a", 5), ("c", 5)), batch(("c", 3), ("b", 3)), batch(("d", 1))]
    kept = line_dedup.keepers(batches).select(F.decode("line", "utf-8").alias("line"), "doc_id").collect()
    assert sorted(map(tuple, kept)) == [("a", 9), ("b", 8), ("c", 5), ("d", 1)]
