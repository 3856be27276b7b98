"""Exact, near and passage de-duplication against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import pytest

from encore.llm import exact_dedup, near_dedup, substring_dedup
from encore.llm.measures import measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups(docs, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        groups[_squeezed(text)].append((-len(text or ""), doc_id is None, doc_id))
    want = []
    for doc_id, text, *_ in corpus:
        body = _squeezed(text)
        keep = min(groups[body])[2]
        want.append((doc_id, keep, len(groups[body]), doc_id == keep, hashlib.sha256(body.encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.membership(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_row_stays_of_each_text(docs, corpus):
    got = exact_dedup.owners(docs).collect()
    assert sorted(_squeezed(r["text"]) for r in got) == sorted({_squeezed(t) for _, t, *_ in corpus})
    assert sum(r["dedup_copies"] for r in got) == len(corpus)


def test_trie_tells_prefixes_apart():
    trie = exact_dedup.RadixTrie()
    texts = [b"", b"a", b"abc", b"ab", b"abd", b"b", b"abcd"]
    assert [trie.owner(t, i) for i, t in enumerate(texts)] == list(range(len(texts)))
    assert [trie.owner(t, 99) for t in texts] == list(range(len(texts)))


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 4])
def test_near_groups(docs, corpus, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = [_shingles(text) for _, text, *_ in corpus]
    label = list(range(len(corpus)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = root(i), root(j)
                label[max(x, y)] = min(x, y)
    members = defaultdict(list)
    for i, row in enumerate(corpus):
        members[root(i)].append(row[0])
    want = []
    for i, row in enumerate(corpus):
        known = [m for m in members[root(i)] if m is not None]
        component = min(known) if known else None
        want.append((row[0], len(sets[i]), component, row[0] == component))
    got = [tuple(r) for r in near_dedup.near_duplicates(docs).drop("class").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_links_by_matrix_and_by_pairs_agree():
    import random

    import numpy as np

    rng = random.Random(3)
    base = rng.sample(range(10**6), 200)
    sets = [np.unique(np.array([x if rng.random() > i / 300 else rng.randrange(10**6) for x in base], np.uint64)) for i in range(60)]

    def parts(links):
        joined = near_dedup._Parts(len(sets))
        for i, j in links:
            assert joined.join(i, j)
        return [joined.root(i) for i in range(len(sets))]

    pairs = [
        (i, j)
        for i in range(60)
        for j in range(i)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))
    ]
    joined = near_dedup._Parts(len(sets))
    for i, j in pairs:
        joined.join(i, j)
    assert parts(near_dedup.similar_links(sets, 75)) == [joined.root(i) for i in range(len(sets))]


@pytest.mark.parametrize("common", [substring_dedup.COMMON, 20])
def test_repeated_passages(docs, corpus, common, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    size = substring_dedup.WINDOW
    texts = [WORD.findall(text or "") for _, text, *_ in corpus]
    places = defaultdict(int)
    for words in texts:
        for i in range(len(words) - size + 1):
            places[tuple(words[i : i + size])] += 1
    want = []
    for row, words in zip(corpus, texts, strict=True):
        keep = [True] * len(words)
        for i in range(len(words) - size + 1):
            if places[tuple(words[i : i + size])] > 1:
                keep[i : i + size] = [False] * size
        kept = [w for w, k in zip(words, keep, strict=True) if k]
        want.append((row[0], " ".join(kept), len(words), len(words) - len(kept)))
    got = [(r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(0 < removed < n for _, _, n, removed in want)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.membership(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0


def _alike(pair, length):
    """Two different words of the letters in ``pair`` whose hashes would agree, were they taken modulo a power of two."""
    first = "".join(pair[i.bit_count() % 2] for i in range(length))
    return first, first.translate(str.maketrans(pair, pair[::-1]))


def test_texts_made_to_collide_are_told_apart(spark):
    one, other = _alike("ab", 2048)
    texts = [" ".join([word] + [f"w{i}" for i in range(40)][:n]) for word in (one, other) for n in (34, 3)]
    texts.append(f"{one}\n{other}\n{one}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = near_dedup.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in groups] == [0, 1, 0, 3, 4]  # one word of 35 differs, so 30 of 32 shingles agree
    assert {r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {0}
    measured = docs.where("doc_id = 4").select(measures("text").alias("m")).first().m
    assert (measured.n_lines, measured.n_dup_lines, measured.n_distinct_words) == (3, 1, 2)
