"""Quality rules and classifier, source mixing and url rules."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import mixing, quality_classifier, quality_rules, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measured(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_distinct_words": len(set(words)),
        "n_letters": len(re.findall("[A-Za-z]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:], strict=False)),
    }


def test_ledger(docs, corpus):
    rows = quality_rules.ledger(docs).collect()
    want = [_measured(text) for _, text, *_ in corpus]
    assert sorted(str(r["measured"].asDict()) for r in rows) == sorted(map(str, want))
    for r in rows:
        names = {"__builtins__": {}} | r["measured"].asDict()
        failed = sum(1 << rule.bit for rule in quality_rules.RULES if eval(rule.fails, names))
        assert r["failed_rules"] == failed
    policy = quality_rules.POLICIES["base"]
    for r in quality_rules.ablations(quality_rules.ledger(docs), {"base": policy}).collect():
        bit = quality_rules.mask([r["rule"]])
        assert r["failed"] == sum(1 for x in rows if x["failed_rules"] & bit)
        assert r["only_this"] == sum(1 for x in rows if x["failed_rules"] & policy == bit)
    assert quality_rules.ledger(docs.limit(0)).count() == 0


@pytest.fixture()
def labelled(spark):
    """Made-up good and bad documents of many hosts, one of them large, and labels for some."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        good = rng.random() < 0.8
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(60, 200))]
        if not good:
            words = rng.choice([[w + "###" for w in words], [w.upper() for w in words], [w for w in words[:20] for _ in range(9)]])
        rows.append((i, " ".join(words), None if i % 50 == 0 else f"host{rng.choice([0, 0, 0, *range(40)])}", f"p{i % 3}", good))
        if i % 3 == 0:
            labels.append((i, int(good)))
    labels += [(None, 1), (5, None), (0, labels[0][1])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, good boolean")
    return docs, spark.createDataFrame(labels, "doc_id int, quality int")


def test_classifier_on_held_out_documents(labelled):
    docs, labels = labelled
    weights = quality_classifier.word_weights(docs, labels)
    patterns = quality_classifier.with_pattern(docs, weights)
    evidence = quality_classifier.fit(patterns, labels)
    judged = quality_classifier.classify(patterns, evidence)
    held_out = judged.join(labels, "doc_id", "left_anti")
    right = held_out.agg(F.avg((F.col("kept") == F.col("good")).cast("int"))).first()[0]
    assert judged.count() == 1200 and right > 0.98
    assert quality_classifier.classify(patterns.limit(0), evidence).count() == 0


def test_fluent_documents_are_judged_by_their_words(spark):
    """Made-up offers and reports in the same sentences: no warning sign tells them apart, only some of the words."""
    rng = random.Random(12)
    common = [f"common{i}" for i in range(300)]
    topics = {True: [f"report{i}" for i in range(60)], False: [f"offer{i}" for i in range(60)]}
    rows = []
    for i in range(1500):
        good = rng.random() < 0.7
        words = [rng.choice(topics[good]) if rng.random() < 0.4 else rng.choice(common) for _ in range(rng.randrange(60, 200))]
        rows.append((i, " ".join(words), "host", "path", good))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, good boolean")
    labels = spark.createDataFrame([(r[0], int(r[4])) for r in rows[:700]], "doc_id int, quality int")

    def right(weights):
        patterns = quality_classifier.with_pattern(docs, weights)
        judged = quality_classifier.classify(patterns, quality_classifier.fit(patterns, labels))
        return judged.where("doc_id >= 700").agg(F.avg((F.col("kept") == F.col("good")).cast("int"))).first()[0]

    assert right(quality_classifier.word_weights(docs, labels)) > 0.97
    # By the warning signs alone all documents pass.
    assert right(np.zeros(quality_classifier.WEIGHTS, dtype=np.float32)) < 0.75


def test_without_labels_documents_stay(labelled):
    docs, labels = labelled
    weights = quality_classifier.word_weights(docs, labels.limit(0))
    patterns = quality_classifier.with_pattern(docs, weights)
    evidence = quality_classifier.fit(patterns, labels.limit(0))
    assert quality_classifier.classify(patterns, evidence).where("not kept").count() == 0


def _targets(sizes, weights, share, most):
    """Reshare what is above the limits until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, full = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set()
    while left > 1e-9 and len(full) < len(names):
        total = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += left * weight[s] / total
        left = 0.0
        for s in names:
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_mix_meets_its_targets(docs, spark):
    rng = random.Random(8)
    more = [(i, "w " * rng.randrange(1, 60), "en", rng.choice(["a", "a", "a", "b", "B", "é", "zz"]), i) for i in range(4000)]
    rows = docs.where("length(text) < 5000 or text is null").unionByName(spark.createDataFrame(more, docs.schema))
    sized = rows.select("doc_id", "source", mixing.word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("order"))
    got = mixing.sample(sized).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    want = _targets(sizes, (3, 1, 2), 1.5, 2)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 * (1 + r["target"])
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(0.03 * target, 400)
    again = mixing.sample(sized.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.sample(sized.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    names = ["rank", "block", "before", "at", "of", "target", "source_size"]
    rows = [(f"s{i % 2}", i % 5 + 1, i, *range(i, i + 7)) for i in range(50)]
    sized = spark.createDataFrame(rows, ["source", "size", "order", *names])
    mixed = mixing.sample(sized)
    assert mixed.columns == ["source", "size", "order", *names[:5], "source_size", "target", "copies"]
    assert all([r[c] for c in names[:5]] == list(range(r["order"], r["order"] + 5)) for r in mixed.collect())


def test_url_rules(spark):
    rng = random.Random(12)
    labels = ["com", "net", "example", "www", "a", "b", ""]
    paths = ["", "/", "/en/", "/en/x", "/en", "/es/1"]
    hosts = [".".join(rng.choices(labels, k=rng.randrange(1, 5))) for _ in range(60)]
    rules = list({(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(40)}.items())
    rules = [(host, path, verdict) for (host, path), verdict in rules]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#x://y'])}" for _ in range(700)]
    urls += [None, "", "no scheme/en/", "http://", *["http://www.example.com/en/hot"] * 900]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")

    def judged(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [
            (len(h + p), len(h), v == "block", h + p, v)
            for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        return (host, path, *(max(fits)[3:] if fits else (None, "allow")))

    table = spark.createDataFrame([*rules, (None, "/", "block"), rules[0]], "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, table).collect()}
    wrong = [(u, got[i], judged(u)) for i, u in enumerate(urls) if got[i] != judged(u)]
    assert not wrong
    assert url_rules.judge(pages.limit(0), table).count() == 0
    assert url_rules.judge(pages, table.limit(0)).where("verdict != 'allow'").count() == 0
