import random

import pytest


def invented_text(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    """Made-up words with mixed white space between them."""
    gaps = [" ", " ", " ", " ", "\n", "  ", "\t", "\r\n"]
    return "".join(f"w{rng.randrange(vocabulary)}" + rng.choice(gaps) for _ in range(n_words))


@pytest.fixture()
def corpus() -> list[tuple]:
    """Made-up documents (doc_id, text, lang, source): near and exact copies, shared passages, odd rows."""
    rng = random.Random(11)
    passage = invented_text(rng, 60)
    texts: list[str | None] = []
    for i in range(60):
        text = invented_text(rng, rng.choice([3, 20, 40, 80, 300]))
        if i % 7 == 0:
            text += passage + invented_text(rng, 20)
        texts.append(text)
    for i in range(30):  # near copies at all distances from their original
        words = texts[rng.randrange(40)].split()
        for _ in range(rng.randrange(1, 2 + len(words) // 20)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), texts[4].replace(" ", "\n"), texts[4].replace(" ", "")]
    texts += [None, "", "   \n", "a", "é ü 中文", "same " * 100, "x " * 34, "x " * 35, "x " * 36, "　 \x00  b"]
    texts += [" ".join(f"long{i}" for i in range(20000)), "#" * 50 + "\n" + "#" * 50, "A" * 5000]
    langs, sources = ["en", "de", None], ["a", "b", "B", "é", None]
    rows = [(i * 3, t, rng.choice(langs), rng.choice(sources)) for i, t in enumerate(texts)]
    return [*rows, (None, texts[5], "en", "a"), rows[7], rows[7]]


@pytest.fixture()
def docs(spark, corpus):
    """The made-up documents, with a column whose name operators might use themselves."""
    rows = [(*row, i) for i, row in enumerate(corpus)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, `count` int").repartition(5)
