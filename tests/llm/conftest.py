"""Small invented tables for the text and vector operators."""

from __future__ import annotations

import random

import pytest

WORDS = ["river", "stone", "Über", "maison", "green", "lamp", "of", "the", "a", "walks", "slowly", "中文", "paper", "north,", "end."]


def made_up_texts(count: int, seed: int = 5) -> list[str | None]:
    """Invented prose with shared lines and passages, copies, near copies, and odd texts."""
    rnd = random.Random(seed)
    sentence = lambda n: " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))
    shared = [sentence(14) for _ in range(4)]
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "é" * 60, "aaaa " * 40, "<|endoftext|> x  y  z ", "a\r\nb\tc"]
    while len(texts) < count:
        lines = [sentence(rnd.randrange(1, 20)) for _ in range(rnd.randrange(1, 7))]
        if rnd.random() < 0.4:
            lines.insert(rnd.randrange(len(lines) + 1), rnd.choice(shared))
        if rnd.random() < 0.3:
            lines[0] += " " + rnd.choice(shared) + " tail"
        texts.append("\n".join(lines))
        if rnd.random() < 0.2:
            texts.append(texts[-1])
        if rnd.random() < 0.2:
            texts.append(texts[-1] + " changed")
    texts.append(sentence(20_000))  # a very long text
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """Documents whose extra columns have the names that the operators use inside."""
    texts = made_up_texts(160)
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    rows = [(i, texts[i], "en", f"s{i % 3}", len(texts[i] or ""), 1, 2, "x") for i in order]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, bits int, rank int, line string").repartition(5).checkpoint()


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str]:
    """Text by doc_id, null as empty."""
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.fixture(scope="session")
def nothing(documents):
    """The same table without rows."""
    return documents.limit(0)
