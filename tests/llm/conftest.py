"""Made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def make_texts(seed: int = 1, n: int = 120) -> list[str | None]:
    """Invented texts: plain ones, copies, near copies, shared passages, repeats, and odd ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    sentence = lambda k: " ".join(draw.choice(vocabulary) for _ in range(k))
    passage, texts = sentence(45), []
    for i in range(n):
        kind = i % 8
        if kind == 1 and texts:
            texts.append(draw.choice(texts))
        elif kind == 2:
            texts.append(f"{sentence(draw.randint(0, 30))} {passage}\n{sentence(draw.randint(0, 30))}")
        elif kind == 3 and texts:
            words = (draw.choice(texts) or "a").split(" ")
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 4:
            texts.append(f"{draw.choice(vocabulary)} " * draw.randint(1, 90))
        else:
            texts.append(sentence(draw.randint(1, 120)).capitalize())
    odd = [None, "", " ", "\n\t ", "é", "ÉÀ ñ 北京 \x00 end", "one", "a b", passage + " " + passage, "x" * 300, "\x1f\x85 \xa0 sep", sentence(9000)]
    return texts + odd


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return make_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids out of order and a column named as one of the results."""
    rows = [((i * 37) % 1009, text, "ab"[i % 2] if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(text or ""), 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
