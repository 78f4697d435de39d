"""Spelling variants against all pairs of words. The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from surveyspark.llm import spelling
from surveyspark.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words, shortest, least, times):
    count = {w: n for w, n in Counter(w for w in words if w and len(w) >= shortest).items() if n >= least}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= times * count[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], count.get(form[w]), root(w)) for w, n in count.items()}


def rows(df):
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in df.collect()}
    return found


@pytest.mark.parametrize(("shortest", "letters"), [(7, "ab"), (3, "abé"), (1, "xy")])
def test_all_pairs(spark, monkeypatch, shortest, letters):
    monkeypatch.setattr(spelling, "SEARCHES", 100)
    draw = random.Random(shortest)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 10))) for _ in range(700)]
    words = [w for w in words for _ in range(draw.choice((1, 1, 2, 3, 9, 40)))]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    assert rows(spelling_variants(df, shortest, 2, 3)) == plain(words, shortest, 2, 3)


def test_odd_words(spark):
    long = "q" * 30_000
    words = [None, "", "short"] + ["example"] * 400 + ["exmaple", "exampl", "examples"] * 3 + ["exampless"] * 40 + ["北京abcdef"] * 2 + ["北京abcdeg"] * 2 + [long, long, long + "r", long + "r"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    assert rows(spelling_variants(df)) == plain(words, 7, 2, 10)
    assert spelling_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(df, times=1)


def test_chain_of_forms(spark):
    words = ["abcdefg"] * 2 + ["abcdefgh"] * 6 + ["abcdefghi"] * 18 + ["abcdefghij"] * 54 + ["abcdefghijk"] * 162
    found = rows(spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), times=3))
    assert {r[-1] for r in found.values()} == {"abcdefghijk"} and found == plain(words, 7, 2, 3)
