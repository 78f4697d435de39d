"""Benchmark passages against a search through every text."""

from __future__ import annotations

import re

import pytest

from surveyspark.llm import decontamination
from surveyspark.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, length):
    out = {}
    for doc, text in docs:
        tokens, hit, names = words(text), set(), set()
        for item, item_text in items:
            own = words(item_text)
            size = min(length, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for at in range(len(tokens) - size + 1):
                    if tokens[at : at + size] == own[i : i + size]:
                        hit.update(range(at, at + size))
                        names.add(item)
        out[doc] = (len(tokens), len(hit), sorted(str(x) for x in names if x is not None))
    return out


@pytest.mark.parametrize("broadcast", [50_000, 7])
def test_against_plain_search(spark, texts, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast)
    rows = [(i, text) for i, text in enumerate(texts[:60] + texts[-12:-1])]
    passage = " ".join((texts[2] or "").split()[5:30]).upper()
    made = [(1, passage), (2, "one"), (10, "É À nothing here"), (3, None), (4, "?!"), (5, (texts[0] or "")[:90]), (12, passage), (None, "a b"), (6, "北京")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame(made, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap(docs, items).collect()}
    expected = plain(rows, made, 10)
    assert found == expected
    assert any(r[1] > 10 for r in expected.values()) and any(r[1] == 0 for r in expected.values())


@pytest.mark.parametrize("broadcast", [50_000, 2])
def test_texts_that_share_an_id(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast)
    rows = [(1, "x a b c y"), (1, "a b c"), (1, "a b c"), (1, None), (None, "q a b c"), (2, "c b a")]
    items = spark.createDataFrame([(1, "a b c"), (2, "b c y"), (3, "zz yy"), (4, "ww vv")], "item_id long, text string")
    found = benchmark_overlap(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in found)) == [
        (0, 4, 3, ["1"]), (1, 0, 0, []), (1, 3, 3, ["1"]), (1, 5, 4, ["1", "2"]), (2, 3, 0, []),
    ]


def test_documents_are_read_as_often_for_more_windows(spark, texts, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 2)
    docs = spark.createDataFrame(list(enumerate(texts[:40])), "doc_id long, text string")
    reads = []
    for n in (2, 60):
        items = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(n)], "item_id long, text string")
        reads.append(benchmark_overlap(docs, items)._jdf.queryExecution().optimizedPlan().toString().count("split("))
    assert reads[0] == reads[1]


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(no_docs, none).count() == 0
    rows = benchmark_overlap(docs, none).collect()
    assert len(rows) == docs.count() and all(r["n_hit"] == 0 and r["items"] == [] for r in rows)
