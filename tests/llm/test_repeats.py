"""Removal of repeated strings and passages against plain versions that look at every window."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import xxhash

from surveyspark.llm import repeats
from surveyspark.llm.identity import number_rows
from surveyspark.llm.substring_dedup import dedupe_substrings
from surveyspark.llm.suffix_dedup import dedupe_suffixes


def plain(rows, length: int, words: bool):
    """doc_id -> (kept, tokens, removed, stretches), window by window."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        tokens = (text or "").encode()
        tokens = tokens.split() if words else tokens
        gone = [False] * len(tokens)
        for i in range(len(tokens) - length + 1):
            window = tuple(tokens[i : i + length]) if words else tokens[i : i + length]
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        kept = [t for t, g in zip(tokens, gone, strict=True) if not g]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out[doc] = (b" ".join(kept) if words else bytes(kept), len(tokens), sum(gone), spans)
    return out


def found(df):
    return {r["doc_id"]: (bytes(r["kept"]), r["n_tokens"], r["n_removed"], r["n_spans"]) for r in df.collect()}


@pytest.mark.parametrize("length", [20, 6])
def test_words_against_plain_version(docs, length):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    expected = plain(rows, length, words=True)
    assert found(dedupe_substrings(docs, length)) == expected
    assert sum(r[2] for r in expected.values()) > 1000


@pytest.mark.parametrize("length", [100, 33])
def test_bytes_against_plain_version(docs, length):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    expected = plain(rows, length, words=False)
    assert found(dedupe_suffixes(docs, length)) == expected
    assert sum(r[2] for r in expected.values()) > 5000


def test_frequent_minimisers_and_small_chunks_change_nothing(docs, monkeypatch):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    monkeypatch.setattr(repeats, "FREQUENT", 3)
    monkeypatch.setattr(repeats, "SHARE", 10**9)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 1000)
    assert found(dedupe_substrings(docs, 20)) == plain(rows, 20, words=True)
    assert found(dedupe_suffixes(docs, 100)) == plain(rows, 100, words=False)


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert found(dedupe_substrings(docs)) == plain(rows, 20, words=True)
    assert found(dedupe_suffixes(docs)) == plain(rows, 100, words=False)


def test_no_documents(no_docs):
    assert dedupe_substrings(no_docs).count() == dedupe_suffixes(no_docs).count() == 0


def test_repeated_and_missing_ids(spark, texts):
    """No row is lost: texts that share an id follow each other, and those without one come last."""
    rows = [(i % 90, text) for i, text in enumerate(texts)] + [(7, texts[7]), (None, texts[2]), (None, texts[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ordered = in_order(rows)
    for dedupe, length, words in ((dedupe_substrings, 20, True), (dedupe_suffixes, 100, False)):
        expected = plain(enumerate(text for _, text in ordered), length, words)
        result = [(r["doc_id"], bytes(r["kept"]), r["n_tokens"], r["n_removed"], r["n_spans"]) for r in dedupe(docs).collect()]
        assert Counter(result) == Counter((doc, *expected[i]) for i, (doc, _) in enumerate(ordered))


def in_order(rows):
    """Rows by id, none last, and by Spark's checksum of the text."""
    checksum = lambda text: 42 if text is None else (xxhash.xxh64_intdigest(text.encode(), 42) ^ 1 << 63) - (1 << 63)
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, checksum(row[1])))


def test_rows_get_numbers_of_their_own(spark):
    own = spark.createDataFrame([(5, "b", "x"), (1, None, "y")], "doc_id long, text string, row_id string")
    assert sorted((r["row_id"], *r["doc"]) for r in number_rows(own).collect()) == [(1, 1, None, "y"), (5, 5, "b", "x")]
    rows = [(1, "b"), (1, "a"), (2, None), (2, None), (3, "c"), (None, "d"), (None, ""), (-4, "e")]
    for parts in (1, 5):
        numbered = number_rows(spark.createDataFrame(rows, "doc_id int, text string").repartition(parts)).orderBy("row_id").collect()
        assert [r["row_id"] for r in numbered] == list(range(len(rows)))
        assert [tuple(r["doc"]) for r in numbered] == in_order(rows)
    assert number_rows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
