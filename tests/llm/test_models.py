"""Language and quality models: held-out accuracy, odd rows, and no look at held-out labels."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from surveyspark.llm.language import frequent_groups, identify_language, learn_profiles
from surveyspark.llm.quality import STATISTICS, score_quality, text_statistics
from surveyspark.llm.queries import fold


@pytest.fixture(scope="module")
def given(spark, data_root):
    return lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))


def test_language_of_held_out_documents(given):
    docs = given("documents")
    found = identify_language(docs, fold(4, 2)).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_language_of_odd_texts(spark, docs, no_docs):
    rows = {r["doc_id"]: r for r in identify_language(docs, F.col("doc_id") % 4 == 2).collect()}
    for r in docs.collect():
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (rows[r["doc_id"]]["lang_pred"] == "und") == (not letters)
    assert identify_language(no_docs, F.lit(False)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in identify_language(unlabelled, F.lit(False)).collect()} == {"und"}


def plain_groups(text: str | None) -> Counter:
    """Groups of one to three letters within words, or with one edge of a word, as tuples of codes."""
    codes = [min(ord(c), 0xFFFF) if c.isalpha() else 1 for c in " " + (text or "").lower()] + [1, 1]
    found = Counter()
    for a, b, c in zip(codes, codes[1:], codes[2:]):
        found.update([(0, 0, a)] * (a > 1) + [(0, a, b)] * (a > 1 or b > 1) + [(a, b, c)] * (b > 1))
    return found


def ranked(groups: Counter) -> list:
    return sorted(groups, key=lambda group: (-groups[group], group))[:300]


def test_language_by_plain_out_of_place_distance(spark, docs):
    """All documents are few enough to be learned from, so a plain version knows every profile."""
    rows = docs.collect()
    learned: dict[str, Counter] = {}
    for r in rows:
        if r["lang"] is not None and r["doc_id"] % 4 != 2:
            learned.setdefault(r["lang"], Counter()).update(plain_groups(r["text"]))
    profiles = {lang: {group: i for i, group in enumerate(ranked(groups))} for lang, groups in sorted(learned.items())}
    found = {r["doc_id"]: r for r in identify_language(docs, F.col("doc_id") % 4 == 2).collect()}
    for r in rows:
        own = ranked(plain_groups(r["text"]))
        away = {lang: sum(abs(i - profile[g]) if g in profile else 300 for i, g in enumerate(own)) for lang, profile in profiles.items()}
        lang = min(away, key=away.get) if own else "und"
        assert found[r["doc_id"]]["lang_pred"] == lang
        assert found[r["doc_id"]]["score"] == pytest.approx(1 - away[lang] / (300 * len(own)) if own else 0)


def test_groups_of_a_very_long_text_keep_their_order():
    """A made-up text whose two letters occur more than a million times each."""
    _, _, group, counts = frequent_groups(["b" * 1_300_000 + " " + "a" * 1_100_000], most=None)
    singles = [(chr(g), n) for g, n in zip(group.tolist(), counts.tolist()) if g in (ord("a"), ord("b"))]
    assert singles == [("b", 1_300_000), ("a", 1_100_000)]


def test_quality_of_held_out_documents(given):
    found = score_quality(given("documents"), given("labels"), fold(5, 0)).join(given("labels"), "doc_id").where("held_out")
    rows = found.groupBy("quality").agg(F.avg("predicted").alias("share"), F.count("*").alias("n")).collect()
    share = {r["quality"]: r["share"] for r in rows}
    assert share[1] > 0.95 and share[0] < 0.2


def test_quality_does_not_read_held_out_labels(given):
    held = fold(5, 0)
    turned = given("labels").withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = (score_quality(given("documents"), labels, held).select("doc_id", F.round("score", 9)) for labels in (given("labels"), turned))
    assert a.exceptAll(b).count() == 0


def test_quality_of_odd_texts(spark, docs, no_docs):
    labels = spark.createDataFrame([(37, 1), (74, None), (111, 1)], "doc_id long, quality int")
    rows = score_quality(docs, labels, F.lit(False)).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(no_docs, labels, F.lit(False)).count() == 0


def test_quality_when_no_statistic_tells_labels_apart(spark):
    docs = spark.createDataFrame([(i, "the same words") for i in range(9)] + [(None, "others")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(None, 1)], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, labels, F.lit(False)).collect()} == {0.5}


def test_statistics(spark):
    docs = spark.createDataFrame([(1, "Ab ab ab\n| 12 x$"), (2, None), (3, " ")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in text_statistics(docs).collect()}
    first = rows[1]
    assert (first["distinct_words"], first["repeated_words"], first["bare_symbols"], first["marked_words"]) == pytest.approx((5 / 6, 1 / 6, 1 / 6, 1 / 6))
    assert first["capitals"] == pytest.approx(1 / 16) and first["digits"] == pytest.approx(2 / 16)
    assert all(rows[k][name] == 0 for k in (2, 3) for name in STATISTICS)


def test_profiles_count_all_groups_of_a_text(spark):
    """A letter that is rare in every text, but in all of them, is the most frequent of the language."""
    texts = [" ".join(chr(0x4E00 + 100 * i + k) for k in range(100) for _ in range(2)) + " q" for i in range(10)]
    profile = learn_profiles(spark.createDataFrame([(text, "made up") for text in texts], "text string, lang string"))["made up"]
    assert profile[0] == ord("q")
