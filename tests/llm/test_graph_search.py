"""Graph search against all products, and over odd vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm import graph_search
from surveyspark.llm.graph_search import build_index, search_index
from surveyspark.session import materialize

SCHEMA = "vec_id long, embedding array<float>, score int"


def exact(rows, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for i in range(len(ids)):
        pairs = sorted((-s, v) for s, v in zip((x @ x[i]).round(12).tolist(), ids.tolist(), strict=True) if v != ids[i])
        found[int(ids[i])] = [v for _, v in pairs[:k]]
    return found


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r)
        assert r["rank"] == len(found[r["query_id"]])
    return found


def recall(found, true):
    return np.mean([len({r["vec_id"] for r in found[q]} & set(true[q])) / len(true[q]) for q in found])


@pytest.mark.parametrize("shard_rows", [400, 8_000])
def test_recall_of_given_vectors(spark, data_root, monkeypatch, shard_rows):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", shard_rows)
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    index = materialize(build_index(vectors))
    assert index.select(F.explode("vec_ids")).count() == vectors.count()
    assert index.agg(F.max(F.size("neighbours"))).first()[0] <= 32
    found = by_query(search_index(index, vectors.where("vec_id % 20 = 0"), k=20))
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    x = {v: np.array(e, np.float32).astype(float) for v, e in rows}
    assert len(found) == 100 and recall(found, exact(rows, 20)) > 0.95
    assert all(r["score"] == pytest.approx(x[q] @ x[r["vec_id"]], abs=1e-12) for q, group in found.items() for r in group)


def test_lengths_differ_and_copies_tie(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=8) * draw.choice([0.1, 1, 5])).tolist()) for i in range(500)]
    rows += [(i, rows[3][1]) for i in range(500, 900)]
    found = by_query(search_index(build_index(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)), spark.createDataFrame([(*r, 1) for r in rows[:80]], SCHEMA), k=5))
    assert len(found) == 80 and recall(found, exact(rows, 5)) > 0.95
    assert [r["vec_id"] for r in found[3]] == exact(rows, 5)[3]


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [0.0, 0.0]), (8, []),
        (None, [1.0, 1.0]), (9, [1.0, 2.0, 3.0]), (2, [0.5, 0.5]), (10, [-1.0, 0.0]), (10, [1.0, 1.0]),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    found = by_query(search_index(build_index(df), df, k=20))
    assert {q: [r["vec_id"] for r in group] for q, group in found.items()} == {1: [2, 10], 2: [1, 10], 10: [2, 1]}
    assert search_index(build_index(df.limit(0)), df, k=3).count() == 0
    assert search_index(build_index(df), df.limit(0), k=3).count() == 0
