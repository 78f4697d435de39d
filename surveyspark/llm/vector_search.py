"""Exact nearest neighbours by inner product, found through approximations of the vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.graph_search import by_shard
from surveyspark.session import materialize

#: Vectors whose cells one task scans at a time (expected number), and queries that pass them together.
ROWS, TOGETHER = 10_000, 128
#: Cells on either side of zero.
CELLS = 127
BOUNDS = "query_id long, vec_id long, above double, below double"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of every component; vectors with null or non-finite parts are left out.

    If rows share a vec_id, the smallest vector counts. Components beyond 64 bits are an error.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    large = F.raise_error(F.lit("a scaled component exceeds 64 bits")).cast("long")
    whole = lambda x: F.when(F.abs(x) < 2.0**62, F.floor(x)).otherwise(large)
    scaled = F.transform("embedding", lambda x: whole(x.cast("double") * scale))
    known = vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(fine)
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def approximations(data: DataFrame) -> DataFrame:
    """One byte for each component: the cell that holds it, in widths that suit its vector's largest component.

    `mark` and `other_mark` are equal for equal vectors only.
    """
    width = F.coalesce(F.nullif(F.array_max(F.transform("v", lambda x: F.abs(x).cast("double"))), F.lit(0.0)) / CELLS, F.lit(1.0))
    wide = data.select("vec_id", "v", width.alias("width"))
    cells = F.transform("v", lambda x: F.floor(x / F.col("width")).cast("tinyint"))
    return wide.select("vec_id", F.size("v").alias("dims"), "width", cells.alias("cells"), F.xxhash64("v").alias("mark"), F.xxhash64(F.lit(1), "v").alias("other_mark"))


def likely(approximate: DataFrame, asked: DataFrame, shards: int, k: int) -> DataFrame:
    """Vectors that may be among the k best of each query, with bounds of their products.

    The cells of a shard are read once, by one task, and all queries pass through them in blocks.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        shard = None
        for new, part in by_shard(batches):
            if new:
                held, shard = [], None
            is_query = part["query"].is_valid()
            if len(cells := part.filter(pc.invert(is_query))):
                held.append(cells)
            queries = part.filter(is_query)
            if not len(queries) or not held:
                continue
            shard = shard or Cells(pa.concat_tables(held), k)
            for at in range(0, len(queries), TOGETHER):
                yield shard.bounds(queries.slice(at, TOGETHER), k)

    dealt = approximate.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "*", F.lit(None).cast("array<bigint>").alias("query"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    queries = asked.select(everywhere, "vec_id", F.size("v").alias("dims"), F.col("v").alias("query"))
    rows = dealt.unionByName(queries, allowMissingColumns=True).repartitionById(shards, "shard")
    found = rows.sortWithinPartitions("shard", "dims", F.col("query").isNotNull(), "vec_id").mapInArrow(scan, BOUNDS)
    best = Window.partitionBy("query_id").orderBy(F.col("below").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    certain = F.coalesce(F.nth_value("below", k).over(best), F.lit(float("-inf")))
    return found.withColumn("certain", certain).where(F.col("above") >= F.col("certain")).drop("certain")


def components(table: pa.Table, name: str) -> np.ndarray:
    column = table[name].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(table), table["dims"][0].as_py())


class Cells:
    """The approximations of one shard. Of equal vectors only the k + 1 smallest ids stay, as ties go to them."""

    def __init__(self, table: pa.Table, k: int):
        marks = np.stack([table[name].to_numpy() for name in ("mark", "other_mark")], axis=1)
        _, of = np.unique(marks, axis=0, return_inverse=True)
        order = np.argsort(of, kind="stable")  # rows come in the order of their ids
        of = of[order]
        kept = np.sort(order[np.arange(len(of)) - np.searchsorted(of, of) <= k])
        self.ids, self.width = (table[name].to_numpy()[kept] for name in ("vec_id", "width"))
        self.cells = components(table, "cells")[kept]

    def bounds(self, queries: pa.Table, k: int) -> pa.RecordBatch:
        """Bounds of the products that may be among the k largest of this shard."""
        own, q = queries["vec_id"].to_numpy(), components(queries, "query")
        product = (q @ self.cells.T) * self.width
        slack = 1e-9 * CELLS * np.abs(q).sum(axis=1)[:, None] * self.width
        above = product + np.maximum(q, 0).sum(axis=1)[:, None] * self.width + slack
        below = product + np.minimum(q, 0).sum(axis=1)[:, None] * self.width - slack
        itself = own[:, None] == self.ids
        above[itself] = below[itself] = -np.inf
        n = len(self.ids)
        certain = np.partition(below, n - k, axis=1)[:, n - k] if n > k else np.full(len(q), -np.inf)
        row, at = np.nonzero((above >= certain[:, None]) & ~itself)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (own[row], self.ids[at], above[row, at], below[row, at])], names=["query_id", "vec_id", "above", "below"])


def products(pairs: DataFrame, data: DataFrame, asked: DataFrame) -> DataFrame:
    """Exact products (query_id, vec_id, score) of the pairs, for which the vectors are fetched by their ids."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for v, q in zip(batch["v"], batch["q"], strict=True):
                a, b = (x.values.to_numpy() for x in (v, q))
                exact = np.abs(a.astype(float)) @ np.abs(b.astype(float)) < 2**62
                scores.append(int(a @ b) if exact else sum(x * y for x, y in zip(a.tolist(), b.tolist(), strict=True)))
            # A score beyond 64 bits fails here.
            yield pa.RecordBatch.from_arrays([batch["query_id"], batch["vec_id"], pa.array(scores, pa.int64())], names=["query_id", "vec_id", "score"])

    queries = asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    rows = pairs.select("query_id", "vec_id").join(data, "vec_id").join(queries, "query_id")
    return rows.mapInArrow(multiply, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors.

    Every vector is known by small cells at first, one byte for each component. All queries scan these for upper
    and lower bounds of their products; a vector whose upper bound is below the kth lower bound is out. Exact
    vectors are then fetched from the highest upper bound down: k for each query first, and after these only
    those whose bound still reaches the kth product.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. Vectors that are null
    or hold null or non-finite components take no part. Vectors meet only others of the same length.
    A query without other vectors gives no rows. If rows share a vec_id, the smallest vector counts. Scores and
    scaled components beyond 64 bits are an error.
    """
    data = materialize(integer_vectors(vectors, scale))
    asked, shards = data.where(is_query), max(1, math.ceil(data.count() / ROWS))
    order = Window.partitionBy("query_id").orderBy(F.col("above").desc(), "vec_id")
    found = materialize(likely(approximations(data), asked, shards, k).withColumn("turn", F.row_number().over(order)))
    first = materialize(products(found.where(F.col("turn") <= k), data, asked))
    # A query with fewer than k candidates has read all of them by now.
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    more = found.where(F.col("turn") > k).join(reached, "query_id").where(F.col("above") >= F.col("reached"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = first.union(products(more, data, asked)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
