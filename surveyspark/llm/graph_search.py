"""Approximate nearest neighbours by inner product: a pruned graph for each shard, searched with a beam."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.graph import TOGETHER, beam_search, build_graph

#: Vectors, and components of them, in a shard at most (expected number).
SHARD_ROWS, SHARD_CELLS = 8_000, 4_000_000
NODE = "shard int, dims int, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>, entry boolean"
#: (query_id, vec_id, score) of the best of one shard
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, dims and embedding in doubles; null and zero vectors and those with null or non-finite parts are left out."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("dims"), F.col("embedding").cast("array<double>").alias("embedding")
    )


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.Table]]:
    """Slices with one shard and length of vectors each, and whether a slice begins a new one."""
    last = None
    for batch in batches:
        keys = np.stack([batch["shard"].to_numpy(), batch["dims"].to_numpy()], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                yield tuple(keys[a]) != last, pa.Table.from_batches([batch.slice(a, b - a)])
                last = tuple(keys[a])


def matrix(table: pa.Table) -> np.ndarray:
    column = table["embedding"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def on_a_sphere(x: np.ndarray) -> np.ndarray:
    """One more component gives all vectors the same length, so that the largest product is the least distance."""
    x = x / np.abs(x).max()
    squares = np.einsum("ij,ij->i", x, x)
    return np.hstack([x, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def build_index(vectors: DataFrame, degree: int = 32, beam: int = 48, relax: float = 1.2) -> DataFrame:
    """A graph over all usable vectors, in shards of bounded size.

    Greedy searches of the graph so far propose neighbours for each vector that joins it. Of these it keeps those
    that aren't much nearer to a neighbour it has already (`relax`), `degree` at most, so edges lead far and near.

    Returns a row for each node: shard, dims, node, vec_ids (equal vectors are one node), embedding, neighbours
    and entry (where searches begin). Vectors meet only others of the same length. If rows share a vec_id, the
    smallest vector counts. An empty table gives an index without rows.
    """
    rows = usable(vectors)
    n, cells = rows.agg(F.count("*"), F.sum("dims")).first()
    shards = max(1, math.ceil(n / SHARD_ROWS), math.ceil((cells or 0) / SHARD_CELLS))

    def nodes(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        ids, x = table["vec_id"].to_numpy(), matrix(table)
        first = np.concatenate(([True], ids[1:] != ids[:-1]))  # rows are sorted by id and vector
        ids, x = ids[first], x[first]
        x, of = np.unique(x, axis=0, return_inverse=True)
        edges, entry = build_graph(on_a_sphere(x), degree, beam, relax)
        order = np.argsort(of, kind="stable")
        lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))
        own = np.arange(len(x), dtype=np.int32)
        real = edges != own[:, None]
        key = {name: np.full(len(x), table[name][0].as_py(), np.int32) for name in ("shard", "dims")}
        return pa.RecordBatch.from_pydict(key | {
            "node": own, "vec_ids": lists(np.bincount(of), ids[order]), "embedding": lists(np.full(len(x), x.shape[1]), x.ravel()),
            "neighbours": lists(real.sum(axis=1), edges[real].astype(np.int32)), "entry": own == entry,
        })

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for new, part in by_shard(batches):
            if new and held:
                yield nodes(held)
                held = []
            held.append(part)
        if held:
            yield nodes(held)

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).repartitionById(shards, "shard")
    return dealt.sortWithinPartitions("shard", "dims", "vec_id", "embedding").mapInArrow(build, NODE)


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 64) -> DataFrame:
    """The k vectors of the index with the largest inner product that a beam search finds for each query.

    `queries` has vec_id and embedding. Each shard is read once, by one task, and all queries pass through it
    in blocks, so neither the graph nor its vectors are copied for them. The products are those of the original
    vectors in doubles; the best of all shards are merged.

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. A query doesn't find its own
    id. A larger `beam` finds more of the true neighbours and takes longer. Unusable queries give no rows, and a
    query id that comes twice is asked once, with its smallest vector.
    """
    beam = max(beam, k + 1)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        graph = None
        for new, part in by_shard(batches):
            if new:
                held, graph = [], None
            is_node = part["node"].is_valid()
            if (nodes := part.filter(is_node)).num_rows:
                held.append(nodes)
            asked = part.filter(pc.invert(is_node))
            if not len(asked) or not held:
                continue
            graph = graph or Graph(pa.concat_tables(held))
            for at in range(0, len(asked), TOGETHER):
                yield graph.best(asked.slice(at, TOGETHER), k, beam)

    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    none = {name: F.lit(None).cast(kind) for name, kind in (("node", "int"), ("neighbours", "array<int>"), ("entry", "boolean"))}
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = asked.select(everywhere, F.size("embedding").alias("dims"), F.array("vec_id").alias("vec_ids"), "embedding").withColumns(none)
    rows = index.unionByName(asked).repartitionById(shards, "shard")
    found = rows.sortWithinPartitions("shard", "dims", F.col("node").isNull(), "node").mapInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class Graph:
    """The nodes of one shard, ready to be searched."""

    def __init__(self, nodes: pa.Table):
        self.exact, self.ids = matrix(nodes), nodes["vec_ids"].to_pylist()
        self.x = on_a_sphere(self.exact)
        self.norms = np.einsum("ij,ij->i", self.x, self.x)
        lists = nodes["neighbours"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        self.edges = np.repeat(np.arange(len(self.x))[:, None], max(1, sizes.max()), axis=1)
        self.edges[np.arange(self.edges.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        self.entry = np.flatnonzero(nodes["entry"].to_numpy(zero_copy_only=False))

    def best(self, asked: pa.Table, k: int, beam: int) -> pa.RecordBatch:
        """The k best of this shard for each query of one block."""
        q, own = matrix(asked), asked["vec_ids"].combine_chunks().flatten().to_numpy()
        points = np.pad(q / np.abs(q).max(axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
        nodes, near = beam_search(self.x, self.norms, self.edges, self.entry, points, beam)
        scores = np.matmul(self.exact[nodes], q[:, :, None])[:, :, 0]
        out: tuple[list, list, list] = ([], [], [])
        for query, row, found, score in zip(own.tolist(), nodes, np.isfinite(near), scores, strict=True):
            # Equal vectors tie, so the smallest ids of a node are enough.
            pairs = [(-s, vec) for node, s in zip(row[found].tolist(), score[found].tolist(), strict=True) for vec in self.ids[node][: k + 1] if vec != query]
            for s, vec in sorted(pairs)[:k]:
                for column, value in zip(out, (query, vec, -s), strict=True):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])
