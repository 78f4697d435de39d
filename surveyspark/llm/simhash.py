"""Near duplicates by SimHash fingerprints, found through keys from the Golay code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.components import component_roots
from surveyspark.session import materialize

SEED = 42
#: Members of a key that are compared with each other; fingerprints of fuller keys meet at their midpoints.
COMPARED = 64
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of 23 bits.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fp": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache
def _errors() -> np.ndarray:
    """Six error patterns of at most four bits for each syndrome; the first repeats where there is but one."""
    table = np.full((2048, 6), -1, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, s in zip(patterns.tolist(), syndrome(patterns).tolist(), strict=True):
            free = np.flatnonzero(table[s] < 0)
            table[s, free[0]] = pattern
    return np.where(table < 0, table[:, :1], table)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """12-bit numbers of the codewords within four bits of each word, in six columns.

    Each word has a codeword within three bits, so two words that differ in one bit share a number.
    """
    return (words[:, None] ^ _errors()[syndrome(words)]) >> 11


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, in 19 columns; two that differ in at most two bits share one.

    A fingerprint falls into segments of 23, 23 and 18 bits. Of two errors, at least one segment has none
    and another at most one: a key joins the exact bits of the first to a near codeword of the second.
    """
    prints = prints.view(np.uint64)
    a, b, c = ((prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in ((0, 23), (23, 23), (46, 18)))
    near_a, near_b = near_codewords(a), near_codewords(b)
    kinds = (a[:, None] << 12 | near_b, b[:, None] << 12 | near_a, c[:, None] << 12 | near_a, (b << 18 | c)[:, None])
    return np.concatenate([keys | kind << 48 for kind, keys in enumerate(kinds)], axis=1)


def spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Of many links, those that still join two parts."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := up.get(x, x)) != x:
            up[x] = up.get(y, y)
            x = y
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = top(x), top(y)
        if p != q:
            up[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def near_links(heads: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `most` bits of each other.

    `heads` has one row for each fingerprint, with its smallest doc_id. Rows that share a key are compared
    within a task. A key with more than COMPARED rows (a large group of near copies) isn't compared pair by
    pair: its rows come back with b null, and each meets its partners at the fingerprints one bit away.
    """
    if not 0 <= most <= 2:
        raise ValueError("the keys find fingerprints that differ in at most 2 bits")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, doc = batch["fp"].to_numpy(), batch["doc_id"].to_numpy()
            found = np.sort(golay_keys(fp), axis=1)
            new = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
            row = np.nonzero(new)[0]
            yield pa.RecordBatch.from_pydict({"key": found[new], "fp": fp[row], "doc_id": doc[row]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {name: np.zeros(0, np.int64) for name in ("key", "fp", "doc_id")}
        for batch in batches:
            rows = {name: np.concatenate([held[name], batch[name].to_numpy()]) for name in held}
            key, fp, doc = rows["key"], rows["fp"].view(np.uint64), rows["doc_id"]
            links, full = [], np.zeros(len(key), bool)
            for step in range(1, COMPARED + 1):
                at = np.flatnonzero(key[step:] == key[:-step])
                if not len(at):
                    break
                if step == COMPARED:
                    full[at] = full[at + step] = True
                    continue
                near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= most]
                links.append(np.stack([doc[near], doc[near + step]]))
            pairs = spanning(*np.concatenate(links, axis=1)) if links else []
            crowd = np.unique(doc[np.isin(key, np.unique(key[full]))]) if full.any() else np.zeros(0, np.int64)
            a = np.concatenate([np.array([x for x, _ in pairs], np.int64), crowd])
            yield pa.RecordBatch.from_pydict({"a": a, "b": pa.array([y for _, y in pairs] + [None] * len(crowd), pa.int64())})
            held = {name: values[-COMPARED:] for name, values in rows.items()}

    shared = heads.mapInArrow(keys, "key long, fp long, doc_id long").repartition("key").sortWithinPartitions("key", "fp")
    found = materialize(shared.mapInArrow(compare, "a long, b long"))
    crowded = heads.join(found.where("b is null").select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    flips = F.array(*[F.lit(x).cast("long") for x in [0] + [1 << bit if bit < 63 else -(1 << 63) for bit in range(64 if most else 0)]])
    middle = crowded.select("doc_id", "fp", F.explode(flips).alias("flip")).select("doc_id", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    own = middle if most == 2 else crowded.select("doc_id", F.col("fp").alias("middle"))
    first = own.groupBy("middle").agg(F.min("doc_id").alias("first"))
    met = middle.join(first, "middle").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    return found.where("b is not null").union(met)


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most `most` differing bits, over any number of steps.

    Texts are lower-cased (A to Z) and cut into words; shingles of `shingle` words are hashed with XXH64.
    A text with fewer words is one shingle; null and empty texts have fingerprint zero and are linked like
    any other.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of the group. Each
    input row gives one row; an empty table gives none. A row without a doc_id takes the group of an equal
    fingerprint, and null if there is none.
    """
    prints = materialize(fingerprints(docs, shingle))
    heads = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")))
    roots = component_roots(near_links(heads.where("doc_id is not null"), most))
    groups = heads.join(roots, heads["doc_id"] == roots["node"], "left").select("fp", F.coalesce("root", "doc_id").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
