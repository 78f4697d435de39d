"""Tell the language of documents by the ranks of their most frequent letter groups."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.texts import blocks

#: Groups that a profile keeps, and documents per language that it is learned from (expected number).
RANKS = 300
SAMPLE_DOCS = 3_000
EDGE = 1
BLOCK_CHARS = 1 << 18


@lru_cache
def _letters() -> np.ndarray:
    """16-bit code of every letter; letters beyond share one code, and all else is a word's edge."""
    return np.fromiter((min(c, 0xFFFF) if chr(c).isalpha() else EDGE for c in range(sys.maxunicode + 1)), np.uint64, sys.maxunicode + 1)


def frequent_groups(texts: list[str], most: int | None = RANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, rank from 0, group and count of the most frequent groups of one to three letters of each text.

    Groups lie within words or include one edge of a word. Equal counts rank by the group's code. Each text
    gives `most` groups at most, or all it has if that is None.
    """
    lower = [" " + (text or "").lower() for text in texts]
    codes = _letters()[np.frombuffer(("".join(lower) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(text) for text in lower]) << np.uint64(48)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    letter_a, letter_b = a > EDGE, b > EDGE
    two = a << np.uint64(16) | b
    keys = np.sort(np.concatenate([(row | a)[letter_a], (row | two)[letter_a | letter_b], (row | two << np.uint64(16) | c)[letter_b]]))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts, keys = np.diff(np.append(first, len(keys))), keys[first]
    of = keys >> np.uint64(48)
    order = np.lexsort((-counts, of))  # groups of equal count stay in the order of their codes
    rank = np.arange(len(order)) - np.searchsorted(of, of)
    kept = rank < (len(order) if most is None else most)
    order = order[kept]
    return of[order].astype(np.int64), rank[kept], (keys[order] & np.uint64(0xFFFFFFFFFFFF)).astype(np.int64), counts[order]


def _parts(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    texts = column.to_pylist()
    for first, last in blocks(np.concatenate(([0], np.cumsum([len(t or "") for t in texts], dtype=np.int64))), BLOCK_CHARS):
        yield first, last, texts[first:last]


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent letter groups of each language, most frequent first.

    Reads about SAMPLE_DOCS documents of each language, drawn by a hash of their text; rows without a
    language are left out.
    """
    known = docs.where(F.col("lang").isNotNull()).select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])
    drawn = known.where(F.xxhash64(F.lit(3), "text") / F.lit(2.0**64) + 0.5 <= share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, _, texts in _parts(batch["text"]):
                row, _, group, counts = frequent_groups(texts, most=None)
                yield pa.RecordBatch.from_pydict({"lang": pa.array(langs[first + row], pa.string()), "gram": group, "n": counts.astype(np.int64)})

    best = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = (
        drawn.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= RANKS)
    )
    profiles: dict[str, list[int]] = {lang: [] for lang in sorted(sizes)}
    for row in top.orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def nearest_profile(texts: list[str], profiles: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place of the nearest profile (-1 without letters) and the similarity from 0 to 1."""
    row, rank, group, _ = frequent_groups(texts)
    present = np.bincount(row, minlength=len(texts))
    distances = np.zeros((len(profiles), len(texts)))
    for k, profile in enumerate(profiles.values()):
        if not len(profile):
            distances[k] = present * RANKS
            continue
        order = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile[order], group), len(profile) - 1)
        there = np.where(profile[order][at] == group, np.abs(order[at] - rank), RANKS)
        distances[k] = np.bincount(row, there, len(texts))
    best = distances.argmin(axis=0)
    score = 1 - distances.min(axis=0) / np.maximum(present * RANKS, 1)
    return np.where(present > 0, best, -1), np.where(present > 0, score, 0.0)


def identify_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every whole text from documents that are not held out.

    Each language has a profile: its most frequent groups of one to three letters by rank. A document
    takes the language whose ranks lie nearest to its own, where a group that a profile lacks counts as
    out of place by the whole length of a profile. `score` is 1 for equal ranks and 0 for no shared group.

    Returns doc_id, held_out, lang_pred and score. Texts that are null or have no letter get `und` and 0,
    and so does every text if no document has a language. Only `text` is read for a prediction; ties go
    to the first language by name.
    """
    profiles = learn_profiles(docs.where(~held_out))
    names = np.array([*profiles, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in _parts(batch["text"]):
                place, score = nearest_profile(texts, profiles) if profiles else (np.full(len(texts), -1), np.zeros(len(texts)))
                own = batch.slice(first, last - first)
                yield pa.RecordBatch.from_pydict({"doc_id": own["doc_id"], "held_out": own["held_out"], "lang_pred": pa.array(names[place], pa.string()), "score": score})

    rows = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
