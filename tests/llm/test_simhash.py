"""Fingerprints and groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from surveyspark.llm import simhash
from surveyspark.llm.components import component_roots


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lower.encode().split()
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], most: int = 2) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= most:
                    group[a], changed = group[b], True
    return group


def test_groups_against_all_pairs(docs):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    groups = plain_groups(prints)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {d: (prints[d], groups[d]) for d in prints}
    assert all(len(r["fingerprint"]) == 16 for r in rows) and len(set(groups.values())) < len(groups)


def test_keys_meet_within_two_bits():
    draw = np.random.default_rng(3)
    prints = draw.integers(-(2**63), 2**63 - 1, 200_000, dtype=np.int64)
    flips = np.uint64(1) << draw.integers(0, 64, (2, len(prints))).astype(np.uint64)
    others = (prints.view(np.uint64) ^ flips[0] ^ flips[1]).view(np.int64)
    a, b = simhash.golay_keys(prints), simhash.golay_keys(others)
    assert np.all((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)))


@pytest.mark.parametrize(("most", "compared"), [(0, 64), (1, 64), (2, 64), (1, 3), (2, 3)])
def test_crowds_are_linked_whole(spark, monkeypatch, most, compared):
    """A dense group of fingerprints, of which more share a key than are compared."""
    monkeypatch.setattr(simhash, "COMPARED", compared)
    draw = np.random.default_rng(5)
    base = [int(x) for x in draw.integers(0, 2**62, 4)]
    prints = {i: base[i % 4] ^ (1 << int(draw.integers(0, 63))) ^ (1 << int(draw.integers(0, 63))) for i in range(160)}
    unique = {}
    for doc, fp in prints.items():
        unique.setdefault(fp, doc)
    heads = spark.createDataFrame([(fp, doc) for fp, doc in unique.items()], "fp long, doc_id long")
    roots = {r["node"]: r["root"] for r in component_roots(simhash.near_links(heads, most)).collect()}
    expected = plain_groups({doc: fp for fp, doc in unique.items()}, most)
    assert {doc: roots.get(doc, doc) for doc in expected} == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "(id * 7) % 300 as b").union(spark.range(1000, 1400).selectExpr("id as a", "id + 1 as b"))
    roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
    assert roots[1400] == 1000 and roots[1203] == 1000 and 1000 not in roots


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


def test_rows_without_id(spark):
    rows = [(4, "one two three"), (9, "one two three"), (None, "One two three"), (None, "nothing else has these words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(groups, key=str) == [(4, 4), (9, 4), (None, 4), (None, None)]
