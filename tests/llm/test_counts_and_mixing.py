"""Token counts, source mixing, vector search and address filters against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm import mixing, vector_search
from surveyspark.llm.mixing import curriculum_mix, training_order
from surveyspark.llm.token_counts import PieceCounter, read_pieces, token_counts
from surveyspark.llm.url_filter import host_reputation, judge_urls
from surveyspark.llm.vector_search import top_k


def greedy(word: bytes, pieces: set[bytes]) -> int:
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_pieces_of_random_vocabularies():
    draw = random.Random(2)
    for _ in range(60):
        pieces = {bytes(draw.choice(b"abc") for _ in range(draw.randint(1, 6))) for _ in range(draw.randint(1, 14))}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = bytes(draw.choice(b"abc") for _ in range(draw.randint(1, 12)))
            assert counter.count(word) == greedy(word, pieces), (pieces, word)


def test_token_counts(docs, no_docs):
    pieces = set(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rows = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts(docs).collect()}
    for r in docs.collect():
        words = (r["text"] or "").encode().split()
        assert rows[r["doc_id"]] == (len(words), sum(greedy(b" " + w, pieces) for w in words))
    assert token_counts(no_docs).count() == 0


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    return target


def test_mix_meets_its_targets(docs, no_docs, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_DOCS", 9)
    size = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in docs.collect()}
    of: dict[str | None, int] = defaultdict(int)
    for source, n in size.values():
        of[source] += n
    rows, taken = curriculum_mix(docs).collect(), defaultdict(int)
    expected = plain_targets(of)
    for r in rows:
        source, n = size[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (n, of[source]) and 0 <= r["taken"] <= 2 * n
        assert r["target"] == pytest.approx(expected[source])
        taken[source] += r["taken"]
    assert len(rows) == len(size) and all(abs(taken[s] - expected[s]) <= 1 for s in expected)
    positions = [r["position"] for r in rows if r["position"] is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    assert curriculum_mix(docs.repartition(5)).collect() == rows
    assert curriculum_mix(no_docs).count() == 0


def test_a_source_gives_more_while_its_weight_is_high(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    early = curriculum_mix(docs, schedule=((3.0, 1.0),), share=1.0).where("position < 0.5").count()
    assert early / 4000 == pytest.approx(0.625, abs=0.01)


def test_a_source_that_starts_again_keeps_to_its_weight(spark):
    """Every pass has places of its own, so that a repeated source lasts to the end of training."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    mix = curriculum_mix(docs, schedule=((3.0, 1.0),), share=1.75)
    read = training_order(mix).collect()
    assert sum(r["taken"] for r in read) == mix.agg(F.sum("taken")).first()[0] == 21000
    assert [r["position"] for r in read] == sorted(r["position"] for r in read) and read[-1]["position"] > 0.99
    for time in (0.25, 0.5, 0.75):
        words = sum(r["taken"] for r in read if r["position"] < time)
        assert words / 21000 == pytest.approx((3 * time - time * time) / 2, abs=0.01)


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 60)
    draw = np.random.default_rng(1)
    vectors = {i: [float(x) for x in draw.normal(size=8).astype(np.float32)] for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 340)} | {400: None, 401: [math.nan] * 8, 402: [None] + [1.0] * 7, 403: [math.inf] * 8, 404: [1.0], 410: [2.0]}
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, score int")
    found = defaultdict(list)
    for r in top_k(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r["query_id"]]) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    for query in (i for i in whole if i % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        assert found.pop(query) == [(i, -s) for s, i in sorted(scores)[:5]]
    assert not found and top_k(frame.where("false"), F.lit(True)).count() == 0


def test_large_and_repeated_vectors(spark):
    rows = [(1, [2.0**20, 1.0]), (2, [2.0**21, -5.0]), (3, [1e-9, 0.0]), (3, [1e-9, 0.0]), (4, [0.0, 0.0]), (5, []), (6, [])]
    schema = "vec_id long, embedding array<double>"
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in top_k(spark.createDataFrame(rows, schema), F.lit(True)).collect()}
    assert found[1, 2] == 2**28 * 2**29 - 256 * 5 * 256 and found[1, 3] == 0 and found[5, 6] == 0 and len(found) == 14
    for huge in (1e200, 2.0**30):
        with pytest.raises(Exception):
            top_k(spark.createDataFrame([(1, [huge, huge]), (2, [huge, huge])], schema), F.lit(True)).collect()


def test_addresses(spark):
    urls = [
        ("http://A.example.com/en/1?x=/de/", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.Example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x://shop.com/De#top", "shop.com", "/De", "com/", "allow"),
        ("http://badcom/", "badcom", "/", None, None),
        ("http://b.net/fr/a://c/", "b.net", "/fr/a://c/", "net/fr/", "block"),
        ("http://b.net?q=/fr/", "b.net", "", None, None),
        ("no address", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, row[0], "made up") for i, row in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in judge_urls(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        r = rows[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")
    assert judge_urls(pages.where("false")).count() == 0


def test_hosts_share_the_name_of_their_domain(spark):
    """A host without labels is judged by its domain's pages; a few bad pages do not condemn a good domain."""
    urls = [f"http://{'abcdef'[i % 6]}.spam.net/es/{i}" for i in range(300)] + ["http://new.spam.net/de/"]
    urls += [f"http://{'abcdef'[i % 6]}.fine.com/de/{i}" for i in range(300)] + ["http://a.fine.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r["verdict"] for r in judge_urls(pages).collect()}
    assert rows[300] == "block" and rows[601] == "allow"


def test_clean_pages_that_no_rule_fits_stay_allowed(spark):
    """Bad pages elsewhere, under the same suffix too, do not condemn hosts without labels or pages that block rules spare."""
    urls = [f"http://{'abcdef'[i % 6]}.example.net/{('es', 'fr', 'en', 'de', 'en')[i % 5]}/{i}" for i in range(300)]
    urls += [f"http://{'abcdef'[i % 6]}.example.com/en/{i}" for i in range(300)]
    urls += [f"http://{'abcdef'[i % 6]}.example.org/en/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [r for r in judge_urls(pages).collect() if r["rule"] is None]
    assert len(rows) == 240 and {r["verdict"] for r in rows} == {"allow"}
    urls = [f"http://bad{i % 9}.org/{i}" for i in range(900)] + [f"http://one.shared.org/{i}" for i in range(900)]
    urls += ["http://clean.org/", "http://other.shared.org/", "http://clean.info/"]
    rules = [("block", f"bad{i}.org", "/") for i in range(9)] + [("block", "one.shared.org", "/")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule is null").collect()
    assert [r["verdict"] for r in rows] == ["allow"] * 3


def plain_reputation(hosts: dict[str, tuple[int, int]], sure: float = 1.645) -> dict[str, tuple[float, float]]:
    """Mean and lower bound for (good, bad) counts of made-up hosts."""
    domain = {host: ".".join(host.split(".")[-2:]) for host in hosts}
    suffix = {d: d.split(".")[-1] for d in domain.values()}

    def members(level, above):
        found = {above[name]: [0.0, 0.0] for name in level}
        for name, (good, bad) in level.items():
            if good + bad:
                found[above[name]][0] += good / (good + bad)
                found[above[name]][1] += bad / (good + bad)
        return found

    domains = members(hosts, domain)
    suffixes = members(domains, suffix)
    good, bad = members(suffixes, dict.fromkeys(suffixes, ""))[""]
    above = {"": ((bad + 1) / (bad + good + 2), bad + good + 2, 0.0)}
    for level, parent in ((suffixes, dict.fromkeys(suffixes, "")), (domains, suffix), (hosts, domain)):
        spread = expected = free = 0.0
        for name, (g, b) in level.items():
            (mean, weight, _), n = above[parent[name]], g + b
            more = n * (n - 1) * mean * (1 - mean) if n > 1 else 0
            spread += (b - n * mean) ** 2
            expected += n * mean * (1 - mean) + more / (weight + 1)
            free += more * weight / (weight + 1)
        strength = max(0.5, free / (spread - expected) - 1) if spread > expected else 1e9
        strength = min(strength, max(0.5, sum(g + b > 0 for g, b in level.values())))
        found = {}
        for name, (g, b) in level.items():
            mean, weight, own = above[parent[name]]
            prior = weight * strength / (weight + strength + 1)
            own = 0.0 if level is suffixes else own * strength / (own + strength + 1) + g + b
            found[name] = ((mean * prior + b) / (prior + g + b), prior + g + b, own)
        above = found
    out = {}
    for host, (mean, _, own) in above.items():
        z = sure * sure / own if own else 0
        out[host] = (mean, (mean + z / 2 - math.sqrt(z * mean * (1 - mean) + z * z / 4)) / (1 + z) if own else 0)
    return out


def test_reputation_against_a_plain_version(spark):
    draw = np.random.default_rng(8)
    hosts = {f"{h}.d{d}.{s}": (0, 0) for s in ("aa", "bb", "cc") for d in range(6) for h in "xyz"} | {"": (2, 1), "cc": (0, 3)}
    for host in hosts:
        if draw.random() < 0.7 and host and not host.endswith("d5.cc"):
            bad = draw.beta(*{"a": (1, 9), "b": (5, 5), "c": (9, 1)}[host[-1]])
            n = int(draw.integers(1, 60))
            hosts[host] = (n - int(n * bad), int(n * bad))
    got = {r["host"]: r for r in host_reputation(spark.createDataFrame([(h, *n) for h, n in hosts.items()], "host string, good long, bad long")).collect()}
    for host, expected in plain_reputation(hosts).items():
        assert (got[host]["mean"], got[host]["bound"]) == pytest.approx(expected, rel=1e-9)
    assert {r["bound"] > 0.5 for r in got.values()} == {True, False} and len(got) == len(hosts)


def test_a_host_is_blocked_by_its_own_pages(spark):
    urls = [f"http://www.made-up.info/es/{i}" for i in range(40)] + ["http://www.made-up.info/about", "http://other.info/about"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r["verdict"] for r in judge_urls(pages, [("block", "info", "/es/")]).where("rule is null").collect()}
    assert rows == {40: "block", 41: "allow"}
