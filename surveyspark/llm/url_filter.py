"""Judge web addresses by rules and, where none fits, by the reputation of their host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.session import materialize

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with its own.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty without `://`."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or null."""
    name = verdict = F.lit(None).cast("string")
    for kind, at, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(start)
        name, verdict = F.when(fits, at + start).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def host_reputation(hosts: DataFrame, sure: float = 1.645) -> DataFrame:
    """Share of bad pages of every host, and the lower end of the interval it lies in.

    `hosts` has host, good and bad (counts of labelled pages, 0 where there are none). The share of a
    host is drawn towards that of its registered domain (the last two labels), a domain's towards its
    suffix, and a suffix's towards all suffixes. Above the hosts, every labelled member counts once,
    however many pages it has. A prior is as strong as the spread of its level calls for, but counts no more
    pages than its level has labelled members to tell the spread from, and is never surer than the parent's
    share itself is. The bound is Wilson's, `sure` standard deviations wide. Only pages of the host's own
    domain make it narrower: what other domains do moves the share but makes it no surer.
    """
    labels = F.split("host", r"\.")
    n = F.col("b") + F.col("g")
    members = [F.coalesce(F.sum(F.when(n > 0, F.col(kind) / n)), F.lit(0.0)).alias(kind) for kind in "bg"]
    counted = {
        "host": hosts.select(
            "host",
            F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".").alias("domain"),
            F.element_at(labels, -1).alias("suffix"),
            F.col("good").cast("double").alias("g"),
            F.col("bad").cast("double").alias("b"),
        )
    }
    counted["domain"] = materialize(counted["host"].groupBy("domain", "suffix").agg(*members))
    counted["suffix"] = materialize(counted["domain"].groupBy("suffix").agg(*members))
    bad, good = counted["suffix"].agg(*members).first()
    known = counted["suffix"].withColumns({"mean": F.lit((bad + 1) / (bad + good + 2)), "weight": F.lit(bad + good + 2), "own": F.lit(0.0)})
    mean, weight = F.col("mean"), F.col("weight")
    for level, below in (("suffix", "domain"), ("domain", "host"), ("host", None)):
        known = materialize(known)
        gap = F.col("b") - n * mean
        chance = n * mean * (1 - mean)
        more = F.when(n > 1, chance * (n - 1)).otherwise(0.0)
        # Var(b) = chance + more * (1 + weight / (strength + 1)) / (weight + 1), summed over the level and solved for strength.
        sums = known.agg(F.sum(gap * gap), F.sum(chance + more / (weight + 1)), F.sum(more * weight / (weight + 1)), F.count_if(n > 0)).first()
        spread, expected, free, members = (x or 0.0 for x in sums)
        strength = min(max(0.5, members), max(0.5, free / (spread - expected) - 1) if spread > expected else 1e9)
        prior = weight * strength / (weight + strength + 1)
        own = F.lit(0.0) if level == "suffix" else F.col("own") * strength / (F.col("own") + strength + 1) + n
        known = known.select(*known.drop("b", "g", "mean", "weight", "own").columns, own.alias("own"), ((mean * prior + F.col("b")) / (prior + n)).alias("mean"), (prior + n).alias("weight"))
        if below:
            known = counted[below].join(known.select(level, "mean", "weight", "own"), level)
    z = F.lit(sure * sure) / F.nullif("own", F.lit(0.0))
    bound = F.coalesce((mean + z / 2 - F.sqrt(z * mean * (1 - mean) + z * z / 4)) / (1 + z), F.lit(0.0))
    return known.select("host", "mean", bound.alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, most_bad: float = 0.5) -> DataFrame:
    """Allow or block every page by the longest rule that fits, else by its host's reputation.

    A page is labelled by the rule that fits it. One that no rule fits, though a block rule names its
    host, counts as good for the other pages of the host. A page without a fitting rule is blocked only
    if the lower bound of its host's share of bad pages is above `most_bad`, which takes labelled pages of its
    own domain.

    Returns page_id, host, path, rule, verdict and the host's share of bad pages. An address that is
    null or has no `://` has an empty host and path and is judged by the reputation of the empty host.
    Repeated rows stay; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = materialize(parts.withColumns({"rule": name, "ruled": verdict}))
    named = F.lit(False)
    for at in sorted({at for kind, at, _ in rules if kind == "block"}):
        named |= (F.col("host") == at) | F.col("host").endswith("." + at)
    spared = F.greatest(F.count_if(F.col("ruled").isNull() & named) - 1, F.lit(0))
    hosts = materialize(
        judged.groupBy("host").agg((F.count_if(F.col("ruled") == "allow") + spared).alias("good"), F.count_if(F.col("ruled") == "block").alias("bad"))
    )
    judged = judged.join(host_reputation(hosts), "host", "left")
    guess = F.when(F.col("bound") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), F.col("mean").alias("bad_share"))
