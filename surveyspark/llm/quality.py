"""Score the quality of documents by a short list of weighted rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.sizing import small
from surveyspark.llm.texts import blocks, span_hashes, utf8, word_bounds
from surveyspark.session import materialize

#: Labelled documents that the rules are learned from (expected number).
SAMPLE_DOCS = 20_000
STATISTICS = (
    "log_words", "word_length", "distinct_words", "repeated_words", "capitals", "symbols", "digits", "bare_symbols", "line_length", "marked_words",
)
Rule = tuple[tuple[str, bool, float], ...]


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Statistics of each text of a block; all are 0 for a text without words.

    log_words: logarithm of 1 + words; word_length: mean bytes of a word; distinct_words: share of words
    that are the first of their kind; repeated_words: share that equal the word before; capitals, symbols,
    digits: shares of the bytes; bare_symbols: share of words of one symbol; line_length: logarithm of the
    words of a line; marked_words: share of words that end in a symbol other than , . ; : ? or a quote.
    """
    n = len(offsets) - 1
    starts, ends = word_bounds(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    words = np.bincount(row, minlength=n)
    some, filled = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)

    def by_byte(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind, dtype=np.int64)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    by_word = lambda kind: np.bincount(row[kind], minlength=n) / some
    hashes = span_hashes(data, starts, ends)
    same = np.zeros(len(row), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    kinds = np.sort(row.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    first = np.ones(len(kinds), bool)
    first[1:] = kinds[1:] != kinds[:-1]
    of = (kinds[first] >> np.uint64(44)).astype(np.int64)
    symbol = ((data > 32) & (data < 127)) & ~(((data | 32) >= 97) & ((data | 32) <= 122)) & ~((data >= 48) & (data <= 57))
    plain = np.isin(data, np.frombuffer(b",.;:?'\"()", np.uint8))
    last = ends - 1
    return {
        "log_words": np.log1p(words),
        "word_length": np.bincount(row, ends - starts, n) / some,
        "distinct_words": np.bincount(of, minlength=n) / some,
        "repeated_words": by_word(same),
        "capitals": by_byte((data >= 65) & (data <= 90)) / filled,
        "symbols": by_byte(symbol & ~plain) / filled,
        "digits": by_byte((data >= 48) & (data <= 57)) / filled,
        "bare_symbols": by_word((ends - starts == 1) & symbol[starts]),
        "line_length": np.log1p(words / (by_byte(data == 10) + 1)),
        "marked_words": by_word((ends - starts > 1) & (symbol & ~plain)[last]),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """The columns of `docs` but the text, with the statistics of its whole text."""
    kept = [name for name in docs.columns if name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in blocks(offsets):
                own = statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_pydict({name: batch[name].slice(a, b - a) for name in kept} | {k: v.astype(float) for k, v in own.items()})

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(measure, ", ".join(types + [f"{name} double" for name in STATISTICS]))


def holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [F.col(name) <= limit if below else F.col(name) > limit for name, below, limit in rule])


def tree_rules(node, path: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a fitted tree to one of its nodes, as a conjunction."""
    if path:
        yield tuple(sorted(path))
    if node.subtreeDepth() > 0:
        name, limit = STATISTICS[node.split().featureIndex()], round(node.split().threshold(), 6)
        yield from tree_rules(node.leftChild(), (*path, (name, True, limit)))
        yield from tree_rules(node.rightChild(), (*path, (name, False, limit)))


def learn_rules(sample: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from a small table of statistics and labels (0 or 1)."""
    data = materialize(sample.select("label", *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features")).repartition(4))
    counts = {row["label"]: row["count"] for row in data.groupBy("label").count().collect()}
    share = (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2)
    alike = float(np.log(share / (1 - share))), []
    if len(counts) < 2:
        return alike
    forest = RandomForestClassifier(numTrees=20, maxDepth=3, seed=11, featureSubsetStrategy="0.5").fit(data)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())})
    if not rules:  # no statistic tells the labels apart
        return alike
    matched = data.select("label", array_to_vector(F.array(*[holds(rule).cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.001, standardization=False, maxIter=100).fit(matched)
    weights = lasso.coefficients.toArray()
    return float(lasso.intercept), [(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if abs(w) > 1e-6]


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Chance that a document is of good quality, for every whole text.

    Trees fitted to text statistics of about SAMPLE_DOCS labelled documents give short rules ("many
    capitals and few distinct words"); a lasso logistic fit keeps the rules that matter, and they become
    one Spark column. Documents for which `held_out` is true are never learned from.

    Returns doc_id, text_hash (which tells texts with one id apart), held_out, score and predicted (1 from
    `threshold` on). Null and empty texts have all
    statistics 0 and are scored like any other. Labels that are null are left out; without labels of
    both kinds, or if no statistic tells them apart, all documents get the share of good ones as their score.
    Rows without a doc_id are scored but not learned from.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("double").alias("label"))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), held_out.alias("held_out"), "text")
    learnable = known.join(texts.where(~F.col("held_out")).select("doc_id"), "doc_id", "left_semi")
    share = min(1.0, SAMPLE_DOCS / max(1, learnable.count()))
    drawn = known.where(F.xxhash64(F.lit(5), "doc_id") / F.lit(2.0**64) + 0.5 <= share)
    # Only the drawn texts are measured for learning, and once.
    intercept, rules = learn_rules(text_statistics(texts.where(~F.col("held_out")).join(small(drawn), "doc_id")))
    logit = reduce(Column.__add__, [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in rules], F.lit(intercept))
    return text_statistics(texts).select("doc_id", "text_hash", "held_out", (1 / (1 + F.exp(-logit))).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
