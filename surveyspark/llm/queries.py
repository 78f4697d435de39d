"""The corpus operators applied to whole tables, each `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.decontamination import benchmark_overlap
from surveyspark.llm.graph_search import build_index, search_index
from surveyspark.llm.language import identify_language
from surveyspark.llm.mixing import curriculum_mix
from surveyspark.llm.quality import score_quality
from surveyspark.llm.simhash import near_duplicates
from surveyspark.llm.substring_dedup import dedupe_substrings
from surveyspark.llm.suffix_dedup import dedupe_suffixes
from surveyspark.llm.token_counts import token_counts
from surveyspark.llm.url_filter import judge_urls
from surveyspark.llm.vector_search import top_k
from surveyspark.session import materialize


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int, part: int) -> Column:
    """True for the documents of one of so many equal parts, told by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier, as a digest."""
    found = dedupe_suffixes(table(spark, data_dir, "documents"), length=100)
    return found.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document, to budget training tokens."""
    return token_counts(table(spark, data_dir, "documents"))


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return identify_language(table(spark, data_dir, "documents"), fold(4, 2))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, most=2)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that start earlier, as a digest."""
    found = dedupe_substrings(table(spark, data_dir, "documents"), length=20)
    return found.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    return curriculum_mix(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def likely_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty near neighbours of every twentieth vector, found in a graph over all vectors."""
    vectors = table(spark, data_dir, "embeddings")
    return search_index(materialize(build_index(vectors)), vectors.where(F.col("vec_id") % 20 == 0), k=20)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the address of every crawled page."""
    return judge_urls(table(spark, data_dir, "pages"))


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a document is of good quality, learned from four fifths of the labels."""
    scores = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), fold(5, 0))
    return scores.drop("text_hash")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that come from benchmark items."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), length=10)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
