"""Turn raw documents into a training corpus: filter, de-duplicate, decontaminate and mix them.

Every stage takes (spark, docs, data_dir) and works on all that the stage before it kept. `run` writes the
result of each stage as Parquet in the shared folder of spark.checkpoint.dir and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.decontamination import benchmark_overlap
from surveyspark.llm.identity import number_rows
from surveyspark.llm.mixing import curriculum_mix
from surveyspark.llm.quality import score_quality
from surveyspark.llm.queries import fold, table
from surveyspark.llm.simhash import near_duplicates
from surveyspark.llm.substring_dedup import dedupe_substrings
from surveyspark.session import work_folder


def only(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose doc_id and text are among those found, with all their columns."""
    found = found.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("doc.text") == F.col("hash"))
    return docs.select(F.struct(*docs.columns).alias("doc")).join(found, same, "left_semi").select("doc.*")


def texts_of(rows: DataFrame, *others: str) -> DataFrame:
    """Numbered rows as documents whose doc_id is the row's number."""
    return rows.select(F.col("row_id").alias("doc_id"), *[F.col("doc").getField(name).alias(name) for name in ("text", *others)])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = score_quality(docs, table(spark, data_dir, "labels"), fold(5, 0))
    return only(docs, scores.where("predicted = 1"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    rows = number_rows(docs)
    first = near_duplicates(texts_of(rows), shingle=3, most=2).where("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand in an earlier document, or earlier in the same one.

    The words that stay are joined by one blank; untouched texts keep their spacing. A document of which
    nothing stays goes. n_chars, if there is such a column, follows the text.
    """
    rows = number_rows(docs)
    found = dedupe_substrings(texts_of(rows), length=20).where("n_removed > 0")
    named = rows.join(found.select(F.col("doc_id").alias("row_id"), F.col("kept").cast("string").alias("kept_words")), "row_id", "left")
    text = F.coalesce("kept_words", "doc.text")
    new = {"text": text, "n_chars": F.when(F.col("kept_words").isNull(), F.col("doc.n_chars")).otherwise(F.length("kept_words"))} if "n_chars" in docs.columns else {"text": text}
    stays = F.col("kept_words").isNull() | (F.col("kept_words") != "")
    return named.where(stays).select(*[new.get(name, F.col("doc").getField(name)).cast(docs.schema[name].dataType).alias(name) for name in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    return only(docs, benchmark_overlap(docs, table(spark, data_dir, "benchmark"), length=10).where("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents that the mix takes in the order in which training first reads them.

    Adds taken, the words to read of a document (more than its size if it is read again), position, from
    0 to 1, and passes, the position and words of each reading; columns of these names are replaced.
    `training_order` of the result has a row for each reading.
    """
    rows, added = number_rows(docs), ("taken", "position", "passes")
    mix = curriculum_mix(texts_of(rows, "source")).where("taken > 0").select(F.col("doc_id").alias("row_id"), *added)
    old = [F.col("doc").getField(name).alias(name) for name in docs.columns if name not in added]
    return rows.join(mix, "row_id").select(*old, *added).orderBy("position", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Rows without a doc_id, or with one that others share, count too."""
    docs, folder = table(spark, data_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
