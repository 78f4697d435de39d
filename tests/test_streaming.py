"""Streaming jobs give the batch answer whatever the batching, order and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveyspark.operators import catalog as C
from surveyspark.operators import harmonize as H
from surveyspark.streaming import jobs as ST


def split_into_files(spark, df, folder, parts=4, seed=11):
    """Write a table as several files in shuffled order, one folder per part."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p}")
    return df.schema


def stream_parts(spark, folder, schema, parts):
    """Stream the first `parts` part folders (a restart later sees the rest)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part-*")


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def exam(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "exam_values.parquet"))


def test_latest_values_and_counts_survive_restart(spark, exam, scratch):
    src = f"{scratch}/src"
    schema = split_into_files(spark, exam, src)
    root = f"{scratch}/latest"
    # First run sees two parts, the restart sees all four.
    import shutil

    staged = f"{scratch}/staged"
    os.makedirs(staged)
    for p in range(2):
        shutil.copytree(f"{src}/part-{p}", f"{staged}/part-{p}")
    ST.stream_latest_values(spark, stream_parts(spark, staged, schema, 2), root)
    for p in range(2, 4):
        shutil.copytree(f"{src}/part-{p}", f"{staged}/part-{p}")
    got = ST.stream_latest_values(spark, stream_parts(spark, staged, schema, 4), root)
    want = H.latest_release_values(exam)
    cols = ["cycle", "SEQN", "variable", "value", "released_at", "n_rows"]
    assert rows(got, cols) == rows(want, cols)


def test_variable_counts(spark, exam, scratch):
    schema = split_into_files(spark, exam, f"{scratch}/src", seed=5)
    got = ST.stream_variable_counts(spark, stream_parts(spark, f"{scratch}/src", schema, 4), f"{scratch}/counts")
    v = H.clean_values(exam)
    want = v.groupBy("cycle", "variable").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("SEQN").alias("n_persons"),
        F.count_if(F.col("value").isNull()).alias("n_missing"), F.max("released_at").alias("last_release"),
    )
    cols = ["cycle", "variable", "n_rows", "n_persons", "n_missing", "last_release"]
    assert rows(got, cols) == rows(want, cols)


def test_fetch_status_matches_batch(spark, data_root, scratch):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "fetch_log.parquet"))
    schema = split_into_files(spark, log, f"{scratch}/src", parts=3)
    got = ST.stream_fetch_status(spark, stream_parts(spark, f"{scratch}/src", schema, 3), f"{scratch}/fetch")
    assert rows(got, ST.FETCH_COLUMNS) == rows(C.accept_fetches(log), ST.FETCH_COLUMNS)


def test_latest_demographics_matches_batch(spark, data_root, scratch):
    demo = spark.read.parquet(os.path.join(data_root, "odd", "demo_records.parquet"))
    schema = split_into_files(spark, demo, f"{scratch}/src", parts=3)
    got = ST.stream_latest_demographics(spark, stream_parts(spark, f"{scratch}/src", schema, 3), f"{scratch}/demo")
    want = H.latest_demographics(demo)
    cols = ST.DEMO_OUT + ["n_releases"]
    assert rows(got, cols) == rows(want, cols)


def test_quarantine_routes_each_row_once(spark, exam, data_root, scratch):
    demo = spark.read.parquet(os.path.join(data_root, "sf0.001", "demo_records.parquet"))
    schema = split_into_files(spark, exam, f"{scratch}/src")
    got = ST.stream_quarantine_orphans(spark, stream_parts(spark, f"{scratch}/src", schema, 4), demo, f"{scratch}/q")
    persons = demo.select("cycle", "SEQN").distinct().withColumn("_d", F.lit(True))
    want = exam.join(persons, ["cycle", "SEQN"], "left").select(*ST.EXAM_OUT, F.col("_d").isNull().alias("orphan"))
    cols = ST.EXAM_OUT + ["orphan"]
    assert rows(got.fillna(-1.0, ["value"]), cols) == rows(want.fillna(-1.0, ["value"]), cols)


def test_no_executor_holds_the_state_of_all_keys(spark, exam, scratch):
    split_into_files(spark, exam.limit(1000), f"{scratch}/src", parts=2)
    source = stream_parts(spark, f"{scratch}/src", exam.schema, 2)
    ST.stream_latest_values(spark, source, f"{scratch}/latest")
    ST.stream_variable_counts(spark, source, f"{scratch}/counts")
    assert not [folder for folder, _, _ in os.walk(scratch) if os.path.basename(folder) == "state"]
