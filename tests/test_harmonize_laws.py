"""Laws of the harmonized table: row order and older releases do not change it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from surveyspark.operators import harmonize as H


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    demo = spark.read.parquet(os.path.join(small_dir, "demo_records.parquet"))
    exam = spark.read.parquet(os.path.join(small_dir, "exam_values.parquet"))
    a = rows(H.harmonize_continuous(demo, exam))
    b = rows(H.harmonize_continuous(demo.orderBy(F.rand(7)).repartition(5), exam.orderBy(F.rand(3)).repartition(7)))
    assert a == b


def test_an_older_release_changes_nothing(spark, small_dir):
    demo = spark.read.parquet(os.path.join(small_dir, "demo_records.parquet"))
    exam = spark.read.parquet(os.path.join(small_dir, "exam_values.parquet"))
    # A made-up earlier release of every row with different values.
    older_exam = exam.withColumn("released_at", F.col("released_at") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "value", F.col("value") + 1
    )
    older_demo = demo.withColumn("released_at", F.col("released_at") - F.expr("INTERVAL 400 DAYS")).withColumn(
        "WTMEC2YR", F.col("WTMEC2YR") * 3
    )
    a = rows(H.harmonize_continuous(demo, exam))
    b = rows(H.harmonize_continuous(demo.unionByName(older_demo), exam.unionByName(older_exam)))
    assert a == b


def test_latest_release_takes_largest_value_of_that_release(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    exam = spark.createDataFrame(
        [
            (1, "c", "F", " mcq160c ", 2.0, t1),
            (1, "c", "F", "MCQ160C", 1.0, t2),
            (1, "c", "F", "MCQ160C", float("nan"), t2),
            (1, "c", "F", "MCQ160C", 2.0, t2),
            (1, "c", "F", "BMXBMI", 31.0, t1),
            (1, "c", "F", "BMXBMI", None, t2),
        ],
        "SEQN long, cycle string, file_name string, variable string, value double, released_at timestamp",
    )
    got = H.latest_values_wide(exam, ["MCQ160C", "BMXBMI"]).collect()[0]
    assert got["MCQ160C"] == 2.0
    assert got["BMXBMI"] is None  # the latest release of BMXBMI holds no value
