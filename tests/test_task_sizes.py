"""Long tables are dealt out by person once, and their tasks stay small."""

from __future__ import annotations

import datetime as dt

from surveyspark import presets
from surveyspark.operators import harmonize as H
from surveyspark.plans import incremental as INC
from surveyspark.session import FIRST_PARTITIONS, size_tasks
from surveyspark.streaming.jobs import table_stream

DAY = dt.datetime(2020, 1, 1)
EXAM = "SEQN long, cycle string, file_name string, variable string, value double, released_at timestamp"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def demo_of(spark, persons):
    """Made-up demographics rows that hold nothing but the persons."""
    types = ", ".join(f"{c} {dict(SEQN='long', cycle='string', file_name='string', released_at='timestamp').get(c, 'double')}" for c in presets.DEMO_COLUMNS)
    known = {"cycle": "c", "file_name": "DEMO", "released_at": DAY}
    return spark.createDataFrame([tuple((known | {"SEQN": p}).get(c) for c in presets.DEMO_COLUMNS) for p in persons], types)


def test_widening_shuffles_values_twice_at_most(spark):
    exam = spark.createDataFrame([(1, "c", "F", "BMXBMI", 31.0, DAY)], EXAM)
    assert plan(H.latest_values_wide(exam)).count("Exchange") == 2


def test_release_impact_shuffles_values_twice_and_demographics_once(spark):
    exam = spark.createDataFrame([(1, "c", "F", "BMXBMI", 31.0, DAY)], EXAM)
    assert plan(INC.release_impact_from(demo_of(spark, [1]), exam, "2019-01-01 00:00:00")).count("Exchange hashpartitioning") == 3


def test_sizes_that_a_session_has_set_stay(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    size_tasks(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_larger_sizes_give_way_and_shuffles_get_partitions_by_the_size_of_the_table(spark, scratch, monkeypatch):
    spark.range(1000).write.parquet(f"{scratch}/t")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    monkeypatch.setattr("surveyspark.session.BYTES_PER_PARTITION", 50)
    size_tasks(session, f"{scratch}/t")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert int(session.conf.get(FIRST_PARTITIONS)) > int(session.conf.get("spark.sql.shuffle.partitions"))


def test_streamed_tables_get_small_tasks_too(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/exam_values.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    table_stream(session, scratch, "exam_values")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "8m"


def test_values_that_are_the_latest_already_are_widened_with_one_shuffle(spark):
    rows = [(1, "c", "F", "BMXBMI", 31.0, DAY), (1, "c", "F", "LBXTC", None, DAY), (2, "c", "F", "LBXTC", 180.0, DAY)]
    values = spark.createDataFrame(rows, EXAM)
    found = H.widen_latest(values)
    assert plan(found).count("Exchange") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, H.latest_values_wide(values).collect()))
