"""Persons from decoded transport files; all rows are made up for the test."""

from __future__ import annotations

import os

from surveyspark.operators.harmonize import HARMONIZED_COLUMNS
from surveyspark.plans.harmonization import harmonize_transport_files, persons_from_components
from surveyspark.sources.xpt import COMPONENT_FILE_SCHEMA


def test_persons_come_from_demographics_files_only(spark):
    rows = [
        (1, "2017-2020", "P_DEMO.XPT", 1, "RIDAGEYR", 50.0, None),
        (1, "2017-2020", "P_DEMO.XPT", 1, "WTMECPRP", 7.5, None),
        (2, "2001-2002", "demo_b.xpt", 1, "ridageyr", 40.0, None),
        (3, "2001-2002", "demo_b.xpt", 1, "RIDAGEYR", 41.0, None),
        (3, "2001-2002", "demo_b.xpt", 2, "RIDAGEYR", None, None),
        (4, "2001-2002", "MCQ_B.XPT", 1, "MCQ160C", 1.0, None),
        (4, "2001-2002", "MCQ_B.XPT", 1, "RIDAGEYR", 99.0, None),
        (4, "2001-2002", "MCQ_B.XPT", 3, "MCQ160C", 1.0, None),
        (5, "2001-2002", "BMX_B.XPT", None, "BMXBMI", 31.0, None),
    ]
    frame = spark.createDataFrame(rows, COMPONENT_FILE_SCHEMA)
    once = sorted(persons_from_components(frame).collect(), key=str)
    got = {(r["cycle"], r["SEQN"]): (r["age"], r["weight_exam"], r["chd_composite"], r["era"]) for r in once}
    assert got == {
        ("2017-2020", 1): (50.0, 7.5, None, "Era4a_2015-2020"),
        ("2001-2002", 1): (41.0, None, 1.0, "Era2_1999-2006"),
        ("2001-2002", 2): (None, None, None, "Era2_1999-2006"),
    }
    assert sorted(persons_from_components(frame.union(frame)).collect(), key=str) == once


def test_whole_job(spark, data_root):
    got = harmonize_transport_files(spark, os.path.join(data_root, "sf0.001"))
    assert got.columns == HARMONIZED_COLUMNS
    assert got.count() == got.select("cycle", "SEQN").distinct().count() > 0
