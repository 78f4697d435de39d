"""Truth tables of the derived indicators, code recodes, age bands and cell suppression."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyspark.functions import clinical
from surveyspark.functions.columns import age_band, lookup
from surveyspark import presets
from surveyspark.operators.cohort import suppress_small_cells

NAN = float("nan")


def one(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_composite_outcome(spark):
    rows = [(1.0, 2.0, 2.0), (None, 9.0, 1.0), (2.0, 2.0, 2.0), (2.0, 2.0, 9.0), (2.0, 2.0, None)]
    got = one(spark, "a double, b double, c double", rows, clinical.composite_outcome("a", "b", "c"))
    assert got == [1.0, 1.0, 0.0, None, None]


def test_ldl(spark):
    rows = [(200.0, 50.0, 100.0), (200.0, 50.0, 395.0), (200.0, 50.0, 400.0), (200.0, None, 100.0), (100.0, 90.0, 100.0)]
    got = one(spark, "tc double, hdl double, tg double", rows, clinical.ldl_friedewald("tc", "hdl", "tg"))
    assert got[0] == pytest.approx(130.0)
    assert got[1] == pytest.approx(71.0)
    assert got[2] is None and got[3] is None
    assert got[4] == pytest.approx(-10.0)  # negatives are kept


def test_blood_pressure_mean_and_hypertension(spark):
    schema = "s1 double, s2 double, s3 double, d1 double, d2 double, d3 double, med double"
    rows = [
        (128.0, 132.0, None, None, None, None, None),  # mean 130 -> 1
        (129.0, None, None, 79.0, None, None, None),  # 0
        (None, None, None, 80.0, None, None, None),  # 1
        (None, None, None, None, None, None, 1.0),  # medication only -> 1
        (None, None, None, None, None, None, None),  # all unknown -> 0
        (None, None, None, 0.0, 100.0, None, None),  # zero readings count: mean 50 -> 0
    ]
    df = spark.createDataFrame(rows, schema)
    sbp = clinical.row_mean("s1", "s2", "s3")
    dbp = clinical.row_mean("d1", "d2", "d3")
    got = df.select(sbp.alias("sbp"), dbp.alias("dbp"), clinical.hypertension(sbp, dbp, "med").alias("h")).collect()
    assert got[0]["sbp"] == pytest.approx(130.0)
    assert [r["h"] for r in got] == [1.0, 0.0, 1.0, 1.0, 0.0, 0.0]
    assert got[4]["sbp"] is None
    assert got[5]["dbp"] == pytest.approx(50.0)


def test_diabetes(spark):
    schema = "a1c double, glu double, told double, ins double, oral double"
    rows = [
        (6.5, None, None, None, None),
        (None, 126.0, None, None, None),
        (6.4, 125.0, None, None, None),
        (None, None, 1.0, None, None),
        (None, None, 3.0, None, None),
        (None, None, None, None, None),
    ]
    got = one(spark, schema, rows, clinical.diabetes("a1c", "glu", "told", "ins", "oral"))
    assert got == [1.0, 1.0, 0.0, 1.0, 0.0, 0.0]


def test_hyperlipidemia_and_obesity(spark):
    got = one(spark, "tc double, ldl double", [(200.0, None), (199.0, 130.0), (199.0, 129.0), (None, None)],
              clinical.hyperlipidemia("tc", "ldl"))
    assert got == [1.0, 1.0, 0.0, 0.0]
    # NaN is turned into NULL at every source, so it reaches the flag as NULL.
    got = one(spark, "bmi double", [(30.0,), (29.9,), (None,)], clinical.obesity("bmi"))
    assert got == [1.0, 0.0, 0.0]


def test_smoking_status(spark):
    rows = [(2.0, 1.0), (2.0, None), (1.0, 1.0), (1.0, 2.0), (1.0, 3.0), (1.0, None), (9.0, 1.0)]
    got = one(spark, "s100 double, now double", rows, clinical.smoking_status("s100", "now"))
    assert got == [3.0, 3.0, 1.0, 1.0, 2.0, None, None]


def test_legacy_race_recode(spark):
    got = one(spark, "c int", [(1,), (2,), (3,), (4,), (5,), (8,)], lookup("c", presets.LEGACY_RACE_RECODE))
    assert got == [3, 4, 1, 5, None, None]


def test_age_bands(spark):
    rows = [(19.0,), (20.0,), (30.0,), (79.9,), (80.0,), (120.0,)]
    simple = one(spark, "age double", rows, age_band("age", presets.SIMPLE_AGE_UPPER))
    opened = one(spark, "age double", rows, age_band("age"))
    assert simple == [None, "20-29", "30-39", "70-79", "80+", None]
    assert opened == [None, "20-29", "30-39", "70-79", "80+", "80+"]


def test_small_cells_need_strictly_more_rows(spark):
    df = spark.createDataFrame([("a", 50), ("b", 51)], "g string, n int")
    assert [r["g"] for r in suppress_small_cells(df, "n", 50).collect()] == ["b"]
