"""Hand-made persons with answers worked out by hand; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from surveyspark import presets
from surveyspark.operators.activity import activity_persons
from surveyspark.operators.legacy import legacy_persons

DAY = datetime(2020, 1, 1)


def demo_rows(spark, seqns, cycle="2015-2016"):
    types = {"SEQN": "bigint", "cycle": "string", "file_name": "string", "released_at": "timestamp"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in presets.DEMO_COLUMNS)
    known = {"cycle": cycle, "file_name": "DEMO_I.XPT", "released_at": DAY, "RIDAGEYR": 40.0, "SDMVPSU": 1.0, "SDMVSTRA": 1.0, "WTMEC2YR": 1.0}
    return spark.createDataFrame([tuple({**known, "SEQN": s}.get(c) for c in presets.DEMO_COLUMNS) for s in seqns], schema)


def exam_rows(spark, values, cycle="2015-2016"):
    rows = [(s, cycle, "PAQ_I.XPT", name, float(v), DAY) for s, answers in values.items() for name, v in answers.items()]
    return spark.createDataFrame(rows, "SEQN bigint, cycle string, file_name string, variable string, value double, released_at timestamp")


def test_weekly_minutes(spark):
    none = {"PAQ605": 2, "PAQ620": 2, "PAQ650": 2, "PAQ665": 2}
    values = {
        1: none,
        2: none | {"PAQ605": 1, "PAQ610": 3, "PAD615": 40, "PAQ665": 1, "PAQ670": 7, "PAD675": 10},
        3: none | {"PAQ605": 1, "PAQ610": 3, "PAD615": 9999},
        4: none | {"PAQ605": 1, "PAQ610": 99, "PAD615": 40},
        5: none | {"PAQ650": 9},
        6: {"PAQ100": 1, "PAQ180": 4},
        7: {"PAQ100": 3, "PAQ180": 7},
    }
    got = {r["SEQN"]: r for r in activity_persons(demo_rows(spark, range(1, 9)), exam_rows(spark, values)).collect()}
    assert {s: r["weekly_min"] for s, r in got.items()} == {1: 0, 2: 190, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None}
    assert (got[2]["vigorous_work_min"], got[2]["moderate_rec_min"], got[5]["vigorous_rec"]) == (120, 70, None)
    assert (got[6]["vigorous_activity"], got[6]["moderate_activity"]) == (1, 4)
    assert (got[7]["vigorous_activity"], got[7]["moderate_activity"]) == (None, None)


@pytest.mark.parametrize(("ever", "now", "status"), [("2", " ", 3.0), ("1", "1", 1.0), ("1", "2", 2.0), ("1", "8", None), ("8", "1", None)])
def test_legacy_smoking_and_school_years(spark, ever, now, status):
    line = bytearray(b" " * 1712)
    line[0:5], line[1199:1201], line[1706:1707], line[1711:1712] = b"00012", b"11", ever.encode(), now.encode()
    row = legacy_persons(spark.createDataFrame([(1, bytes(line))], "line_no bigint, record binary")).first()
    assert (row["SEQN"], row["school_years"], row["smoking_status"]) == (12, 11, status)
