"""Edge cases of reports and text fields that the given tables do not hold."""

from __future__ import annotations

from datetime import datetime

from surveyspark import presets
from surveyspark.operators.legacy import validate_legacy_lines
from surveyspark.plans import design_reports, study
from surveyspark.sources import tables
from surveyspark.sources.fixed_width import as_double


def test_only_decimal_text_is_a_number(spark):
    texts = ["5", " 5", "-1.50", ".5", "5D", "12f", "0x1p3", "NaN", "1e3", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(as_double("t").alias("v")).collect()
    assert [r["v"] for r in rows] == [5.0, None, -1.5, 0.5] + [None] * 7


def test_one_trailing_carriage_return_goes_and_first_copies_stay(spark):
    line = b"12345" + b"x" * 70
    lines = spark.createDataFrame([(i, "A", r) for i, r in enumerate([line + b"\r\r", line, line, b""], 1)], "line_no bigint, file_name string, record binary")
    got = {r["line_no"]: (r["length"], r["reason"]) for r in validate_legacy_lines(lines).collect()}
    assert got == {1: (76, None), 2: (75, None), 3: (75, "repeat"), 4: (0, "empty")}


def test_overall_prevalence_of_an_empty_cohort_has_one_row(spark, small_dir):
    k = design_reports.cohort_k(spark, small_dir).where("false")
    assert [(r["n"], r["prevalence"]) for r in design_reports.overall_prevalence_from(k).collect()] == [(0, None)]


def test_reports_read_only_the_variables_they_need(spark, small_dir):
    plan = study.full_period(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    sources = {s for names in presets.COMPONENT_CROSSWALK.values() for s in names}
    assert {s for s in sources if s in plan} == {"MCQ160C", "MCQ160D", "MCQ160E"}
