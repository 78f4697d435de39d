"""Design-based means and variances on a 12-row design with known exact answers.

Stratum 3 has a lonely PSU, PSU ids repeat across strata, and group B has no
row in PSU 1 of stratum 2, so domain and own-design estimates differ.
"""

from __future__ import annotations

import math

import pytest

from surveyspark.operators.survey import SurveyDesign, survey_means

ROWS = [
    (1, 1, 1, 10.0, 1.0, "A", 1.0),
    (2, 1, 1, 20.0, 0.0, "B", 1.0),
    (3, 1, 2, 10.0, 0.0, "A", 2.0),
    (4, 1, 2, 30.0, 1.0, "B", 3.0),
    (5, 2, 1, 20.0, 0.0, "A", 1.0),
    (6, 2, 1, 10.0, 1.0, "A", 3.0),
    (7, 2, 2, 20.0, 0.0, "B", 2.0),
    (8, 2, 2, 10.0, 0.0, "B", 3.0),
    (9, 2, 3, 30.0, 1.0, "A", 2.0),
    (10, 2, 3, 10.0, 0.0, "B", 1.0),
    (11, 3, 1, 20.0, 1.0, "A", 3.0),
    (12, 3, 1, 10.0, 0.0, "B", 2.0),
]
SCHEMA = "id int, stratum int, psu int, w double, y double, grp string, x double"


@pytest.fixture(scope="module")
def design(spark):
    return SurveyDesign(spark.createDataFrame(ROWS, SCHEMA), "stratum", "psu", "w")


def test_pooled_mean_and_variance(design):
    r = survey_means(design, "y").collect()[0]
    assert r["n"] == 12
    assert r["mean"] == pytest.approx(0.5)
    assert r["var"] == pytest.approx(7 / 400)
    assert r["se"] == pytest.approx(0.132287566)


def test_domain_keeps_parent_psu_counts(design):
    rows = {r["grp"]: r for r in survey_means(design, "y", by=["grp"]).collect()}
    assert rows["A"]["mean"] == pytest.approx(0.7)
    assert rows["A"]["var"] == pytest.approx(401 / 10000)
    assert rows["B"]["mean"] == pytest.approx(0.3)
    assert rows["B"]["var"] == pytest.approx(99 / 1250)


def test_own_design_counts_psus_with_rows(design):
    rows = {r["grp"]: r for r in survey_means(design, "y", design_by=["grp"]).collect()}
    assert rows["A"]["var"] == pytest.approx(1 / 20)
    assert rows["B"]["var"] == pytest.approx(153 / 2000)
    assert rows["B"]["se"] == pytest.approx(0.276586334)


def test_weight_scaling_and_partitioning_do_not_change_results(spark, design):
    scaled = design.data.withColumn("w", design.data.w * 7.5).repartition(5)
    a = survey_means(design, "y", by=["grp"]).orderBy("grp").collect()
    b = survey_means(SurveyDesign(scaled, "stratum", "psu", "w"), "y", by=["grp"]).orderBy("grp").collect()
    for ra, rb in zip(a, b):
        assert ra["mean"] == pytest.approx(rb["mean"])
        assert ra["var"] == pytest.approx(rb["var"])


def test_missing_outcome_rows_still_count_for_psus(spark):
    # A PSU whose only row has a missing outcome still counts in n_h.
    rows = ROWS + [(13, 3, 2, 10.0, None, "A", 1.0)]
    d = SurveyDesign(spark.createDataFrame(rows, SCHEMA), "stratum", "psu", "w")
    r = survey_means(d, "y").collect()[0]
    assert r["n"] == 12
    assert r["mean"] == pytest.approx(0.5)
    # stratum 3 now has two PSUs; PSU 2 has z = 0
    assert r["var"] > 7 / 400
    assert not math.isnan(r["var"])


def test_empty_group_gives_null_estimates(spark):
    rows = [(1, 1, 1, 10.0, None, "A", 1.0), (2, 1, 2, 10.0, 1.0, "B", 1.0)]
    d = SurveyDesign(spark.createDataFrame(rows, SCHEMA), "stratum", "psu", "w")
    got = {r["grp"]: r for r in survey_means(d, "y", by=["grp"]).collect()}
    assert got["A"]["n"] == 0
    assert got["A"]["mean"] is None and got["A"]["se"] is None
