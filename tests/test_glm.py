"""Survey-weighted logistic regression against exact values for a 12-row design."""

from __future__ import annotations

import math

import numpy as np
import pytest

from surveyspark.functions.special import regularized_beta, student_t_two_sided_p
from surveyspark.operators.glm import survey_logit
from surveyspark.operators.survey import SurveyDesign, survey_means
from tests.test_survey_estimator import ROWS, SCHEMA


def test_t_tail_probabilities():
    assert student_t_two_sided_p(1.89816336, 2) == pytest.approx(0.19809607, abs=1e-7)
    assert student_t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert student_t_two_sided_p(2.0, 0) is None
    # t with 1 df is Cauchy: P(|T| > 1) = 0.5
    assert student_t_two_sided_p(1.0, 1) == pytest.approx(0.5)
    assert regularized_beta(0.5, 2.0, 2.0) == pytest.approx(0.5)


def test_golden_coefficients(spark):
    d = SurveyDesign(spark.createDataFrame(ROWS, SCHEMA), "stratum", "psu", "w")
    fit = survey_logit(d, "y", ["x"])
    rows = {r["term"]: r for r in fit.table()}
    assert fit.df == 2
    assert rows["(Intercept)"]["estimate"] == pytest.approx(-3.53338364, abs=1e-6)
    assert rows["(Intercept)"]["std_error"] == pytest.approx(1.82148491, abs=1e-6)
    assert rows["x"]["estimate"] == pytest.approx(1.71605923, abs=1e-6)
    assert rows["x"]["std_error"] == pytest.approx(0.90406298, abs=1e-6)
    assert rows["x"]["t_value"] == pytest.approx(1.89816336, abs=1e-6)
    assert rows["x"]["p_value"] == pytest.approx(0.19809607, abs=1e-6)
    assert rows["(Intercept)"]["p_value"] == pytest.approx(0.19194273, abs=1e-6)


def test_matches_row_level_numpy_newton(spark):
    """An independent row-level fit (no pattern reduction) gives the same answer."""
    arr = np.array([(r[3], r[4], r[6]) for r in ROWS])
    w, y, x = arr[:, 0], arr[:, 1], arr[:, 2]
    X = np.column_stack([np.ones_like(x), x])
    b = np.zeros(2)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.solve((X * (w * mu * (1 - mu))[:, None]).T @ X, X.T @ (w * (y - mu)))
    d = SurveyDesign(spark.createDataFrame(ROWS, SCHEMA), "stratum", "psu", "w")
    fit = survey_logit(d, "y", ["x"])
    assert np.allclose(fit.coef, b, atol=1e-7)


def test_intercept_only_model_matches_design_mean(spark):
    """se(b0) * p(1-p) equals the design-based se of the mean."""
    d = SurveyDesign(spark.createDataFrame(ROWS, SCHEMA), "stratum", "psu", "w")
    fit = survey_logit(d, "y", [])
    p = 1 / (1 + math.exp(-fit.coef[0]))
    mean = survey_means(d, "y").collect()[0]
    assert p == pytest.approx(mean["mean"])
    assert math.sqrt(fit.cov[0, 0]) * p * (1 - p) == pytest.approx(mean["se"], rel=1e-6)


def test_covariates_in_any_unit(spark):
    """Covariates of very different sizes, made up for the test, against a row-level fit and sandwich in NumPy."""
    draw = np.random.default_rng(2)
    n = 3000
    x = np.column_stack([np.ones(n), draw.normal(50, 15, n), draw.normal(1e6, 1e4, n), draw.integers(0, 2, n)])
    y = (draw.random(n) < 1 / (1 + np.exp(-(-4 + 0.05 * x[:, 1] + 5e-5 * (x[:, 2] - 1e6) + 0.4 * x[:, 3])))).astype(float)
    w, stratum, psu = draw.uniform(1, 9, n), draw.integers(0, 12, n), draw.integers(0, 3, n)
    rows = [(int(s), int(p), *map(float, (a, b, *c[1:]))) for s, p, a, b, c in zip(stratum, psu, w, y, x)]
    rows += [(0, 0, 1.0, 1.0, None, 1.0, 1.0), (0, 0, 1.0, None, 1.0, 1.0, 1.0)]
    fit = survey_logit(SurveyDesign(spark.createDataFrame(rows, "stratum int, psu int, w double, y double, a double, b double, c double"), "stratum", "psu", "w"), "y", ["a", "b", "c"])
    centre = np.array([0, 50, 1e6, 0])
    z, beta = x - centre, np.zeros(4)
    for _ in range(40):
        mu = 1 / (1 + np.exp(-(z @ beta)))
        inverse = np.linalg.inv((z * (w * mu * (1 - mu))[:, None]).T @ z)
        beta = beta + inverse @ (z.T @ (w * (y - mu)))
    u = np.array([[(z * (w * (y - mu))[:, None])[(stratum == s) & (psu == p)].sum(axis=0) for p in range(3)] for s in range(12)])
    u = u - u.mean(axis=1, keepdims=True)
    cov = inverse @ (1.5 * np.einsum("spi,spj->ij", u, u)) @ inverse
    np.testing.assert_allclose(fit.coef[1:], beta[1:], rtol=1e-6)
    np.testing.assert_allclose(np.sqrt(np.diag(fit.cov))[1:], np.sqrt(np.diag(cov))[1:], rtol=1e-6)
    assert fit.coef[0] == pytest.approx(beta[0] - beta @ centre, rel=1e-6) and fit.df == 36 - 12 + 1 - 4


def test_no_unique_finite_solution(spark):
    rows = [(i % 3, i % 2, 1.0, float(i > 10), float(i), float(2 * i), 5.0) for i in range(20)]
    d = SurveyDesign(spark.createDataFrame(rows, "stratum int, psu int, w double, y double, a double, b double, c double"), "stratum", "psu", "w")
    assert survey_logit(d, "y", ["a"]) is None  # the covariate tells all outcomes apart
    assert survey_logit(d, "y", ["a", "b"]) is None and survey_logit(d, "y", ["c"]) is None
    assert survey_logit(SurveyDesign(d.data.limit(0), "stratum", "psu", "w"), "y", ["a"]) is None
