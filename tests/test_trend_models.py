"""Trend models against a row-level NumPy fit that shares no code with the library."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.operators.cell_logit import solve
from surveyspark.functions.special import f_upper_p, student_t_two_sided_p
from surveyspark.plans import trends

SCHEMA = "era string, RIDAGEYR double, chd_composite double, WTMEC2YR double, SDMVSTRA int, SDMVPSU int, education double, INDFMPIR double"


def made_up_people(n: int = 3000) -> list[tuple]:
    """People made up for the test: the chance of disease rises with age and falls with the era."""
    rng = random.Random(3)
    rows = []
    for _ in range(n):
        era, age = rng.randrange(5), rng.uniform(20, 90)
        sick = rng.random() < 1 / (1 + math.exp(-(-3.5 + 0.05 * (age - 20) - 0.2 * era)))
        rows.append((presets.ERAS[era], age, float(sick), rng.uniform(1, 9), era * 10 + rng.randrange(4), rng.randrange(1, 4), float(rng.randrange(1, 8)), rng.uniform(0, 3)))
    return rows


def fit_rows(rows: list[tuple], eras: list[int] | None = None, adjusted: bool = True, terms: list[list[float]] | None = None):
    """Coefficients, covariance and degrees of freedom from single rows.

    Era terms are linear or one for each given era, unless `terms` gives other values for all rows.
    """
    band = [min(int(r[1] // 10), 8) for r in rows]
    number = [presets.ERAS.index(r[0]) + 1 for r in rows]
    columns = [[1.0] * len(rows)] + (terms if terms else [number] if eras is None else [[float(e == era) for e in number] for era in eras])
    columns += [[float(b == level) for b in band] for level in sorted(set(band))[1:]] if adjusted else []
    x, y, w = np.array(columns, dtype=float).T, np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    b = np.zeros(x.shape[1])
    for _ in range(40):
        mu = 1 / (1 + np.exp(-x @ b))
        a = (x * (w * mu * (1 - mu))[:, None]).T @ x
        b = b + np.linalg.solve(a, x.T @ (w * (y - mu)))
    scores, meat, strata = {}, 0, {}
    for row, u in zip(rows, x * (w * (y - mu))[:, None]):
        scores[row[4:6]] = scores.get(row[4:6], 0) + u
    for (stratum, _), u in scores.items():
        strata.setdefault(stratum, []).append(u)
    for us in strata.values():
        if len(us) > 1:
            c = np.array(us) - np.mean(us, axis=0)
            meat = meat + len(us) / (len(us) - 1) * c.T @ c
    return b, np.linalg.inv(a) @ meat @ np.linalg.inv(a), len(scores) - len(strata) + 1 - len(b)


def expected(b, cov, df, at=1):
    se = math.sqrt(cov[at, at])
    return [b[at], se, b[at] / se, student_t_two_sided_p(b[at] / se, df)]


@pytest.fixture(scope="module")
def people():
    return made_up_people()


def test_both_trend_models(spark, people):
    got = {r[0]: list(r[1:]) for r in trends.trend_tests_from(spark.createDataFrame(people, SCHEMA)).collect()}
    assert got["Unadjusted"] == pytest.approx(expected(*fit_rows(people, adjusted=False)), rel=1e-6)
    assert got["Age-adjusted"] == pytest.approx(expected(*fit_rows(people)), rel=1e-6)


def test_eras_as_categories(spark, people):
    rows = trends.era_contrasts_from(spark.createDataFrame(people, SCHEMA)).orderBy("era").collect()
    b, cov, df = fit_rows(people, eras=[2, 3, 4, 5])
    assert [r["era"] for r in rows] == presets.ERAS[1:]
    for at, row in enumerate(rows, start=1):
        assert list(row[1:5]) == pytest.approx(expected(b, cov, df, at), rel=1e-6)
        assert row["odds_ratio"] == pytest.approx(math.exp(b[at]))
    g, s = b[1:5], cov[1:5, 1:5]
    line = np.array([[-2, 1, 0, 0], [-3, 0, 1, 0], [-4, 0, 0, 1]])
    f = (line @ g) @ np.linalg.inv(line @ s @ line.T) @ (line @ g) / 3
    assert [r["nonlinear_p"] for r in rows] == pytest.approx([f_upper_p(f, 3, df)] * 4, rel=1e-6)


def test_an_era_without_cases_is_left_out(spark, people):
    rows = [r if r[0] != presets.ERAS[2] else (*r[:2], 0.0, *r[3:]) for r in people]
    got = trends.era_contrasts_from(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["era"] for r in got) == [presets.ERAS[1], *presets.ERAS[3:]]
    assert {r["nonlinear_p"] for r in got} == {None}


def test_trend_within_subgroups(spark, people):
    got = {(r[0], r[1]): list(r[2:]) for r in trends.subgroup_trend_tests_from(spark.createDataFrame(people, SCHEMA)).collect()}
    groups = {
        ("education", "2"): [r for r in people if r[6] == 2],
        ("income", "below_poverty"): [r for r in people if r[7] < 1],
        ("age_group", "60-69"): [r for r in people if 60 <= r[1] < 70],
    }
    assert len(got) == 7 + 5 + 2
    for key, rows in groups.items():
        cases = {}
        for r in rows:
            cases.setdefault(min(int(r[1] // 10), 8), set()).add(r[2])
        left = [r for r in rows if len(cases[min(int(r[1] // 10), 8)]) == 2]
        assert got[key][:2] == [len(left), sum(r[2] for r in left)]
        assert got[key][2:] == pytest.approx(expected(*fit_rows(left)), rel=1e-6)


def test_a_group_without_solution_has_null_estimates(spark):
    rows = [(presets.ERAS[k % 2], 45.0, float(k % 2), 1.0, 1, k % 3, 1.0, None) for k in range(12)]
    got = trends.subgroup_trend_tests_from(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["dimension"], r["level"], r["n"], r["n_cases"], r["era_coefficient"], r["p_value"]) for r in got} == {
        ("age_group", "40-49", 12, 6, None, None), ("education", "1", 12, 6, None, None)
    }


def test_turning_points(spark, people):
    cycles = ["1988-1994", "1999-2000", "2007-2008", "2017-2020", "2021-2023"]
    cycle = F.element_at(F.array(*map(F.lit, cycles)), F.array_position(F.array(*map(F.lit, presets.ERAS)), F.col("era")).cast("int"))
    got = {r["cycle"]: r for r in trends.trend_turning_point_from(spark.createDataFrame(people, SCHEMA).withColumn("cycle", cycle)).collect()}
    years = [[1991, 1999.5, 2007.5, 2018.5, 2022][presets.ERAS.index(r[0])] for r in people]
    band = [min(int(r[1] // 10), 8) for r in people]
    fits = {}
    for turn, year in zip(cycles[1:-1], (1999.5, 2007.5, 2018.5)):
        terms = [[y - 1991 for y in years], [max(y - year, 0) for y in years]]
        b, cov, df = fit_rows(people, terms=terms)
        r = got[turn]
        assert [r["slope_change"], r["std_error"], r["t_value"], r["p_value"]] == pytest.approx(expected(b, cov, df, 2), rel=1e-6)
        assert [r["slope_before"], r["slope_after"]] == pytest.approx([b[1], b[1] + b[2]], rel=1e-6)
        eta = b[0] + b[1] * np.array(terms[0]) + b[2] * np.array(terms[1]) + np.array([0, *b[3:]])[np.array(band) - 2]
        y, w = np.array([p[2] for p in people]), np.array([p[3] for p in people])
        fits[turn] = float(np.sum(w * (y * eta - np.logaddexp(0, eta))) / w.sum())
        assert r["fit"] == pytest.approx(fits[turn], rel=1e-9)
    assert [turn for turn in cycles if turn in got and got[turn]["best"]] == [max(fits, key=fits.get)] and len(got) == 3


def test_risk_model_over_given_tables(spark, data_root):
    rows = {r["term"]: r for r in trends.heart_disease_risk_model(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert list(rows) and set(rows) == {"(Intercept)", *trends.RISK_COVARIATES} and len({r["n"] for r in rows.values()}) == 1
    assert rows["age"]["odds_ratio"] == pytest.approx(math.exp(rows["age"]["estimate"])) and rows["age"]["or_ci_low"] > 1


def test_f_tail():
    # With two numerator degrees of freedom the tail is (1 + 2f / d) ** (-d / 2).
    assert f_upper_p(3.0, 2, 10) == pytest.approx((1 + 6 / 10) ** -5)
    assert f_upper_p(3.0, 2, 0) is None


def test_no_solution_when_an_era_has_only_cases():
    x = np.array([[1, 0], [1, 1]], dtype=float)
    assert solve(x, np.array([2.0, 2.0]), np.array([1.0, 2.0])) is None
    assert solve(x, np.array([2.0, 4.0]), np.array([1.0, 1.0])) == pytest.approx([0, -math.log(3)])
