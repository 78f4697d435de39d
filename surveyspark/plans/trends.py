"""Trend tests across the five eras with survey-weighted logistic regression."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import era_number
from surveyspark.functions.special import f_upper_p
from surveyspark.operators.cell_logit import CellModel, cell_totals, collect_cells, fit_cells
from surveyspark.operators.cohort import cohort_condition
from surveyspark.operators.glm import INTERCEPT, ConvergenceError, LogitFit, survey_logit
from surveyspark.operators.harmonize import pooled_weight_column
from surveyspark.operators.survey import SurveyDesign
from surveyspark.plans import study
from surveyspark.plans.covariates import in_groups, income_group, level_of
from surveyspark.plans.design_reports import RISK_FACTORS, cohort_k, risk_factor_columns
from surveyspark.session import lasting_folder, materialize
from surveyspark.sources.sinks import write_report_csv

CELLS = ["era_num", "age_band"]


def build_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design matrix of the age-adjusted trend model, one row per cohort person."""
    return study.model_frame(cohort_k(spark, data_dir))


def in_cells(cohort: DataFrame) -> DataFrame:
    """Cohort rows of the listed eras with their era number and age band (80+ open above)."""
    return study.with_bands(study.listed_eras(cohort), "RIDAGEYR", open_top=True).withColumn("era_num", era_number("era").cast("int"))


def era_and_age(cells: Iterable[tuple], eras: dict[str, Callable[[int], float]], adjusted: bool = True) -> CellModel:
    """Intercept, era terms and, if adjusted for age, an indicator for each band after the lowest.

    The era number and the age band are the last two parts of a cell.
    """
    cells = sorted(cells)
    bands = sorted({cell[-1] for cell in cells})[1:] if adjusted else []
    values = {cell: [1.0, *[float(term(cell[-2])) for term in eras.values()], *[float(cell[-1] == band) for band in bands]] for cell in cells}
    return CellModel([INTERCEPT, *eras, *[f"age_cat{band}" for band in bands]], values)


def linear_era(number: int) -> float:
    return number


def fit_trend_models(cohort: DataFrame, weight: str = "WTMEC2YR") -> dict[str, LogitFit]:
    """Fit the unadjusted and the age-adjusted model from one reduction of the cohort.

    Fails without a solution. A cohort without rows has no models.
    """
    totals = cell_totals(study.full_design(in_cells(cohort), weight), "chd_composite", CELLS)
    cells = collect_cells(totals, CELLS)
    if not cells:
        return {}
    models = {"Unadjusted": era_and_age(cells, {"era_num": linear_era}, adjusted=False), "Age-adjusted": era_and_age(cells, {"era_num": linear_era})}
    fits = fit_cells(totals, CELLS, models)
    for name, fit in fits.items():
        if fit is None:
            raise ConvergenceError(f"the {name} trend model has no unique finite solution")
    return fits


TREND_SCHEMA = "model string, era_coefficient double, std_error double, t_value double, p_value double"


def trend_of(fit: LogitFit | None) -> tuple:
    """Era coefficient, standard error, t and p; all None without a fit, t and p without an error."""
    if fit is None:
        return (None,) * 4
    term = next(row for row in fit.table() if row["term"] == "era_num")
    t = None if math.isnan(term["t_value"]) else term["t_value"]
    return term["estimate"], term["std_error"], t, term["p_value"]


def trend_tests_from(cohort: DataFrame, weight: str = "WTMEC2YR") -> DataFrame:
    rows = [(name, *trend_of(fit)) for name, fit in fit_trend_models(cohort, weight).items()]
    return cohort.sparkSession.createDataFrame(rows, TREND_SCHEMA)


def trend_tests(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Era coefficient, SE, t and p of the unadjusted and age-adjusted trend models."""
    out = trend_tests_from(cohort_k(spark, data_dir))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/trend_tests", ["model"])
    return out


def trend_tests_pooled_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trend models with weights divided by the pooled-cycle count of four-cycle eras."""
    return trend_tests_from(cohort_k(spark, data_dir).withColumn("pooled_weight", pooled_weight_column("WTMEC2YR")), "pooled_weight")


def survey_logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full coefficient table of the age-adjusted model, with odds ratios."""
    fit = fit_trend_models(cohort_k(spark, data_dir)).get("Age-adjusted")
    rows = [(r["term"], r["estimate"], r["std_error"], r["t_value"], r["p_value"], math.exp(r["estimate"])) for r in (fit.table() if fit else [])]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, p_value double, odds_ratio double"
    )


def informative(cells: dict[tuple, dict], part: int) -> dict[tuple, dict]:
    """The cells without those values of one part (an era, a band) that lack a case or a non-case."""
    n, cases = {}, {}
    for cell, row in cells.items():
        n[cell[part]] = n.get(cell[part], 0) + row["n"]
        cases[cell[part]] = cases.get(cell[part], 0) + row["n_cases"]
    return {cell: row for cell, row in cells.items() if 0 < cases[cell[part]] < n[cell[part]]}


ERA_CONTRAST_SCHEMA = (
    "era string, estimate double, std_error double, t_value double, p_value double, "
    "odds_ratio double, or_ci_low double, or_ci_high double, nonlinear_p double"
)


def departure_from_line(fit: LogitFit, eras: int) -> float | None:
    """F test that the coefficients of the eras after the first lie on a line through the first one."""
    contrasts = np.zeros((eras - 2, len(fit.terms)))
    for row in range(eras - 2):
        contrasts[row, 1], contrasts[row, row + 2] = -(row + 2), 1
    d, s = contrasts @ fit.coef, contrasts @ fit.cov @ contrasts.T
    if fit.df <= 0 or np.linalg.matrix_rank(s) < len(d):
        return None
    return f_upper_p(float(d @ np.linalg.solve(s, d)) / len(d), len(d), fit.df)


def era_contrasts_from(cohort: DataFrame) -> DataFrame:
    """Odds of each era against the first in the age-adjusted model; fails without a solution.

    Eras, then bands, without a case or without a non-case are left out. nonlinear_p needs all eras.
    """
    totals = cell_totals(study.full_design(in_cells(cohort)), "chd_composite", CELLS)
    cells = informative(informative(collect_cells(totals, CELLS), 0), 1)
    eras = sorted({era for era, _ in cells})
    if len(eras) < 2:
        return cohort.sparkSession.createDataFrame([], ERA_CONTRAST_SCHEMA)
    terms = {presets.ERAS[era - 1]: (lambda number, era=era: number == era) for era in eras[1:]}
    fit = fit_cells(totals, CELLS, {"eras": era_and_age(cells, terms)})["eras"]
    if fit is None:
        raise ConvergenceError("the model with eras as categories has no unique finite solution")
    nonlinear = departure_from_line(fit, len(eras)) if len(eras) == len(presets.ERAS) else None
    rows = []
    for r in fit.table():
        if r["term"] in terms:
            b, half = r["estimate"], presets.Z95 * r["std_error"]
            rows.append((r["term"], b, r["std_error"], r["t_value"], r["p_value"], math.exp(b), math.exp(b - half), math.exp(b + half), nonlinear))
    return cohort.sparkSession.createDataFrame(rows, ERA_CONTRAST_SCHEMA)


def era_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each era against the first, and a test of the linear trend, written as a report."""
    return write_report_csv(era_contrasts_from(cohort_k(spark, data_dir)), f"{lasting_folder(spark, 'reports', data_dir)}/era_contrasts", ["era"])


def group_trends(design: SurveyDesign, y: str, keys: list[str]) -> list[tuple]:
    """Per group: its key, rows and cases left, and the era trend of `y` adjusted for age.

    Bands of a group without a case or without a non-case are left out. All groups are fitted together.
    """
    totals = cell_totals(design, y, [*keys, *CELLS])
    groups: dict[tuple, dict] = {}
    for cell, row in collect_cells(totals, [*keys, *CELLS]).items():
        groups.setdefault(cell[: len(keys)], {})[cell] = row
    left = {key: informative(cells, len(keys) + 1) for key, cells in sorted(groups.items())}
    fits = fit_cells(totals, [*keys, *CELLS], {key: era_and_age(cells, {"era_num": linear_era}) for key, cells in left.items()})
    return [(*key, sum(r["n"] for r in cells.values()), sum(r["n_cases"] for r in cells.values()), *trend_of(fits[key])) for key, cells in left.items()]


def subgroup_trend_tests_from(cohort: DataFrame) -> DataFrame:
    groups = {"age_group": F.col("age_band"), "education": level_of("education", presets.EDUCATION_CODES), "income": income_group("INDFMPIR")}
    rows = group_trends(study.full_design(in_groups(in_cells(cohort), groups)), "chd_composite", ["dimension", "level"])
    return cohort.sparkSession.createDataFrame(rows, f"dimension string, level string, n bigint, n_cases bigint, {TREND_SCHEMA.removeprefix('model string, ')}")


def subgroup_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Era trend of heart disease within each age band, education level and income group, written as a report."""
    cohort = study.full_cohort(study.full_period_with(spark, data_dir, study.OUTCOME, ["education"]))
    return write_report_csv(subgroup_trend_tests_from(cohort), f"{lasting_folder(spark, 'reports', data_dir)}/subgroup_trend_tests", ["dimension", "level"])


def risk_factor_trend_tests_from(harmonized: DataFrame) -> DataFrame:
    cases = harmonized.where(cohort_condition("age", "chd_composite", "weight_exam")).where("chd_composite = 1")
    banded = in_cells(cases.withColumnRenamed("age", "RIDAGEYR"))
    pairs = F.array(*[F.struct(F.lit(name).alias("factor"), value.alias("y")) for name, value in risk_factor_columns().items()])
    stacked = banded.select(*CELLS, "strata", "psu", "weight_exam", F.inline(pairs))
    found = {row[0]: row for row in group_trends(SurveyDesign(stacked, "strata", "psu", "weight_exam"), "y", ["factor"])}
    rows = [found.get(name, (name, 0, 0, None, None, None, None)) for name in RISK_FACTORS]
    schema = f"factor string, n bigint, n_with bigint, {TREND_SCHEMA.removeprefix('model string, ')}"
    return harmonized.sparkSession.createDataFrame(rows, schema).withColumn("odds_ratio", F.exp("era_coefficient"))


def risk_factor_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Era trend of each risk factor among adults with heart disease, written as a report."""
    return write_report_csv(risk_factor_trend_tests_from(study.harmonized(spark, data_dir)), f"{lasting_folder(spark, 'reports', data_dir)}/risk_factor_trend_tests", ["factor"])


TURNING_SCHEMA = (
    "cycle string, slope_before double, slope_after double, slope_change double, std_error double, t_value double, p_value double, fit double, best boolean"
)


def middle_year(cycle: str) -> float:
    """Mean of the two years in a cycle's label."""
    return (int(cycle[:4]) + int(cycle[-4:])) / 2


def trend_turning_point_from(cohort: DataFrame) -> DataFrame:
    """For every cycle but the first and last: a model whose yearly trend may change there, adjusted for age.

    Slopes are log odds per year. `fit` is the mean log likelihood, and `best` marks the largest. All models are
    fitted from one reduction of the cohort.
    """
    cells = ["cycle", "age_band"]
    totals = cell_totals(study.full_design(in_cells(cohort)), "chd_composite", cells)
    known = collect_cells(totals, cells)
    cycles = sorted({cycle for cycle, _ in known}, key=middle_year)
    since = lambda start: lambda cycle: max(middle_year(cycle) - middle_year(start), 0)
    models = {turn: era_and_age(known, {"year": lambda cycle: middle_year(cycle) - middle_year(cycles[0]), "change": since(turn)}) for turn in cycles[1:-1]}
    rows, weight = {}, sum(row["sw"] for row in known.values())
    for turn, fit in fit_cells(totals, cells, models).items():
        rows[turn] = (None,) * 7
        if fit:
            eta = {cell: float(np.dot(x, fit.coef)) for cell, x in models[turn].values.items()}
            likelihood = sum(row["swy"] * eta[cell] - row["sw"] * float(np.logaddexp(0, eta[cell])) for cell, row in known.items()) / weight
            _, before, change = fit.table()[:3]
            t = None if math.isnan(change["t_value"]) else change["t_value"]
            rows[turn] = (before["estimate"], before["estimate"] + change["estimate"], change["estimate"], change["std_error"], t, change["p_value"], likelihood)
    best = max((turn for turn, row in rows.items() if row[-1] is not None), key=lambda turn: rows[turn][-1], default=None)
    return cohort.sparkSession.createDataFrame([(turn, *row, turn == best) for turn, row in rows.items()], TURNING_SCHEMA)


def trend_turning_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycle at which the trend of heart disease changed most clearly, written as a report."""
    return write_report_csv(trend_turning_point_from(cohort_k(spark, data_dir)), f"{lasting_folder(spark, 'reports', data_dir)}/trend_turning_point", ["cycle"])


RISK_COVARIATES = ["age", "male", "era_num", "sbp_mean", "bmi", "tchol", "hba1c", "current_smoker", "former_smoker"]
RISK_SCHEMA = "term string, n bigint, estimate double, std_error double, t_value double, p_value double, odds_ratio double, or_ci_low double, or_ci_high double"


def heart_disease_risk_model_from(persons: DataFrame) -> DataFrame:
    """Odds of heart disease by measured risk factors, each adjusted for the others.

    `persons` has the merged and derived columns of the continuous cycles. Persons with an unknown covariate are
    left out. Without a unique finite solution only the terms and the number of persons are given.
    """
    smoker = lambda code: F.when(F.col("smoking_status").isNotNull(), (F.col("smoking_status") == code).cast("double"))
    derived = {
        "male": F.when(F.col("sex") == 1, 1.0).when(F.col("sex") == 2, 0.0), "era_num": era_number("era").cast("double"),
        "current_smoker": smoker(1), "former_smoker": smoker(2),
    }
    cohort = study.listed_eras(study.continuous_cohort(persons)).withColumns(derived)
    rows = materialize(cohort.select("strata", "psu", "weight_exam", "chd_composite", *RISK_COVARIATES).dropna(subset=RISK_COVARIATES))
    n, fit = rows.count(), survey_logit(SurveyDesign(rows, "strata", "psu", "weight_exam"), "chd_composite", RISK_COVARIATES)
    if fit is None:
        out = [(term, n, *[None] * 7) for term in (INTERCEPT, *RISK_COVARIATES)]
    else:
        limits = lambda r: [math.exp(min(r["estimate"] + side * r["std_error"], 700)) for side in (0, -presets.Z95, presets.Z95)]
        out = [(r["term"], n, r["estimate"], r["std_error"], None if math.isnan(r["t_value"]) else r["t_value"], r["p_value"], *limits(r)) for r in fit.table()]
    return persons.sparkSession.createDataFrame(out, RISK_SCHEMA)


def heart_disease_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measured risk factors go with heart disease among adults, written as a report."""
    components = list(dict.fromkeys([*study.OUTCOME, *study.SMOKING, "sbp1", "sbp2", "sbp3", "bmi", "tchol", "hba1c"]))
    out = heart_disease_risk_model_from(study.continuous_persons(spark, data_dir, components))
    return write_report_csv(out, f"{lasting_folder(spark, 'reports', data_dir)}/heart_disease_risk_model", ["term"])


def odds_ratio_trend_from(trends: DataFrame) -> DataFrame:
    b, se = F.col("era_coefficient"), F.col("std_error")
    return trends.select(
        "model",
        F.exp(b).alias("odds_ratio"),
        (100 * (F.exp(b) - 1)).alias("pct_change_per_era"),
        F.exp(b - presets.Z95 * se).alias("or_ci_low"),
        F.exp(b + presets.Z95 * se).alias("or_ci_high"),
    )


def odds_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The era trend of both models as an odds ratio and percent change in odds per era."""
    return odds_ratio_trend_from(trend_tests(spark, data_dir))


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

def _indicator_sql() -> str:
    parts = []
    for i, label in enumerate(presets.AGE_BAND_LABELS[1:], start=1):
        lo = presets.AGE_BREAKS[i]
        hi = presets.AGE_BREAKS[i + 1] if i + 1 < len(presets.AGE_BREAKS) else None
        cond = f"RIDAGEYR >= {lo}" + ("" if hi is None else f" AND RIDAGEYR < {hi}")
        parts.append(f"CASE WHEN {cond} THEN 1.0 ELSE 0.0 END AS {study.band_column(label)}")
    return ",\n  ".join(parts)


BUILD_MODEL_FRAME_SQL = "WITH " + study.FULL_PERIOD_SQL + f"""
SELECT cycle, SEQN, chd_composite AS y,
  CAST({study.label_sql('era', presets.ERA_NUM)} AS INTEGER) AS era_num,
  {_indicator_sql()},
  WTMEC2YR AS w, SDMVSTRA AS stratum, SDMVPSU AS psu
FROM k WHERE era IN ({study.LISTED_ERAS_SQL})"""
