"""Survey-weighted logistic regression over a few cells, such as eras by age bands.

When every covariate is a function of the cell a person is in, the estimating equations need only the
totals of each cell. These are few whatever the number of persons, so the equations are solved on the
driver, for any number of models at once. Spark then adds up the scores of clusters and strata for the
design-based covariance. `surveyspark.operators.glm` fits models with covariates of any other kind, and
states the formulas.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.operators.glm import LogitFit, score_products
from surveyspark.operators.survey import SurveyDesign
from surveyspark.session import materialize


@dataclass(frozen=True)
class CellModel:
    """Names of the terms, and their values in each cell of the model; rows of other cells are left out."""

    terms: Sequence[str]
    values: Mapping[tuple, Sequence[float]]


def cell_totals(design: SurveyDesign, y: str, cells: Sequence[str]) -> DataFrame:
    """Weights, weighted outcomes, rows and cases per cell, stratum and PSU; incomplete rows are left out."""
    w = F.col(design.weight)
    return materialize(
        design.data.dropna(subset=[y, design.weight, *cells])
        .groupBy(*cells, F.col(design.strata).alias("stratum"), F.col(design.psu).alias("psu"))
        .agg(F.sum(w).alias("sw"), F.sum(w * F.col(y)).alias("swy"), F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == 1).alias("n_cases"))
    )


def collect_cells(totals: DataFrame, cells: Sequence[str]) -> dict[tuple, dict]:
    """Totals per cell, summed over the design."""
    sums = [F.sum(c).alias(c) for c in ("sw", "swy", "n", "n_cases")]
    return {tuple(row[c] for c in cells): row.asDict() for row in totals.groupBy(*cells).agg(*sums).collect()}


def solve(x: np.ndarray, sw: np.ndarray, swy: np.ndarray, most: int = 30) -> np.ndarray | None:
    """Coefficients with x'(swy - sw mu) = 0, or None if there is no unique finite solution.

    Without a finite solution the steps never shrink, as some coefficients grow by about one in each.
    """
    if len(x) == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    beta, total = np.zeros(x.shape[1]), sw.sum()
    sw, swy = sw / total, swy / total
    loss = lambda b: float(np.sum(sw * np.logaddexp(0, x @ b) - swy * (x @ b)))
    for _ in range(most):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        try:
            step = np.linalg.solve((x * (sw * mu * (1 - mu))[:, None]).T @ x, x.T @ (swy - sw * mu))
        except np.linalg.LinAlgError:
            return None
        while loss(beta + step) > loss(beta) + 1e-12 and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-9 * (1 + np.abs(beta).max()):
            return beta
    return None


def fit_cells(totals: DataFrame, cells: Sequence[str], models: Mapping[Hashable, CellModel]) -> dict[Hashable, LogitFit | None]:
    """Fit all models to the totals; a model without a unique finite solution gives None.

    The first term of every model is its intercept. Clusters and strata are counted over the model's own cells.
    """
    found, known, fitted = dict.fromkeys(models), collect_cells(totals, cells), []
    for number, (name, model) in enumerate(models.items()):
        x = np.array([model.values[cell] for cell in model.values], dtype=float).reshape(len(model.values), len(model.terms))
        sw, swy = (np.array([known[cell][c] for cell in model.values], dtype=float) for c in ("sw", "swy"))
        beta = solve(x, sw, swy)
        if beta is None:
            continue
        mu = 1 / (1 + np.exp(-(x @ beta)))
        found[name] = (number, beta, np.linalg.inv((x * (sw * mu * (1 - mu))[:, None]).T @ x))
        fitted += [(number, *cell, float(m), [float(v) for v in row]) for cell, m, row in zip(model.values, mu, x, strict=True)]
    if not fitted:
        return found
    meats = _score_products(totals, cells, fitted, max(len(model.terms) for model in models.values()))
    for name, fit in found.items():
        if fit is not None:
            (number, beta, inverse), k = fit, len(models[name].terms)
            meat, n_psu, n_strata = meats[number]
            found[name] = LogitFit(list(models[name].terms), beta, inverse @ meat[:k, :k] @ inverse, n_psu - n_strata + 1 - k, n_psu, n_strata)
    return found


def _score_products(totals: DataFrame, cells: Sequence[str], fitted: list[tuple], k: int) -> dict[int, tuple[np.ndarray, int, int]]:
    """Per model: the centred products of PSU scores, summed over strata, and the numbers of PSUs and strata."""
    types = ", ".join(f"{c} {totals.schema[c].dataType.simpleString()}" for c in cells)
    side = totals.sparkSession.createDataFrame(fitted, f"model int, {types}, mu double, x array<double>")
    residual = F.col("swy") - F.col("sw") * F.col("mu")
    # The fitted side has one row for each cell of a model, so its size doesn't depend on the data.
    scores = totals.join(F.broadcast(side), list(cells)).groupBy("model", "stratum", "psu").agg(
        *[F.sum(residual * F.coalesce(F.get("x", F.lit(i)), F.lit(0.0))).alias(f"u{i}") for i in range(k)]
    )
    return score_products(scores, k)
