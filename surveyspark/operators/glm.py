"""Survey-weighted logistic regression with a design-based (sandwich) covariance.

The fit solves sum w (y - mu) x = 0 by Newton's method. Each step is one Spark job: partitions add up their
share with NumPy, and only k + k(k+1)/2 + 1 numbers reach the driver, which solves the k x k system. Covariates
are centred and scaled for this, so that their units don't matter.

Covariance: cov = A^-1 B A^-1 with A = sum w mu (1 - mu) x x' and
B = sum over strata with n_h > 1 of n_h/(n_h - 1) sum_j (u_hj - u_h)(u_hj - u_h)'
where u_hj are PSU sums of the scores w (y - mu) x. Degrees of freedom are
PSUs - strata + 1 - k. Common scaling of the weights cancels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.special import student_t_two_sided_p
from surveyspark.operators.survey import SurveyDesign
from surveyspark.session import materialize

INTERCEPT = "(Intercept)"
MOST_STEPS = 40


class ConvergenceError(RuntimeError):
    """A model has no unique finite solution."""


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    df: int
    n_psu: int
    n_strata: int

    def table(self) -> list[dict]:
        se = np.sqrt(np.clip(np.diag(self.cov), 0.0, None))
        rows = []
        for i, term in enumerate(self.terms):
            t = float(self.coef[i] / se[i]) if se[i] > 0 else float("nan")
            rows.append(
                {
                    "term": term,
                    "estimate": float(self.coef[i]),
                    "std_error": float(se[i]),
                    "t_value": t,
                    "p_value": student_t_two_sided_p(t, self.df),
                }
            )
        return rows


def score_products(scores: DataFrame, k: int) -> dict[int, tuple[np.ndarray, int, int]]:
    """Per model: the centred products of PSU scores, summed over strata, and the numbers of PSUs and strata.

    `scores` has model, stratum, psu and the score sums u0 to u(k-1).
    """
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    strata = scores.groupBy("model", "stratum").agg(
        F.count(F.lit(1)).alias("m"), *[F.sum(f"u{i}").alias(f"s{i}") for i in range(k)], *[F.sum(F.col(f"u{i}") * F.col(f"u{j}")).alias(f"p{i}_{j}") for i, j in pairs]
    )
    m = F.col("m")
    centred = lambda i, j: F.when(m > 1, (m * F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}")) / (m - 1)).otherwise(0.0)
    rows = strata.groupBy("model").agg(F.sum("m").alias("n_psu"), F.count(F.lit(1)).alias("n_strata"), F.array(*[F.sum(centred(i, j)) for i, j in pairs]).alias("b")).collect()
    out = {}
    for row in rows:
        meat = np.zeros((k, k))
        for (i, j), value in zip(pairs, row["b"], strict=True):
            meat[i, j] = meat[j, i] = value
        out[row["model"]] = (meat, row["n_psu"], row["n_strata"])
    return out


def newton_sums(rows: DataFrame, k: int, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Score, information matrix and loss at `beta`, from rows (w, y, x)."""
    upper = np.triu_indices(k)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + len(upper[0]) + 1)
        for batch in batches:
            w, y = (batch[name].to_numpy() for name in ("w", "y"))
            x = batch["x"].flatten().to_numpy().reshape(len(w), k)
            eta = x @ beta
            mu = 1 / (1 + np.exp(-eta))
            total += np.concatenate((x.T @ (w * (y - mu)), ((x * (w * mu * (1 - mu))[:, None]).T @ x)[upper], [np.sum(w * (np.logaddexp(0, eta) - y * eta))]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    sums = rows.select("w", "y", "x").mapInArrow(partial, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).collect()
    total = np.zeros(k + len(upper[0]) + 1)
    for row in sums:
        total[row["at"]] = row["part"]
    information = np.zeros((k, k))
    information[upper] = total[k:-1]
    return total[:k], information + np.triu(information, 1).T, float(total[-1])


def solve_rows(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and the inverse information at them, or None if there is no unique finite solution.

    Without a finite solution the steps never shrink, as some coefficients grow by about one in each.
    """
    beta, step, last = np.zeros(k), np.zeros(k), np.inf
    for _ in range(MOST_STEPS):
        score, information, loss = newton_sums(rows, k, beta)
        if loss > last * (1 + 1e-12) and np.abs(step).max() > 1e-9:
            step = step / 2
            beta = beta - step
            continue
        last = loss
        if not np.isfinite(information).all() or np.linalg.matrix_rank(information) < k:
            return None
        step = np.linalg.solve(information, score)
        if np.abs(step).max() < 1e-9 * (1 + np.abs(beta).max()):
            return beta, np.linalg.inv(information)
        beta = beta + step
    return None


def survey_logit(design: SurveyDesign, y: str, covariates: list[str]) -> LogitFit | None:
    """Fit logit P(y = 1) = b0 + sum b_j x_j with design weights; None if there is no unique finite solution.

    Rows with an unknown outcome, weight or covariate are left out. Covariates may be of any numeric kind;
    `cell_logit` needs no pass over the rows for those that take few values.
    """
    known = design.data.dropna(subset=[y, design.weight, *covariates])
    x = [F.col(name).cast("double") for name in covariates]
    spread = known.agg(F.sum(design.weight), *[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x]).first()
    total, k = spread[0], len(covariates) + 1
    mean, sd = (np.array(spread[a:a + k - 1], dtype=float) for a in (1, k))
    if not total or not (sd > 0).all():
        return None
    scaled = F.array(F.lit(1.0), *[(c - float(m)) / float(s) for c, m, s in zip(x, mean, sd, strict=True)])
    rows = materialize(known.select(
        F.col(design.strata).alias("stratum"), F.col(design.psu).alias("psu"), (F.col(design.weight) / float(total)).alias("w"), F.col(y).cast("double").alias("y"), scaled.alias("x")
    ))
    solved = solve_rows(rows, k)
    if solved is None:
        return None
    beta, inverse = solved
    eta = sum((F.col("x")[j] * float(b) for j, b in enumerate(beta)), F.lit(0.0))
    residual = F.col("w") * (F.col("y") - 1 / (1 + F.exp(-eta)))
    scores = rows.groupBy(F.lit(0).alias("model"), "stratum", "psu").agg(*[F.sum(residual * F.col("x")[j]).alias(f"u{j}") for j in range(k)])
    meat, n_psu, n_strata = score_products(scores, k)[0]
    back = np.diag(np.concatenate(([1.0], 1 / sd)))  # from scaled covariates to their own units
    back[0, 1:] = -mean / sd
    inverse = back @ inverse
    return LogitFit([INTERCEPT, *covariates], back @ beta, inverse @ meat @ inverse.T, n_psu - n_strata + 1 - k, n_psu, n_strata)
