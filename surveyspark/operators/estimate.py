"""Weighted prevalence with simple binomial intervals, and direct age standardization.

These estimators ignore the survey design in their intervals; the
design-based estimators live in `surveyspark.operators.survey`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark import presets


def prevalence_sums(df: DataFrame, by: Sequence[str], y: str, weight: str) -> DataFrame:
    """Per group: n (rows with y and weight), n_cases, sum w and sum w*y."""
    valid = F.col(y).isNotNull() & F.col(weight).isNotNull()
    return df.groupBy(*by).agg(
        F.count_if(valid).cast("bigint").alias("n"),
        F.count_if(valid & (F.col(y) == 1)).cast("bigint").alias("n_cases"),
        F.sum(F.when(valid, F.col(weight))).alias("sw"),
        F.sum(F.when(valid, F.col(weight) * F.col(y))).alias("swy"),
    )


def binomial_interval(p: Column, n: Column, z: float = presets.Z95_SIMPLE) -> tuple[Column, Column, Column]:
    """se = sqrt(p(1-p)/n); p -/+ z se clipped to [0, 1]; NULL when p is NULL."""
    se = F.sqrt(F.try_divide(p * (1 - p), n))
    lo = F.when(p.isNotNull() & se.isNotNull(), F.greatest(F.lit(0.0), p - z * se))
    hi = F.when(p.isNotNull() & se.isNotNull(), F.least(F.lit(1.0), p + z * se))
    return se, lo, hi
