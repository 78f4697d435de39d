"""Cohort selection, exclusion counts and small-cell suppression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.functions.columns import is_true

ADULT_AGE = 20


def cohort_condition(age: str, outcome: str, weight: str) -> Column:
    """Adults with a known outcome and a positive weight; a NULL comparison excludes."""
    return is_true(F.col(age) >= ADULT_AGE) & F.col(outcome).isNotNull() & is_true(F.col(weight) > 0)


ATTRITION_STEPS = ["all", "age", "outcome", "weight"]


def cohort_attrition(df: DataFrame, by: Sequence[str], age: str, outcome: str, weight: str) -> DataFrame:
    """Rows left after each exclusion in order (adults, known outcome, positive weight).

    One pass of cumulative conditional counts per group, then an unpivot to
    one row per (group, step).
    """
    c_age = is_true(F.col(age) >= ADULT_AGE)
    c_out = c_age & F.col(outcome).isNotNull()
    c_w = c_out & is_true(F.col(weight) > 0)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("s0"),
        F.count_if(c_age).alias("s1"),
        F.count_if(c_out).alias("s2"),
        F.count_if(c_w).alias("s3"),
    )
    steps = F.array(
        *[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("step_name"),
                F.col(f"s{i}").cast("bigint").alias("n_left"),
                (F.lit(0) if i == 0 else F.col(f"s{i - 1}") - F.col(f"s{i}")).cast("bigint").alias("n_dropped"),
            )
            for i, name in enumerate(ATTRITION_STEPS)
        ]
    )
    return counts.select(*by, F.inline(steps))


def suppress_small_cells(df: DataFrame, n_col: str, limit: int) -> DataFrame:
    """Keep a cell only when its row count is strictly over the limit."""
    return df.filter(F.col(n_col) > limit)
