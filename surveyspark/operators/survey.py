"""Design-based estimation for stratified cluster samples (Taylor linearization).

A design names a stratum, a PSU nested in it, and a weight. The estimator
computes weighted means of a variable for groups of rows, with standard
errors that account for strata and clusters:

    W = sum w,  p = sum w*y / W
    z_hj = (sum_hj w*y - p * sum_hj w) / W          per PSU j of stratum h
    var = sum over strata with n_h > 1 of (n_h * S2_h - S1_h^2) / (n_h - 1)

with S1_h and S2_h the sum and the sum of squares of z_hj over the PSUs of
stratum h. A PSU of the design without rows of the group has z = 0 and enters
only through n_h, the PSU count of its stratum. A stratum with one PSU adds no
variance (the "certainty" rule for lonely PSUs). Rows with a blank stratum or PSU
code form a stratum or PSU of their own.

The reports differ only in where n_h is counted: `design_by` names the
columns whose values each form a design of their own (PSUs counted within
it), and `by` names domains inside that design. Person rows are read once:
one aggregation reduces them to PSU totals per group, and everything after
that works on those small totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ALL_KEY = "__design_all"


@dataclass(frozen=True)
class SurveyDesign:
    """Column roles of a stratified one-stage cluster design (PSUs nested in strata)."""

    data: DataFrame
    strata: str
    psu: str
    weight: str

    def check(self) -> "SurveyDesign":
        for c in (self.strata, self.psu, self.weight):
            if c not in self.data.columns:
                raise ValueError(f"design column {c} is missing")
        return self


def survey_means(
    design: SurveyDesign,
    y: str,
    design_by: Sequence[str] = (),
    by: Sequence[str] = (),
    drop_null_groups: bool = True,
) -> DataFrame:
    """Weighted means and design-based variances of `y` per group.

    Groups are the distinct values of design_by + by. A row counts in a group
    when y and the weight are present; every row of the design counts for n_h.
    Output: group columns, n (rows with y), n_cases (rows with y = 1),
    sum_weight, mean, var, se. Groups without usable rows give n = 0 and NULL
    estimates.
    """
    design_by = list(design_by)
    keys = [ALL_KEY] + design_by + [k for k in by if k not in design_by]
    nh_keys = [ALL_KEY] + design_by
    data = design.data.withColumn(ALL_KEY, F.lit(0))
    st, ps, w = design.strata, design.psu, design.weight
    yv = F.col(y)
    valid = yv.isNotNull() & F.col(w).isNotNull()

    # One pass over person rows: PSU totals per group (partial aggregation map-side).
    psu_tot = data.groupBy(*keys, st, ps).agg(
        F.sum(F.when(valid, F.col(w))).alias("_sw"),
        F.sum(F.when(valid, F.col(w) * yv)).alias("_swy"),
        F.count(F.when(valid, F.lit(1))).alias("_n"),
        F.count(F.when(valid & (yv == 1), F.lit(1))).alias("_ncase"),
    )
    # Everything after this works on the small PSU totals, as one chain so the
    # person rows are aggregated exactly once: n_h per design stratum and the
    # group totals come from windows, z per PSU from a projection.
    by_stratum = Window.partitionBy(*nh_keys, st)
    by_group = Window.partitionBy(*keys)
    chained = (
        psu_tot.withColumn("_nh", F.size(F.collect_set(F.struct(ps)).over(by_stratum)))
        .withColumn("_W", F.sum("_sw").over(by_group))
        .withColumn("_WY", F.sum("_swy").over(by_group))
        .withColumn("_p", F.try_divide(F.col("_WY"), F.col("_W")))
        .withColumn("_z", F.when(F.col("_n") > 0, (F.col("_swy") - F.col("_p") * F.col("_sw")) / F.col("_W")))
    )
    strata_sums = chained.groupBy(*keys, st).agg(
        F.sum("_z").alias("_s1"),
        F.sum(F.col("_z") * F.col("_z")).alias("_s2"),
        F.first("_nh").alias("_nh"),
        F.first("_W").alias("_W"),
        F.first("_p").alias("_p"),
        F.sum("_n").alias("_n"),
        F.sum("_ncase").alias("_ncase"),
    )
    term = F.when(
        (F.col("_nh") > 1) & F.col("_s1").isNotNull(),
        (F.col("_nh") * F.col("_s2") - F.col("_s1") * F.col("_s1")) / (F.col("_nh") - 1),
    ).otherwise(F.lit(0.0))
    out = strata_sums.groupBy(*keys).agg(
        F.sum(term).alias("_var"),
        F.first("_W").alias("_W"),
        F.first("_p").alias("_p"),
        F.sum("_n").alias("n"),
        F.sum("_ncase").alias("n_cases"),
    )
    if drop_null_groups:
        for k in by:
            out = out.filter(F.col(k).isNotNull())
    var_c = F.when(F.col("n") > 0, F.greatest(F.coalesce(F.col("_var"), F.lit(0.0)), F.lit(0.0)))
    return out.select(
        *keys[1:],
        F.col("n").cast("bigint").alias("n"),
        F.col("n_cases").cast("bigint").alias("n_cases"),
        F.col("_W").alias("sum_weight"),
        F.when(F.col("n") > 0, F.col("_p")).alias("mean"),
        var_c.alias("var"),
        F.sqrt(var_c).alias("se"),
    )
