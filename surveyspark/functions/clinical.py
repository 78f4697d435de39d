"""Derived clinical indicators as column expressions over canonical names.

Missing inputs make the risk flags 0 but leave the outcome, LDL, the blood
pressure means and smoking status missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import col_of, flag, is_true


def composite_outcome(*answers: str | Column) -> Column:
    """1 if any answer is 1 (yes); 0 if all are 2 (no); otherwise missing."""
    cols = [col_of(a) for a in answers]
    any_yes = None
    all_no = None
    for c in cols:
        y = is_true(c == 1)
        n = is_true(c == 2)
        any_yes = y if any_yes is None else any_yes | y
        all_no = n if all_no is None else all_no & n
    return F.when(any_yes, F.lit(1.0)).when(all_no, F.lit(0.0)).otherwise(F.lit(None).cast("double"))


def ldl_friedewald(tchol: str | Column, hdl: str | Column, trigly: str | Column) -> Column:
    """LDL = TC - HDL - TG/5; missing when TG >= 400 or an input is missing."""
    tc, hd, tg = col_of(tchol), col_of(hdl), col_of(trigly)
    return F.when(tg < presets.LDL_MAX_TRIGLY, tc - hd - tg / 5.0)


def row_mean(*cols: str | Column) -> Column:
    """Mean of the non-missing values; missing when all are missing. Zeros count."""
    cs = [col_of(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cs), F.lit(0))
    return F.when(count > 0, total / count)


def hypertension(sbp_mean: str | Column, dbp_mean: str | Column, bp_med: str | Column) -> Column:
    return flag((col_of(sbp_mean) >= presets.SBP_HIGH) | (col_of(dbp_mean) >= presets.DBP_HIGH) | (col_of(bp_med) == 1))


def diabetes(hba1c, glucose, told, insulin, oral) -> Column:
    return flag(
        (col_of(hba1c) >= presets.HBA1C_HIGH)
        | (col_of(glucose) >= presets.GLUCOSE_HIGH)
        | (col_of(told) == 1)
        | (col_of(insulin) == 1)
        | (col_of(oral) == 1)
    )


def hyperlipidemia(tchol, ldl) -> Column:
    return flag((col_of(tchol) >= presets.TCHOL_HIGH) | (col_of(ldl) >= presets.LDL_HIGH))


def obesity(bmi) -> Column:
    return flag(col_of(bmi) >= presets.BMI_OBESE)


def smoking_status(smoke_100, smoke_now) -> Column:
    """3 never (not 100 cigarettes); 1 current (daily or some days); 2 former; else missing."""
    s100, now = col_of(smoke_100), col_of(smoke_now)
    return (
        F.when(s100 == 2, F.lit(3.0))
        .when((s100 == 1) & now.isin(1, 2), F.lit(1.0))
        .when((s100 == 1) & (now == 3), F.lit(2.0))
        .otherwise(F.lit(None).cast("double"))
    )


CLINICAL_NAMES = [
    "chd_composite", "ldl_calc", "sbp_mean", "dbp_mean", "hypertension", "diabetes",
    "hyperlipidemia", "obesity", "smoking_status",
]


def clinical_columns(prefix: str = "") -> dict[str, Column]:
    """All derived columns over canonical component names, in output order.

    Expects chd, angina, mi, sbp1-3, dbp1-3, bp_med, diabetes_told, insulin_use,
    oral_dm_med, hba1c, glucose, tchol, hdl, trigly, bmi, smoke_100, smoke_now,
    each name optionally with a prefix.
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    ldl = ldl_friedewald(c("tchol"), c("hdl"), c("trigly"))
    sbp = row_mean(c("sbp1"), c("sbp2"), c("sbp3"))
    dbp = row_mean(c("dbp1"), c("dbp2"), c("dbp3"))
    return {
        "chd_composite": composite_outcome(c("chd"), c("angina"), c("mi")),
        "ldl_calc": ldl,
        "sbp_mean": sbp,
        "dbp_mean": dbp,
        "hypertension": hypertension(sbp, dbp, c("bp_med")),
        "diabetes": diabetes(c("hba1c"), c("glucose"), c("diabetes_told"), c("insulin_use"), c("oral_dm_med")),
        "hyperlipidemia": hyperlipidemia(c("tchol"), ldl),
        "obesity": obesity(c("bmi")),
        "smoking_status": smoking_status(c("smoke_100"), c("smoke_now")),
    }
