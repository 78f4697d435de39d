"""Design-based prevalence reports (percentages, strata- and cluster-aware SEs).

All reports run on cohort K of the full-period table unless stated; they
differ in where PSUs are counted (`design_by`) and which domains are
estimated inside that design (`by`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import era_label, lookup, standard_weight
from surveyspark.operators.cohort import cohort_condition
from surveyspark.operators.harmonize import pooled_weight_column
from surveyspark.operators.survey import SurveyDesign, survey_means
from surveyspark.plans import study
from surveyspark.session import lasting_folder
from surveyspark.sources.sinks import write_report_csv

Z = presets.Z95


def _percent(est: DataFrame, keys: list[str], z: float = Z) -> DataFrame:
    prev = F.col("mean") * 100
    se = F.col("se") * 100
    return est.select(
        *keys,
        "n",
        prev.alias("prevalence"),
        se.alias("se"),
        (prev - z * se).alias("ci_low"),
        (prev + z * se).alias("ci_high"),
    )


def cohort_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.full_cohort(study.full_period(spark, data_dir))


def survey_prevalence_by_era_from(k: DataFrame) -> DataFrame:
    est = survey_means(study.full_design(k), "chd_composite", by=["era"])
    out = _percent(study.listed_eras(est), ["era"])
    return out.select("era", era_label("era").alias("era_label"), "n", "prevalence", "se", "ci_low", "ci_high")


def survey_prevalence_by_era(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Crude design-based prevalence per listed era; eras are domains of the pooled design."""
    out = survey_prevalence_by_era_from(cohort_k(spark, data_dir))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/survey_prevalence_by_era", ["era"])
    return out


def band_estimates(cells: DataFrame, keys: list[str], least: int, y: str = "chd_composite") -> DataFrame:
    """Weighted mean of `y` per cell and age band, for cells with more than `least` rows.

    Each cell (a combination of `keys`) is a design of its own, and its bands are domains in it. Rows are
    adults with known `y` and weight, so the counts of the bands add up to cell_n. std_weight is the
    band's standard weight, rescaled over the bands of the cell.
    """
    banded = study.with_bands(cells, "RIDAGEYR", open_top=True)
    est = survey_means(study.full_design(banded), y, design_by=keys, by=["age_band"], drop_null_groups=False)
    cell = Window.partitionBy(*keys)
    est = est.withColumn("cell_n", F.sum("n").over(cell)).filter((F.col("cell_n") > least) & F.col("age_band").isNotNull())
    s = standard_weight("age_band")
    return est.withColumn("std_weight", s / F.sum(s).over(cell))


def standardized(bands: DataFrame, keys: list[str]) -> DataFrame:
    """Directly age-standardized percentages per cell, from `band_estimates`."""
    s, se = F.col("std_weight"), F.col("se")
    agg = bands.groupBy(*keys).agg(
        F.first("cell_n").cast("bigint").alias("n"),
        F.sum("n_cases").cast("bigint").alias("n_cases"),
        (F.sum(s * F.col("mean")) * 100).alias("prevalence_age_std"),
        (F.sqrt(F.sum(s * s * se * se)) * 100).alias("se"),
    )
    half = presets.Z95_SIMPLE * F.col("se")
    return agg.withColumns({"ci_low": F.col("prevalence_age_std") - half, "ci_high": F.col("prevalence_age_std") + half})


def _era_band_estimates(k: DataFrame) -> DataFrame:
    return band_estimates(study.listed_eras(k), ["era"], presets.MIN_STANDARDIZED_ERA_ROWS)


def survey_age_specific_prevalence_from(k: DataFrame) -> DataFrame:
    est = _era_band_estimates(k)
    return est.select(
        "era",
        "age_band",
        "n",
        (F.col("mean") * 100).alias("prevalence"),
        (F.col("se") * 100).alias("se"),
        "std_weight",
    )


def survey_age_specific_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design-based prevalence per era and age band: the inputs of the standardized table."""
    return survey_age_specific_prevalence_from(cohort_k(spark, data_dir))


def aging_decomposition_from(k: DataFrame) -> DataFrame:
    """Parts of each era's change in crude prevalence since the first era, in percentage points.

    A band has a share of its era's weight and a prevalence. The aging part is the change in shares at the mean
    prevalence of both eras, the rate part the change in prevalence at the mean share. A band that only one of
    the two eras has counts with share 0 and equal prevalence in the other.
    """
    banded = study.with_bands(study.listed_eras(k), "RIDAGEYR", open_top=True)
    w, y = F.col("WTMEC2YR"), F.col("chd_composite")
    bands = range(len(presets.AGE_BAND_LABELS))
    in_band = [F.col("age_band") == label for label in presets.AGE_BAND_LABELS]
    sums = [F.sum(F.when(band, value)).alias(f"{name}{i}") for i, band in enumerate(in_band) for name, value in (("w", w), ("wy", w * y))]
    eras = banded.groupBy("era").agg(F.sum(w).alias("w"), F.sum(w * y).alias("wy"), *sums)
    own = eras.select(
        "era", (F.col("wy") / F.col("w")).alias("p"),
        *[(F.coalesce(f"w{i}", F.lit(0.0)) / F.col("w")).alias(f"c{i}") for i in bands], *[(F.col(f"wy{i}") / F.col(f"w{i}")).alias(f"p{i}") for i in bands],
    )
    first = own.where(F.col("era") == presets.ERAS[0]).select(*[F.col(name).alias(f"first_{name}") for name in own.columns])
    both = own.where(F.col("era") != presets.ERAS[0]).join(first, F.col("first_era") == presets.ERAS[0])

    def total(part) -> F.Column:
        terms = []
        for i in bands:
            c, p, c1, p1 = (F.col(name) for name in (f"c{i}", f"p{i}", f"first_c{i}", f"first_p{i}"))
            terms.append(F.coalesce(part(c, F.coalesce(p, p1), c1, F.coalesce(p1, p)), F.lit(0.0)))
        return 100 * sum(terms, F.lit(0.0))

    return both.select(
        "era", era_label("era").alias("era_label"), (100 * F.col("p")).alias("prevalence"), (100 * (F.col("p") - F.col("first_p"))).alias("change"),
        total(lambda c, p, c1, p1: (c - c1) * (p + p1) / 2).alias("aging_part"), total(lambda c, p, c1, p1: (p - p1) * (c + c1) / 2).alias("rate_part"),
    )


def aging_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the change in crude prevalence comes from an older population, written as a report."""
    return write_report_csv(aging_decomposition_from(cohort_k(spark, data_dir)), f"{lasting_folder(spark, 'reports', data_dir)}/aging_decomposition", ["era"])


def survey_age_standardized_by_era_from(k: DataFrame) -> DataFrame:
    out = standardized(_era_band_estimates(k), ["era"])
    return out.select("era", era_label("era").alias("era_label"), "n", "prevalence_age_std", "se", "ci_low", "ci_high")


def survey_age_standardized_by_era(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The key table: directly age-standardized design-based prevalence per era (n > 100)."""
    out = survey_age_standardized_by_era_from(cohort_k(spark, data_dir))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/survey_age_standardized_by_era", ["era"])
    return out


def survey_age_standardized_by_sex_from(k: DataFrame) -> DataFrame:
    """Age-standardized design-based prevalence per era and sex (each cell its own design, n > 50)."""
    cells = study.listed_eras(k).filter(F.col("RIAGENDR").isin(*presets.SEX_LABELS.keys()))
    keys = ["era", "RIAGENDR"]
    out = standardized(band_estimates(cells, keys, presets.MIN_SEX_CELL_ROWS), keys)
    return out.select(
        "era", era_label("era").alias("era_label"), lookup("RIAGENDR", presets.SEX_LABELS).alias("sex"),
        "n", "prevalence_age_std", "se", "ci_low", "ci_high",
    )


def survey_age_standardized_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directly age-standardized prevalence per era and sex, so that sex differences are not age-mix effects."""
    return survey_age_standardized_by_sex_from(cohort_k(spark, data_dir))


def survey_prevalence_by_sex_from(k: DataFrame) -> DataFrame:
    cells = study.listed_eras(k).filter(F.col("RIAGENDR").isin(*presets.SEX_LABELS.keys()))
    est = survey_means(study.full_design(cells), "chd_composite", design_by=["era", "RIAGENDR"])
    est = est.filter(F.col("n") > presets.MIN_SEX_CELL_ROWS)
    out = _percent(est, ["era", "RIAGENDR"])
    return out.select(
        "era",
        era_label("era").alias("era_label"),
        lookup("RIAGENDR", presets.SEX_LABELS).alias("sex"),
        "n", "prevalence", "se", "ci_low", "ci_high",
    )


def survey_prevalence_by_sex(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Design-based prevalence per era and sex, each cell its own design (n > 50)."""
    out = survey_prevalence_by_sex_from(cohort_k(spark, data_dir))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/survey_prevalence_by_sex", ["era", "sex"])
    return out


def survey_prevalence_by_race_from(k: DataFrame) -> DataFrame:
    eras = presets.ERAS[1:]
    cells = study.listed_eras(k, eras=eras).filter(F.col("RIDRETH1").isin(*presets.RACE_LABELS.keys()))
    est = survey_means(study.full_design(cells), "chd_composite", design_by=["era", "RIDRETH1"])
    est = est.filter(F.col("n") > presets.MIN_RACE_CELL_ROWS)
    out = _percent(est, ["era", "RIDRETH1"])
    return out.select(
        "era",
        era_label("era").alias("era_label"),
        lookup("RIDRETH1", presets.RACE_LABELS).alias("race_ethnicity"),
        "n", "prevalence", "se", "ci_low", "ci_high",
    )


def survey_prevalence_by_race(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Design-based prevalence per era (after the legacy wave) and race group, own design per cell (n > 30)."""
    out = survey_prevalence_by_race_from(cohort_k(spark, data_dir))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/survey_prevalence_by_race", ["era", "race_ethnicity"])
    return out


def survey_domain_prevalence_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per era and sex as true domains of the pooled design (no size limit)."""
    k = cohort_k(spark, data_dir)
    est = survey_means(study.full_design(k), "chd_composite", by=["era", "RIAGENDR"])
    est = study.listed_eras(est).filter(F.col("RIAGENDR").isin(*presets.SEX_LABELS.keys()) & (F.col("n") > 0))
    out = _percent(est, ["era", "RIAGENDR"])
    return out.select(
        "era", lookup("RIAGENDR", presets.SEX_LABELS).alias("sex"), "n", "prevalence", "se", "ci_low", "ci_high"
    )


def survey_prevalence_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude prevalence per cycle as domains of the pooled design."""
    k = cohort_k(spark, data_dir)
    est = survey_means(study.full_design(k), "chd_composite", by=["cycle", "era"])
    return _percent(est.filter(F.col("n") > 0), ["cycle", "era"])


def overall_prevalence_from(k: DataFrame, weight: str = "WTMEC2YR") -> DataFrame:
    est = survey_means(study.full_design(k, weight), "chd_composite")
    # A global aggregate gives its one row for an empty cohort too.
    one = est.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"), F.max("mean").alias("mean"), F.max("se").alias("se"))
    return _percent(one, [])


def overall_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled design-based prevalence over the whole full-period cohort."""
    return overall_prevalence_from(cohort_k(spark, data_dir))


def overall_prevalence_pooled_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled prevalence with weights divided by the pooled-cycle count of four-cycle eras."""
    k = cohort_k(spark, data_dir).withColumn("pooled_weight", pooled_weight_column("WTMEC2YR"))
    return overall_prevalence_from(k, "pooled_weight")


def design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strata, PSUs, lonely strata, weight total and degrees of freedom per era and overall.

    Reduced to PSU totals in one pass; the counts then work on those totals.
    """
    k = cohort_k(spark, data_dir)
    # Each row counts for its era and for ALL: one pass, then PSU and stratum counts on totals.
    both = k.select(F.explode(F.array(F.col("era"), F.lit("ALL"))).alias("era"), "SDMVSTRA", "SDMVPSU", "WTMEC2YR")
    psus = both.groupBy("era", "SDMVSTRA", "SDMVPSU").agg(F.count(F.lit(1)).alias("n"), F.sum("WTMEC2YR").alias("sw"))
    strata = psus.groupBy("era", "SDMVSTRA").agg(
        F.count(F.col("SDMVPSU")).alias("n_psu_h"), F.sum("n").alias("n"), F.sum("sw").alias("sw")
    )
    known = F.col("SDMVSTRA").isNotNull()
    out = strata.groupBy("era").agg(
        F.sum("n").alias("n"),
        F.count_if(known).alias("n_strata"),
        F.sum(F.when(known, F.col("n_psu_h"))).alias("n_psu"),
        F.count_if(known & (F.col("n_psu_h") == 1)).alias("n_lonely_strata"),
        F.sum("sw").alias("sum_weight"),
    )
    return out.select(
        "era",
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("n_strata"), F.lit(0)).cast("bigint").alias("n_strata"),
        F.coalesce(F.col("n_psu"), F.lit(0)).cast("bigint").alias("n_psu"),
        F.coalesce(F.col("n_lonely_strata"), F.lit(0)).cast("bigint").alias("n_lonely_strata"),
        "sum_weight",
        (F.coalesce(F.col("n_psu"), F.lit(0)) - F.coalesce(F.col("n_strata"), F.lit(0))).cast("bigint").alias("df"),
    )


def design_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design effect of crude prevalence per era: design variance over binomial variance."""
    rep = survey_prevalence_by_era(spark, data_dir)
    p = F.col("prevalence") / 100
    se_b = F.sqrt(F.try_divide(p * (1 - p), F.col("n")))
    return rep.select(
        "era",
        "n",
        p.alias("p"),
        (F.col("se") / 100).alias("se_design"),
        se_b.alias("se_binomial"),
        F.when(se_b != 0, F.pow(F.col("se") / 100, 2) / F.pow(se_b, 2)).alias("deff"),
    )


def weighted_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of each age band per era against the standard population share."""
    k = study.with_bands(cohort_k(spark, data_dir), "RIDAGEYR", open_top=True)
    cells = k.groupBy("era", "age_band").agg(F.count(F.lit(1)).alias("n"), F.sum("WTMEC2YR").alias("sw"))
    return cells.filter(F.col("age_band").isNotNull()).select(
        "era",
        "age_band",
        F.col("n").cast("bigint").alias("n"),
        (F.col("sw") / F.sum("sw").over(Window.partitionBy("era"))).alias("weighted_share"),
        (standard_weight("age_band") / presets.STANDARD_POPULATION_TOTAL).alias("standard_share"),
    )


MEASURES = ["sbp_mean", "dbp_mean", "bmi", "tchol", "hba1c"]


def survey_means_of_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design-based means of blood pressure, BMI, cholesterol and HbA1c per era among adults.

    Measures are stacked into (measure, value) so one aggregation serves all
    five; each (era, measure) is a domain of the pooled adult design.
    """
    persons = study.continuous_persons(spark, data_dir, study.MEASURED)
    d = persons.filter((F.col("age") >= 20) & (F.col("weight_exam") > 0))
    stacked = d.select(
        "era",
        "strata",
        "psu",
        "weight_exam",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])),
    )
    est = survey_means(SurveyDesign(stacked, "strata", "psu", "weight_exam"), "value", by=["era", "measure"])
    return est.filter(F.col("n") > 0).select("era", "measure", "n", "mean", "se")


RISK_FACTORS = ["hypertension", "diabetes", "hyperlipidemia", "obesity", "current_smoker"]


def risk_factor_columns() -> dict[str, Column]:
    """Each risk factor as 1, 0 or NULL, from the harmonized columns."""
    current = F.when(F.col("smoking_status") == 1, F.lit(1.0)).when(F.col("smoking_status").isin(2, 3), F.lit(0.0))
    return {name: current if name == "current_smoker" else F.col(name) for name in RISK_FACTORS}


def survey_risk_factor_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design-based prevalence of risk factors among adult cases per era (domains of the adult design)."""
    harm = study.harmonized(spark, data_dir)
    d = harm.filter(cohort_condition("age", "chd_composite", "weight_exam"))
    case = F.col("chd_composite") == 1
    stacked = d.select(
        "era",
        "strata",
        "psu",
        "weight_exam",
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("factor"), F.when(case, c).alias("value")) for n, c in risk_factor_columns().items()])
        ),
    )
    est = survey_means(SurveyDesign(stacked, "strata", "psu", "weight_exam"), "value", by=["era", "factor"])
    return est.select(
        "era",
        "factor",
        "n",
        F.when(F.col("n") > 0, F.col("mean") * 100).alias("prevalence"),
        F.when(F.col("n") > 0, F.col("se") * 100).alias("se"),
    )


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

_K = "WITH " + study.FULL_PERIOD_SQL
_ERA_LABEL = study.label_sql("era", presets.ERA_LABELS)
_SEX = study.label_sql("RIAGENDR", presets.SEX_LABELS)
_RACE = study.label_sql("RIDRETH1", presets.RACE_LABELS)
_ZS = repr(presets.Z95)


def _pct(keys: str, z: str = _ZS) -> str:
    return f"""SELECT {keys}, n, 100 * mean AS prevalence, 100 * se AS se,
  100 * mean - {z} * 100 * se AS ci_low, 100 * mean + {z} * 100 * se AS ci_high FROM est"""


SURVEY_PREVALENCE_BY_ERA_SQL = _K + """,
rows AS (SELECT era, SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w, chd_composite AS y FROM k),""" + study.design_se_sql(
    "rows", "y", "w", [], ["era"]
) + f"""
SELECT era, {_ERA_LABEL} AS era_label, n, 100 * mean AS prevalence, 100 * se AS se,
  100 * mean - {_ZS} * 100 * se AS ci_low, 100 * mean + {_ZS} * 100 * se AS ci_high
FROM est WHERE era IN ({study.LISTED_ERAS_SQL})"""

_ERA_BANDS = _K + f""",
rows AS (
  SELECT era, {study.age_band_sql('RIDAGEYR', open_top=True)} AS age_band, SDMVSTRA AS h, SDMVPSU AS j,
    WTMEC2YR AS w, chd_composite AS y
  FROM k WHERE era IN ({study.LISTED_ERAS_SQL})
),
era_n AS (SELECT era, count(*) AS era_n FROM rows GROUP BY era),""" + study.design_se_sql(
    "rows", "y", "w", ["era"], ["age_band"]
) + f""",
bands AS (
  SELECT e.*, n2.era_n,
    {study.std_weight_sql('e.age_band')} / sum({study.std_weight_sql('e.age_band')}) OVER (PARTITION BY e.era) AS std_weight
  FROM est e JOIN era_n n2 ON e.era = n2.era
  WHERE e.age_band IS NOT NULL AND n2.era_n > {presets.MIN_STANDARDIZED_ERA_ROWS}
)"""

SURVEY_AGE_SPECIFIC_PREVALENCE_SQL = _ERA_BANDS + """
SELECT era, age_band, n, 100 * mean AS prevalence, 100 * se AS se, std_weight FROM bands"""

SURVEY_AGE_STANDARDIZED_BY_ERA_SQL = _ERA_BANDS + f""",
agg AS (
  SELECT era, CAST(max(era_n) AS BIGINT) AS n, sum(std_weight * mean) AS p,
    sqrt(sum(std_weight * std_weight * se * se)) AS s
  FROM bands GROUP BY era
)
SELECT era, {_ERA_LABEL} AS era_label, n, 100 * p AS prevalence_age_std, 100 * s AS se,
  100 * p - 1.96 * 100 * s AS ci_low, 100 * p + 1.96 * 100 * s AS ci_high
FROM agg"""


def _own_design_sql(code: str, codes: str, eras: list[str], limit: int, label: str, name: str) -> str:
    era_list = ", ".join(f"'{e}'" for e in eras)
    return _K + f""",
rows AS (
  SELECT era, {code}, SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w, chd_composite AS y
  FROM k WHERE era IN ({era_list}) AND {code} IN ({codes})
),""" + study.design_se_sql("rows", "y", "w", ["era", code], []) + f"""
SELECT era, {_ERA_LABEL} AS era_label, {label} AS {name}, n, 100 * mean AS prevalence, 100 * se AS se,
  100 * mean - {_ZS} * 100 * se AS ci_low, 100 * mean + {_ZS} * 100 * se AS ci_high
FROM est WHERE n > {limit}"""


SURVEY_PREVALENCE_BY_SEX_SQL = _own_design_sql("RIAGENDR", "1, 2", presets.ERAS, presets.MIN_SEX_CELL_ROWS, _SEX, "sex")
SURVEY_PREVALENCE_BY_RACE_SQL = _own_design_sql(
    "RIDRETH1", "1, 2, 3, 4, 5", presets.ERAS[1:], presets.MIN_RACE_CELL_ROWS, _RACE, "race_ethnicity"
)

SURVEY_DOMAIN_PREVALENCE_BY_SEX_SQL = _K + """,
rows AS (SELECT era, RIAGENDR, SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w, chd_composite AS y FROM k),""" + study.design_se_sql(
    "rows", "y", "w", [], ["era", "RIAGENDR"]
) + f"""
SELECT era, {_SEX} AS sex, n, 100 * mean AS prevalence, 100 * se AS se,
  100 * mean - {_ZS} * 100 * se AS ci_low, 100 * mean + {_ZS} * 100 * se AS ci_high
FROM est WHERE era IN ({study.LISTED_ERAS_SQL}) AND RIAGENDR IN (1, 2) AND n > 0"""

SURVEY_PREVALENCE_BY_CYCLE_SQL = _K + """,
rows AS (SELECT cycle, era, SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w, chd_composite AS y FROM k),""" + study.design_se_sql(
    "rows", "y", "w", [], ["cycle", "era"]
) + "\n" + _pct("cycle, era") + " WHERE n > 0"

OVERALL_PREVALENCE_SQL = _K + """,
rows AS (SELECT SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w, chd_composite AS y FROM k),""" + study.design_se_sql(
    "rows", "y", "w", [], []
) + f"""
SELECT n, 100 * mean AS prevalence, 100 * se AS se,
  100 * mean - {_ZS} * 100 * se AS ci_low, 100 * mean + {_ZS} * 100 * se AS ci_high FROM est"""

OVERALL_PREVALENCE_POOLED_WEIGHTS_SQL = _K + """,
rows AS (
  SELECT SDMVSTRA AS h, SDMVPSU AS j, chd_composite AS y,
    WTMEC2YR / CASE WHEN era IN ('Era2_1999-2006', 'Era3_2007-2014') THEN 4 ELSE 1 END AS w
  FROM k
),""" + study.design_se_sql("rows", "y", "w", [], []) + f"""
SELECT n, 100 * mean AS prevalence, 100 * se AS se,
  100 * mean - {_ZS} * 100 * se AS ci_low, 100 * mean + {_ZS} * 100 * se AS ci_high FROM est"""

DESIGN_SUMMARY_SQL = _K + """,
kk AS (SELECT era, SDMVSTRA, SDMVPSU, WTMEC2YR FROM k UNION ALL SELECT 'ALL', SDMVSTRA, SDMVPSU, WTMEC2YR FROM k),
strata AS (
  SELECT era, SDMVSTRA, count(DISTINCT SDMVPSU) AS np FROM kk WHERE SDMVSTRA IS NOT NULL GROUP BY era, SDMVSTRA
),
s AS (
  SELECT era, count(*) AS n_strata, sum(np) AS n_psu, count(*) FILTER (WHERE np = 1) AS n_lonely FROM strata GROUP BY era
),
t AS (SELECT era, count(*) AS n, sum(WTMEC2YR) AS sum_weight FROM kk GROUP BY era)
SELECT t.era, CAST(t.n AS BIGINT) AS n, CAST(coalesce(n_strata, 0) AS BIGINT) AS n_strata,
  CAST(coalesce(n_psu, 0) AS BIGINT) AS n_psu, CAST(coalesce(n_lonely, 0) AS BIGINT) AS n_lonely_strata,
  sum_weight, CAST(coalesce(n_psu, 0) - coalesce(n_strata, 0) AS BIGINT) AS df
FROM t LEFT JOIN s ON t.era = s.era"""

DESIGN_EFFECTS_SQL = _K + """,
rows AS (SELECT era, SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w, chd_composite AS y FROM k),""" + study.design_se_sql(
    "rows", "y", "w", [], ["era"]
) + f"""
SELECT era, n, mean AS p, se AS se_design, sqrt(mean * (1 - mean) / n) AS se_binomial,
  CASE WHEN sqrt(mean * (1 - mean) / n) <> 0 THEN (se * se) / (mean * (1 - mean) / n) END AS deff
FROM est WHERE era IN ({study.LISTED_ERAS_SQL})"""

WEIGHTED_AGE_DISTRIBUTION_SQL = _K + f""",
cells AS (
  SELECT era, {study.age_band_sql('RIDAGEYR', open_top=True)} AS age_band, count(*) AS n, sum(WTMEC2YR) AS sw
  FROM k GROUP BY ALL
)
SELECT era, age_band, CAST(n AS BIGINT) AS n, sw / sum(sw) OVER (PARTITION BY era) AS weighted_share,
  {study.std_weight_sql('age_band')} / {presets.STANDARD_POPULATION_TOTAL} AS standard_share
FROM cells WHERE age_band IS NOT NULL"""

SURVEY_MEANS_OF_MEASURES_SQL = "WITH " + study.HARMONIZED_PERSONS_SQL + """,
d AS (SELECT * FROM persons WHERE age >= 20 AND weight_exam > 0),
rows AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT era, '{m}' AS measure, strata AS h, psu AS j, weight_exam AS w, {m} AS y FROM d" for m in MEASURES
) + "\n)," + study.design_se_sql("rows", "y", "w", [], ["era", "measure"]) + """
SELECT era, measure, n, mean, se FROM est WHERE n > 0"""

_RISK_SQL_VALUES = {
    "hypertension": "hypertension",
    "diabetes": "diabetes",
    "hyperlipidemia": "hyperlipidemia",
    "obesity": "obesity",
    "current_smoker": "CASE WHEN smoking_status = 1 THEN 1.0 WHEN smoking_status IN (2, 3) THEN 0.0 END",
}

SURVEY_RISK_FACTOR_PREVALENCE_SQL = "WITH " + study.HARMONIZED_SQL + """,
d AS (SELECT * FROM harmonized WHERE age >= 20 AND chd_composite IS NOT NULL AND weight_exam > 0),
rows AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT era, '{f}' AS factor, strata AS h, psu AS j, weight_exam AS w,"
    f" CASE WHEN chd_composite = 1 THEN {v} END AS y FROM d"
    for f, v in _RISK_SQL_VALUES.items()
) + "\n)," + study.design_se_sql("rows", "y", "w", [], ["era", "factor"]) + """
SELECT era, factor, n, CASE WHEN n > 0 THEN 100 * mean END AS prevalence,
  CASE WHEN n > 0 THEN 100 * se END AS se FROM est"""

SURVEY_AGE_STANDARDIZED_BY_SEX_SQL = _K + f""",
rows AS (
  SELECT era, RIAGENDR, {study.age_band_sql('RIDAGEYR', open_top=True)} AS age_band, SDMVSTRA AS h, SDMVPSU AS j,
    WTMEC2YR AS w, chd_composite AS y
  FROM k WHERE era IN ({study.LISTED_ERAS_SQL}) AND RIAGENDR IN (1, 2)
),
cell_n AS (SELECT era, RIAGENDR, count(*) AS cell_n FROM rows GROUP BY ALL),""" + study.design_se_sql(
    "rows", "y", "w", ["era", "RIAGENDR"], ["age_band"]
) + f""",
bands AS (
  SELECT e.*, c.cell_n,
    {study.std_weight_sql('e.age_band')}
      / sum({study.std_weight_sql('e.age_band')}) OVER (PARTITION BY e.era, e.RIAGENDR) AS std_weight
  FROM est e JOIN cell_n c ON e.era = c.era AND e.RIAGENDR = c.RIAGENDR
  WHERE e.age_band IS NOT NULL AND c.cell_n > {presets.MIN_SEX_CELL_ROWS}
),
agg AS (
  SELECT era, RIAGENDR, CAST(max(cell_n) AS BIGINT) AS n, sum(std_weight * mean) AS p,
    sqrt(sum(std_weight * std_weight * se * se)) AS s
  FROM bands GROUP BY era, RIAGENDR
)
SELECT era, {_ERA_LABEL} AS era_label, {_SEX} AS sex, n, 100 * p AS prevalence_age_std, 100 * s AS se,
  100 * p - 1.96 * 100 * s AS ci_low, 100 * p + 1.96 * 100 * s AS ci_high
FROM agg"""

AGING_DECOMPOSITION_SQL = _K + f""",
band_sums AS (
  SELECT era, {study.age_band_sql('RIDAGEYR', True)} AS band, sum(WTMEC2YR) AS w, sum(WTMEC2YR * chd_composite) AS wy
  FROM k WHERE era IN ({study.LISTED_ERAS_SQL}) GROUP BY ALL
),
shares AS (
  SELECT era, band, w / sum(w) OVER (PARTITION BY era) AS c, wy / w AS p, sum(wy) OVER (PARTITION BY era) / sum(w) OVER (PARTITION BY era) AS crude
  FROM band_sums
),
pairs AS (
  SELECT e.era, e.crude, o.crude AS crude1, coalesce(a.c, 0) AS c2, coalesce(b.c, 0) AS c1, coalesce(a.p, b.p) AS p2, coalesce(b.p, a.p) AS p1
  FROM (SELECT DISTINCT era, crude FROM shares WHERE era <> '{presets.ERAS[0]}') e
  JOIN (SELECT DISTINCT crude FROM shares WHERE era = '{presets.ERAS[0]}') o ON true
  JOIN (SELECT DISTINCT band FROM shares) x ON true
  LEFT JOIN shares a ON a.era = e.era AND a.band = x.band
  LEFT JOIN shares b ON b.era = '{presets.ERAS[0]}' AND b.band = x.band
)
SELECT era, {study.label_sql('era', presets.ERA_LABELS)} AS era_label, 100 * crude AS prevalence, 100 * (crude - crude1) AS change,
  100 * sum((c2 - c1) * (p1 + p2) / 2) AS aging_part, 100 * sum((p2 - p1) * (c1 + c2) / 2) AS rate_part
FROM pairs GROUP BY era, crude, crude1"""
