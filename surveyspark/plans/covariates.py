"""Covariates of persons beyond the full-period table, and the reports that need them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import era_label, int_code, lookup
from surveyspark.operators.survey import survey_means
from surveyspark.plans import study
from surveyspark.plans.design_reports import band_estimates, standardized
from surveyspark.session import lasting_folder
from surveyspark.sources.sinks import replace_table, write_report_csv

COVARIATE_COLUMNS = ["cycle", "SEQN", "era", "education", "school_years", "race_detailed", "weight_interview", "smoking_status"]


def covariate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    full = study.full_period_with(spark, data_dir, study.SMOKING, COVARIATE_COLUMNS[3:])
    return full.withColumns({c: int_code(F.col(c).cast("double")) for c in ("education", "school_years", "race_detailed")}).select(*COVARIATE_COLUMNS)


def build_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write education, detailed race, interview weight and smoking of every person; returns the written table."""
    return replace_table(covariate_table(spark, data_dir), f"{lasting_folder(spark, 'covariates', data_dir)}/covariates", ["cycle"])


def smoking_full_period(spark: SparkSession, data_dir: str) -> DataFrame:
    full = study.full_period_with(spark, data_dir, study.SMOKING, ["smoking_status"])
    adults = full.where("RIDAGEYR >= 20 AND WTMEC2YR > 0 AND smoking_status IS NOT NULL")
    answers = F.array(*[F.struct(F.lit(name).alias("status"), (F.col("smoking_status") == code).cast("double").alias("y")) for code, name in presets.SMOKING_LABELS.items()])
    stacked = adults.select("era", "SDMVSTRA", "SDMVPSU", "WTMEC2YR", F.inline(answers))
    est = study.listed_eras(survey_means(study.full_design(stacked), "y", by=["era", "status"]))
    share, se = F.col("mean") * 100, F.col("se") * 100
    return est.select(
        "era", era_label("era").alias("era_label"), F.col("status").alias("smoking_status"), F.col("n_cases").alias("n"),
        share.alias("share"), se.alias("se"), (share - presets.Z95 * se).alias("ci_low"), (share + presets.Z95 * se).alias("ci_high"),
    )


def survey_smoking_full_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design-based shares of current, former and never smokers in every era, written as a report."""
    path = f"{lasting_folder(spark, 'reports', data_dir)}/survey_smoking_full_period"
    return write_report_csv(smoking_full_period(spark, data_dir), path, ["era", "smoking_status"])


def income_group(ratio: str) -> Column:
    """Below or above poverty by the ratio of income to the poverty line; NULL when it is unknown."""
    return F.when(F.col(ratio) < 1, "below_poverty").when((F.col(ratio) >= 1) & (F.col(ratio) != presets.LEGACY_UNKNOWN_PIR), "above_poverty")


def level_of(name: str, codes: list[int]) -> Column:
    """A valid code in digits, else NULL."""
    return F.when(F.col(name).isin(codes), F.col(name).cast("int").cast("string"))


def in_groups(cohort: DataFrame, groups: dict[str, Column]) -> DataFrame:
    """One row per person and dimension whose level is known, as (dimension, level)."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), level.alias("level")) for name, level in groups.items()])
    return cohort.select("*", F.inline(pairs)).where("level IS NOT NULL")


def social_groups() -> dict[str, Column]:
    return {
        "education": level_of("education", presets.EDUCATION_CODES),
        "race_detailed": level_of("race_detailed", presets.RACE_DETAILED_CODES),
        "income": income_group("INDFMPIR"),
    }


def prevalence_by_social_group(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["era", "dimension", "level"]
    cohort = study.full_cohort(study.full_period_with(spark, data_dir, study.OUTCOME, ["education", "race_detailed"]))
    cells = in_groups(study.listed_eras(cohort, eras=presets.ERAS[1:]), social_groups())
    crude = survey_means(study.full_design(cells), "chd_composite", design_by=keys).select(
        *keys, (F.col("mean") * 100).alias("prevalence"), (F.col("se") * 100).alias("se")
    )
    by_age = standardized(band_estimates(cells, keys, presets.MIN_SUBGROUP_ROWS), keys).withColumnRenamed("se", "se_age_std")
    return by_age.join(crude, keys).select(
        "era", era_label("era").alias("era_label"), "dimension", "level", "n", "prevalence", "se", "prevalence_age_std", "se_age_std", "ci_low", "ci_high"
    )


def survey_prevalence_by_social_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crude and age-standardized prevalence per era by education, detailed race and income, written as a report."""
    path = f"{lasting_folder(spark, 'reports', data_dir)}/survey_prevalence_by_social_group"
    return write_report_csv(prevalence_by_social_group(spark, data_dir), path, ["era", "dimension", "level"])


def prevalence_by_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["definition", "era"]
    full = study.full_period_with(spark, data_dir, study.OUTCOME, study.OUTCOME)
    outcomes = {name: lookup(F.col(name).cast("int"), {1: 1.0, 2: 0.0}) for name in study.OUTCOME} | {"composite": F.col("chd_composite")}
    pairs = F.array(*[F.struct(F.lit(name).alias("definition"), y.alias("y")) for name, y in outcomes.items()])
    rows = study.listed_eras(full).where("RIDAGEYR >= 20 AND WTMEC2YR > 0").select("*", F.inline(pairs)).where("y IS NOT NULL")
    out = standardized(band_estimates(rows, keys, presets.MIN_STANDARDIZED_ERA_ROWS, "y"), keys)
    return out.select("definition", "era", era_label("era").alias("era_label"), "n", "n_cases", "prevalence_age_std", "se", "ci_low", "ci_high")


def outcome_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-standardized table for each single outcome beside the composite one, written as a report."""
    path = f"{lasting_folder(spark, 'reports', data_dir)}/outcome_sensitivity"
    return write_report_csv(prevalence_by_definition(spark, data_dir), path, ["definition", "era"])


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

_WITH_SMOKING = "WITH " + study.FULL_PERIOD_SQL + """,
covariates AS (
  SELECT cycle, SEQN, era, RIDAGEYR AS age, WTMEC2YR AS w, SDMVSTRA AS h, SDMVPSU AS j,
    NULL AS education, HFA8R AS school_years, NULL AS race_detailed, CAST(NULL AS DOUBLE) AS weight_interview,
    CASE WHEN HAR1 = 2 THEN 3.0 WHEN HAR1 = 1 AND HAR3 = 1 THEN 1.0 WHEN HAR1 = 1 AND HAR3 = 2 THEN 2.0 END AS smoking_status
  FROM legacy JOIN (SELECT SEQN, HFA8R, HAR1, HAR3 FROM legacy_first) USING (SEQN)
  UNION ALL
  SELECT cycle, SEQN, era, age, weight_exam, strata, psu, education, NULL, race_detailed, weight_interview, smoking_status
  FROM persons
)"""

BUILD_COVARIATES_SQL = _WITH_SMOKING + "\nSELECT " + ", ".join(COVARIATE_COLUMNS) + " FROM covariates"

SURVEY_SMOKING_FULL_PERIOD_SQL = _WITH_SMOKING + """,
rows AS (
  SELECT c.*, s.status, CASE WHEN c.smoking_status = s.code THEN 1.0 ELSE 0.0 END AS y
  FROM covariates c, (VALUES (1, 'current'), (2, 'former'), (3, 'never')) s(code, status)
  WHERE age >= 20 AND w > 0 AND smoking_status IS NOT NULL
),
counts AS (SELECT era, status, CAST(sum(y) AS BIGINT) AS with_status FROM rows GROUP BY ALL),""" + study.design_se_sql(
    "rows", "y", "w", [], ["era", "status"]
) + f"""
SELECT era, {study.label_sql('era', presets.ERA_LABELS)} AS era_label, status AS smoking_status, with_status AS n, 100 * mean AS share, 100 * se AS se,
  100 * mean - {presets.Z95} * 100 * se AS ci_low, 100 * mean + {presets.Z95} * 100 * se AS ci_high
FROM est JOIN counts USING (era, status) WHERE era IN ({study.LISTED_ERAS_SQL})"""


def _standardized_sql(keys: list[str], least: int) -> str:
    """CTEs `crude` and `std` per cell, over CTE `rows` with the keys, age_band, h, j, w and y."""
    by, weight = ", ".join(keys), study.std_weight_sql("age_band")
    domains = study.design_se_sql("rows", "y", "w", keys, ["age_band"])
    return f"""
crude AS (SELECT {by}, count(*) AS n, CAST(sum(y) AS BIGINT) AS n_cases, 100 * sum(w * y) / sum(w) AS prevalence FROM rows GROUP BY {by}),{domains},
bands AS (SELECT *, {weight} / sum({weight}) OVER (PARTITION BY {by}) AS s FROM est WHERE age_band IS NOT NULL),
std AS (
  SELECT {by}, c.n, c.n_cases, c.prevalence, 100 * sum(s * mean) AS p, 100 * sqrt(sum(s * s * se * se)) AS e
  FROM bands JOIN crude c USING ({by}) WHERE c.n > {least} GROUP BY ALL
)"""


OUTCOME_SENSITIVITY_SQL = "WITH " + study.FULL_PERIOD_SQL + f""",
single AS (
  SELECT l.*, HAD1 AS chd, HAD2 AS angina, HAD3 AS mi FROM legacy l JOIN (SELECT SEQN, HAD1, HAD2, HAD3 FROM legacy_first) USING (SEQN)
  UNION ALL BY NAME
  SELECT era, age AS RIDAGEYR, weight_exam AS WTMEC2YR, strata AS SDMVSTRA, psu AS SDMVPSU, chd_composite, chd, angina, mi FROM persons
),
rows AS (
  SELECT * FROM (
    SELECT d.definition, era, {study.age_band_sql('RIDAGEYR', open_top=True)} AS age_band, SDMVSTRA AS h, SDMVPSU AS j, WTMEC2YR AS w,
      CASE d.definition WHEN 'composite' THEN chd_composite WHEN 'chd' THEN CASE chd WHEN 1 THEN 1.0 WHEN 2 THEN 0.0 END
        WHEN 'angina' THEN CASE angina WHEN 1 THEN 1.0 WHEN 2 THEN 0.0 END ELSE CASE mi WHEN 1 THEN 1.0 WHEN 2 THEN 0.0 END END AS y
    FROM single, (VALUES ('composite'), ('chd'), ('angina'), ('mi')) d(definition)
    WHERE RIDAGEYR >= 20 AND WTMEC2YR > 0 AND era IN ({study.LISTED_ERAS_SQL})
  ) WHERE y IS NOT NULL
),""" + _standardized_sql(["definition", "era"], presets.MIN_STANDARDIZED_ERA_ROWS) + f"""
SELECT definition, era, {study.label_sql('era', presets.ERA_LABELS)} AS era_label, n, n_cases, p AS prevalence_age_std, e AS se,
  p - 1.96 * e AS ci_low, p + 1.96 * e AS ci_high FROM std"""

SURVEY_PREVALENCE_BY_SOCIAL_GROUP_SQL = "WITH " + study.HARMONIZED_PERSONS_SQL + f""",
rows AS (
  SELECT * FROM (
    SELECT era, d.dimension, {study.age_band_sql('age', open_top=True)} AS age_band, strata AS h, psu AS j, weight_exam AS w, chd_composite AS y,
      CASE d.dimension WHEN 'education' THEN CASE WHEN education BETWEEN 1 AND 5 THEN CAST(CAST(education AS INTEGER) AS VARCHAR) END
        WHEN 'race_detailed' THEN CASE WHEN race_detailed IN (1, 2, 3, 4, 6, 7) THEN CAST(CAST(race_detailed AS INTEGER) AS VARCHAR) END
        ELSE CASE WHEN pir < 1 THEN 'below_poverty' WHEN pir >= 1 THEN 'above_poverty' END END AS level
    FROM persons, (VALUES ('education'), ('race_detailed'), ('income')) d(dimension)
    WHERE age >= 20 AND weight_exam > 0 AND chd_composite IS NOT NULL AND era IN ({study.LISTED_ERAS_SQL})
  ) WHERE level IS NOT NULL
),""" + _standardized_sql(["era", "dimension", "level"], presets.MIN_SUBGROUP_ROWS) + f""",
whole AS (SELECT * FROM (WITH {study.design_se_sql("rows", "y", "w", ["era", "dimension", "level"], [])} SELECT * FROM est))
SELECT era, {study.label_sql('era', presets.ERA_LABELS)} AS era_label, dimension, level, s.n, s.prevalence, 100 * whole.se AS se,
  p AS prevalence_age_std, e AS se_age_std, p - 1.96 * e AS ci_low, p + 1.96 * e AS ci_high
FROM std s JOIN whole USING (era, dimension, level)"""
