"""Weighted prevalence reports with simple binomial intervals (proportions), and cohort counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import lookup, standard_weight
from surveyspark.operators import cohort as C
from surveyspark.operators.estimate import binomial_interval, prevalence_sums
from surveyspark.plans import study
from surveyspark.sources.sinks import write_report_csv


def _cohort_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_bands_from(study.harmonized(spark, data_dir, study.OUTCOME))


def cohort_bands_from(harm: DataFrame) -> DataFrame:
    """The continuous cohort with simple age bands ([80, 120) closed)."""
    return study.with_bands(study.continuous_cohort(harm), "age", open_top=False)


def band_sums(cohort: DataFrame) -> DataFrame:
    """One pass over the cohort: sums per (era, age band); bands roll up to eras."""
    return prevalence_sums(cohort, ["era", "age_band"], "chd_composite", "weight_exam")


def prevalence_by_era_from(bands: DataFrame) -> DataFrame:
    """Crude and standardized prevalence per era from band sums, in one aggregation."""
    s = standard_weight("age_band")
    qual = F.col("age_band").isNotNull() & (F.col("n") > presets.MIN_BAND_ROWS)
    era = bands.groupBy("era").agg(
        F.sum("n").cast("bigint").alias("n_total"),
        F.sum("n_cases").cast("bigint").alias("n_chd"),
        F.try_divide(F.sum("swy"), F.sum("sw")).alias("crude_prevalence"),
        F.try_divide(
            F.sum(F.when(qual, s * F.try_divide(F.col("swy"), F.col("sw")))), F.sum(F.when(qual, s))
        ).alias("age_std_prevalence"),
    )
    p = F.col("crude_prevalence")
    _, lo, hi = binomial_interval(p, F.col("n_total"))
    return era.select(
        "era", "n_total", "n_chd", "crude_prevalence",
        lo.alias("crude_ci_low"), hi.alias("crude_ci_high"), "age_std_prevalence",
    )


def prevalence_by_era(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Crude weighted prevalence with a binomial interval and age-standardized prevalence per era."""
    out = prevalence_by_era_from(band_sums(_cohort_bands(spark, data_dir)))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/prevalence_by_era", ["era"])
    return out


def age_specific_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted prevalence per era and age band for bands with more than 30 rows."""
    bands = band_sums(_cohort_bands(spark, data_dir))
    q = bands.filter(F.col("age_band").isNotNull() & (F.col("n") > presets.MIN_BAND_ROWS))
    s = standard_weight("age_band")
    return q.select(
        "era",
        "age_band",
        "n",
        "n_cases",
        F.try_divide(F.col("swy"), F.col("sw")).alias("prevalence"),
        (s / F.sum(s).over(Window.partitionBy("era"))).alias("std_weight"),
    )


RISK_FLAGS = ["hypertension", "diabetes", "hyperlipidemia", "obesity"]


def risk_factors_by_era(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Among cases of each era: weighted prevalence and count of four risk factors."""
    out = risk_factors_by_era_from(study.continuous_cohort(study.harmonized(spark, data_dir)))
    if report_dir:
        return write_report_csv(out, f"{report_dir}/risk_factors_by_era", ["era"])
    return out


def risk_factors_by_era_from(cohort: DataFrame) -> DataFrame:
    case = F.col("chd_composite") == 1
    w = F.col("weight_exam")
    aggs = [F.count_if(case).cast("bigint").alias("n_chd")]
    for f in RISK_FLAGS:
        ok = case & F.col(f).isNotNull()
        aggs.append(F.try_divide(F.sum(F.when(ok, w * F.col(f))), F.sum(F.when(ok, w))).alias(f"{f}_prev"))
        aggs.append(F.count_if(case & (F.col(f) == 1)).cast("bigint").alias(f"{f}_n"))
    return cohort.groupBy("era").agg(*aggs)


def _subgroup_report(spark: SparkSession, data_dir: str, code_col: str, labels: dict) -> DataFrame:
    return subgroup_report_from(study.continuous_cohort(study.harmonized(spark, data_dir, study.OUTCOME)), code_col, labels)


def subgroup_report_from(cohort: DataFrame, code_col: str, labels: dict) -> DataFrame:
    """Weighted prevalence per (era, code) for listed codes, cells over 50 rows."""
    sums = prevalence_sums(cohort.filter(F.col(code_col).isin(*labels.keys())), ["era", code_col], "chd_composite", "weight_exam")
    sums = C.suppress_small_cells(sums, "n", presets.MIN_SUBGROUP_ROWS)
    p = F.try_divide(F.col("swy"), F.col("sw"))
    _, lo, hi = binomial_interval(p, F.col("n"))
    return sums.select(
        "era",
        lookup(code_col, labels).alias("subgroup"),
        F.col("n").alias("n_total"),
        F.col("n_cases").alias("n_chd"),
        p.alias("prevalence"),
        lo.alias("ci_low"),
        hi.alias("ci_high"),
    )


def prevalence_by_sex(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Weighted prevalence per era and sex with a binomial interval (cells over 50 rows)."""
    out = _subgroup_report(spark, data_dir, "sex", presets.SEX_LABELS)
    if report_dir:
        return write_report_csv(out, f"{report_dir}/prevalence_by_sex", ["era", "subgroup"])
    return out


def prevalence_by_race(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Weighted prevalence per era and race/ethnicity with a binomial interval (cells over 50 rows)."""
    out = _subgroup_report(spark, data_dir, "race_eth", presets.RACE_LABELS)
    if report_dir:
        return write_report_csv(out, f"{report_dir}/prevalence_by_race", ["era", "subgroup"])
    return out


def smoking_status_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted distribution of current, former and never smoking per era among adults."""
    harm = study.harmonized(spark, data_dir, study.SMOKING)
    d = harm.filter(C.is_true(F.col("age") >= 20) & C.is_true(F.col("weight_exam") > 0) & F.col("smoking_status").isNotNull())
    cells = d.groupBy("era", "smoking_status").agg(F.count(F.lit(1)).alias("n"), F.sum("weight_exam").alias("sw"))
    return cells.select(
        "era",
        lookup(F.col("smoking_status").cast("int"), presets.SMOKING_LABELS).alias("smoking_status"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("sw") / F.sum("sw").over(Window.partitionBy("era"))).alias("weighted_share"),
    )


def sample_sizes_from(full: DataFrame) -> DataFrame:
    """Per era and in total in one aggregation (a rollup); listed eras without rows give 0."""
    in_k = C.cohort_condition("RIDAGEYR", "chd_composite", "WTMEC2YR")
    counts = full.rollup("era").agg(
        F.grouping("era").alias("_total"), F.count(F.lit(1)).alias("n"), F.count_if(in_k).alias("n_cohort")
    )
    counts = counts.select(
        F.when(F.col("_total") == 1, F.lit("TOTAL")).otherwise(F.col("era")).alias("era"), "n", "n_cohort"
    )
    spark = full.sparkSession
    known = spark.createDataFrame([(e,) for e in presets.ERAS], "era string")
    return known.join(counts, "era", "full").select(
        "era",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_cohort", F.lit(0)).cast("bigint").alias("n_cohort"),
    )


def sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the full-period table per era (every known era listed) and in total."""
    return sample_sizes_from(study.full_period(spark, data_dir))


def case_summary_from(full: DataFrame) -> DataFrame:
    known = F.col("chd_composite").isNotNull()
    return full.groupBy("cycle").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(known).cast("bigint").alias("n_known"),
        F.count_if(F.col("chd_composite") == 1).cast("bigint").alias("n_cases"),
    ).withColumn("case_share", F.try_divide(F.col("n_cases"), F.col("n_known")))


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted size, case count and case share of the outcome per cycle."""
    return case_summary_from(study.full_period(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cohort exclusion per cycle (all, age, outcome, weight)."""
    full = study.full_period(spark, data_dir)
    return C.cohort_attrition(full, ["cycle"], "RIDAGEYR", "chd_composite", "WTMEC2YR")


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

_COHORT_SQL = "WITH " + study.HARMONIZED_SQL + f""",
cohort AS (
  SELECT *, {study.age_band_sql('age', open_top=False)} AS age_band
  FROM harmonized WHERE age >= 20 AND chd_composite IS NOT NULL AND weight_exam > 0
)"""

PREVALENCE_BY_ERA_SQL = _COHORT_SQL + f""",
bands AS (
  SELECT era, age_band, count(*) AS n, sum(weight_exam) AS sw, sum(weight_exam * chd_composite) AS swy,
    count(*) FILTER (WHERE chd_composite = 1) AS nc
  FROM cohort GROUP BY era, age_band
),
crude AS (
  SELECT era, CAST(sum(n) AS BIGINT) AS n_total, CAST(sum(nc) AS BIGINT) AS n_chd, sum(swy) / sum(sw) AS p
  FROM bands GROUP BY era
),
std AS (
  SELECT era, sum({study.std_weight_sql('age_band')} * swy / sw) / sum({study.std_weight_sql('age_band')}) AS s
  FROM bands WHERE age_band IS NOT NULL AND n > 30 GROUP BY era
)
SELECT c.era, n_total, n_chd, p AS crude_prevalence,
  greatest(0, p - 1.96 * sqrt(p * (1 - p) / n_total)) AS crude_ci_low,
  least(1, p + 1.96 * sqrt(p * (1 - p) / n_total)) AS crude_ci_high,
  s.s AS age_std_prevalence
FROM crude c LEFT JOIN std s ON c.era = s.era"""

AGE_SPECIFIC_PREVALENCE_SQL = _COHORT_SQL + f""",
bands AS (
  SELECT era, age_band, CAST(count(*) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE chd_composite = 1) AS BIGINT) AS n_cases,
    sum(weight_exam * chd_composite) / sum(weight_exam) AS prevalence
  FROM cohort WHERE age_band IS NOT NULL GROUP BY era, age_band HAVING count(*) > 30
)
SELECT era, age_band, n, n_cases, prevalence,
  {study.std_weight_sql('age_band')} / sum({study.std_weight_sql('age_band')}) OVER (PARTITION BY era) AS std_weight
FROM bands"""

RISK_FACTORS_BY_ERA_SQL = _COHORT_SQL + "\nSELECT era, CAST(count(*) FILTER (WHERE chd_composite = 1) AS BIGINT) AS n_chd,\n" + ",\n".join(
    f"  sum(weight_exam * {f}) FILTER (WHERE chd_composite = 1 AND {f} IS NOT NULL)"
    f" / sum(weight_exam) FILTER (WHERE chd_composite = 1 AND {f} IS NOT NULL) AS {f}_prev,\n"
    f"  CAST(count(*) FILTER (WHERE chd_composite = 1 AND {f} = 1) AS BIGINT) AS {f}_n"
    for f in RISK_FLAGS
) + "\nFROM cohort GROUP BY era"


def _subgroup_sql(code: str, labels: dict) -> str:
    codes = ", ".join(str(k) for k in labels)
    return _COHORT_SQL + f""",
cells AS (
  SELECT era, {code} AS code, count(*) AS n, count(*) FILTER (WHERE chd_composite = 1) AS nc,
    sum(weight_exam * chd_composite) / sum(weight_exam) AS p
  FROM cohort WHERE {code} IN ({codes}) GROUP BY era, {code} HAVING count(*) > 50
)
SELECT era, {study.label_sql('code', labels)} AS subgroup, CAST(n AS BIGINT) AS n_total, CAST(nc AS BIGINT) AS n_chd,
  p AS prevalence, greatest(0, p - 1.96 * sqrt(p * (1 - p) / n)) AS ci_low,
  least(1, p + 1.96 * sqrt(p * (1 - p) / n)) AS ci_high
FROM cells"""


PREVALENCE_BY_SEX_SQL = _subgroup_sql("sex", presets.SEX_LABELS)
PREVALENCE_BY_RACE_SQL = _subgroup_sql("race_eth", presets.RACE_LABELS)

SMOKING_STATUS_BY_ERA_SQL = "WITH " + study.HARMONIZED_SQL + f""",
cells AS (
  SELECT era, smoking_status, count(*) AS n, sum(weight_exam) AS sw
  FROM harmonized WHERE age >= 20 AND weight_exam > 0 AND smoking_status IS NOT NULL
  GROUP BY era, smoking_status
)
SELECT era, {study.label_sql('CAST(smoking_status AS INTEGER)', presets.SMOKING_LABELS)} AS smoking_status,
  CAST(n AS BIGINT) AS n, sw / sum(sw) OVER (PARTITION BY era) AS weighted_share
FROM cells"""

_ERA_LIST_SQL = " UNION ALL ".join(f"SELECT '{e}' AS era" for e in presets.ERAS)

SAMPLE_SIZES_SQL = "WITH " + study.FULL_PERIOD_SQL + f""",
counts AS (
  SELECT era, count(*) AS n,
    count(*) FILTER (WHERE RIDAGEYR >= 20 AND chd_composite IS NOT NULL AND WTMEC2YR > 0) AS n_cohort
  FROM full_period GROUP BY era
),
known AS ({_ERA_LIST_SQL})
SELECT coalesce(k.era, c.era) AS era, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
  CAST(coalesce(c.n_cohort, 0) AS BIGINT) AS n_cohort
FROM known k FULL JOIN counts c ON k.era = c.era
UNION ALL
SELECT 'TOTAL', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(coalesce(sum(n_cohort), 0) AS BIGINT) FROM counts"""

CASE_SUMMARY_SQL = "WITH " + study.FULL_PERIOD_SQL + """
SELECT cycle, CAST(count(*) AS BIGINT) AS n, CAST(count(chd_composite) AS BIGINT) AS n_known,
  CAST(count(*) FILTER (WHERE chd_composite = 1) AS BIGINT) AS n_cases,
  CASE WHEN count(chd_composite) > 0 THEN count(*) FILTER (WHERE chd_composite = 1) / count(chd_composite) END AS case_share
FROM full_period GROUP BY cycle"""

COHORT_ATTRITION_SQL = "WITH " + study.FULL_PERIOD_SQL + """,
c AS (
  SELECT cycle, count(*) AS s0,
    count(*) FILTER (WHERE RIDAGEYR >= 20) AS s1,
    count(*) FILTER (WHERE RIDAGEYR >= 20 AND chd_composite IS NOT NULL) AS s2,
    count(*) FILTER (WHERE RIDAGEYR >= 20 AND chd_composite IS NOT NULL AND WTMEC2YR > 0) AS s3
  FROM full_period GROUP BY cycle
)
SELECT cycle, 0 AS step, 'all' AS step_name, CAST(s0 AS BIGINT) AS n_left, CAST(0 AS BIGINT) AS n_dropped FROM c
UNION ALL SELECT cycle, 1, 'age', s1, s0 - s1 FROM c
UNION ALL SELECT cycle, 2, 'outcome', s2, s1 - s2 FROM c
UNION ALL SELECT cycle, 3, 'weight', s3, s2 - s3 FROM c"""
