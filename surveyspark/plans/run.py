"""Whole-study runs: every harmonized table and report, in data-dependency order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.operators import harmonize as H
from surveyspark.plans import design_reports as DR
from surveyspark.plans import reports as RP
from surveyspark.plans import study
from surveyspark.plans import trends as TR
from surveyspark.session import materialize
from surveyspark.sources import tables
from surveyspark.sources.sinks import replace_table, write_report_csv

log = logging.getLogger(__name__)


def _two_decimals(c) -> F.Column:
    return F.format_string("%.2f", F.bround(c, 2))


def format_report_rows_from(by_era: DataFrame, by_sex: DataFrame, by_race: DataFrame) -> DataFrame:
    """Printable lines: '<era label>[ <subgroup>]: p% (95% CI: lo-hi%)' and n with separators."""

    def lines(df: DataFrame, report: str, subgroup) -> DataFrame:
        label = F.col("era_label") if subgroup is None else F.concat_ws(" ", F.col("era_label"), subgroup)
        line = F.concat(
            label, F.lit(": "), _two_decimals(F.col("prevalence")), F.lit("% (95% CI: "),
            _two_decimals(F.col("ci_low")), F.lit("-"), _two_decimals(F.col("ci_high")), F.lit("%)"),
        )
        return df.select(
            F.lit(report).alias("report"),
            "era",
            (subgroup if subgroup is not None else F.lit(None).cast("string")).alias("subgroup"),
            line.alias("line"),
            F.format_number(F.col("n"), 0).alias("n_text"),
        )

    return lines(by_era, "era", None).unionByName(lines(by_sex, "sex", F.col("sex"))).unionByName(
        lines(by_race, "race", F.col("race_ethnicity"))
    )


def format_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable lines of the era, sex and race reports; the cohort is computed once for all three."""
    k = materialize(DR.cohort_k(spark, data_dir))
    return format_report_rows_from(
        DR.survey_prevalence_by_era_from(k), DR.survey_prevalence_by_sex_from(k), DR.survey_prevalence_by_race_from(k)
    )


REPORT_ORDER = [
    "harmonize_continuous", "harmonize_legacy", "build_full_period",
    "prevalence_by_era", "risk_factors_by_era", "prevalence_by_sex", "prevalence_by_race",
    "survey_prevalence_by_era", "survey_age_standardized_by_era", "survey_prevalence_by_sex",
    "survey_prevalence_by_race", "trend_tests", "overall_prevalence",
]


def run_study(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the study from raw tables to every report and list each output with its row count.

    Inputs are read strictly (a missing table fails the run). The harmonized
    tables are written first and the reports read them back, so every report
    works from the stored tables; every output replaces earlier output whole.
    """
    out_dir = out_dir.rstrip("/")
    for name in ("demo_records", "exam_values", "legacy_lines", "layout_programs"):
        tables.read_table(spark, data_dir, name).schema  # fail early on unreadable inputs
    persons = replace_table(study.continuous_persons(spark, data_dir), f"{out_dir}/continuous_persons", ["cycle"])
    harm = replace_table(H.to_harmonized(persons), f"{out_dir}/harmonized", ["cycle"])
    legacy = replace_table(study.legacy(spark, data_dir), f"{out_dir}/legacy_harmonized")
    # The full-period stack runs only once both harmonized tables are stored.
    full = replace_table(study.full_period_from(legacy, persons), f"{out_dir}/full_period", ["cycle"])
    k = study.full_cohort(full)
    cohort = study.continuous_cohort(harm)
    reports = {
        "prevalence_by_era": RP.prevalence_by_era_from(RP.band_sums(RP.cohort_bands_from(harm))),
        "risk_factors_by_era": RP.risk_factors_by_era_from(cohort),
        "prevalence_by_sex": RP.subgroup_report_from(cohort, "sex", presets.SEX_LABELS),
        "prevalence_by_race": RP.subgroup_report_from(cohort, "race_eth", presets.RACE_LABELS),
        "survey_prevalence_by_era": DR.survey_prevalence_by_era_from(k),
        "survey_age_standardized_by_era": DR.survey_age_standardized_by_era_from(k),
        "survey_prevalence_by_sex": DR.survey_prevalence_by_sex_from(k),
        "survey_prevalence_by_race": DR.survey_prevalence_by_race_from(k),
        "trend_tests": TR.trend_tests_from(k),
        "overall_prevalence": DR.overall_prevalence_from(k),
    }
    counts = {
        "harmonize_continuous": harm.count(),
        "harmonize_legacy": legacy.count(),
        "build_full_period": full.count(),
    }
    for name, df in reports.items():
        path = f"{out_dir}/reports/{name}"
        counts[name] = write_report_csv(df, path).count()
    log.info("study outputs: %s", counts)
    return spark.createDataFrame([(n, int(counts[n])) for n in REPORT_ORDER], "output string, n_rows bigint")


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

def _format_report_rows_sql() -> str:
    def body(sql: str) -> str:
        return sql[len("WITH "):] if sql.startswith("WITH ") else sql

    fmt = "printf('%.2f', round_even({c}, 2))"

    def line(label: str) -> str:
        return (
            f"{label} || ': ' || {fmt.format(c='prevalence')} || '% (95% CI: ' || {fmt.format(c='ci_low')}"
            f" || '-' || {fmt.format(c='ci_high')} || '%)'"
        )

    era = DR.SURVEY_PREVALENCE_BY_ERA_SQL
    sex = DR.SURVEY_PREVALENCE_BY_SEX_SQL
    race = DR.SURVEY_PREVALENCE_BY_RACE_SQL
    return f"""
SELECT 'era' AS report, era, CAST(NULL AS VARCHAR) AS subgroup, {line('era_label')} AS line,
  format('{{:,}}', n) AS n_text FROM ({era}) t1
UNION ALL
SELECT 'sex', era, sex, {line("era_label || ' ' || sex")}, format('{{:,}}', n) FROM ({sex}) t2
UNION ALL
SELECT 'race', era, race_ethnicity, {line("era_label || ' ' || race_ethnicity")}, format('{{:,}}', n) FROM ({race}) t3"""


FORMAT_REPORT_ROWS_SQL = _format_report_rows_sql()
