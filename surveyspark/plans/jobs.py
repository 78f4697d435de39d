"""Jobs that write outputs, as functions of (spark, data_dir).

Each job writes under the session's shared checkpoint root
(`spark.checkpoint.dir`) and returns the table it wrote, so the result is
computed once and survives the loss of executors. Every job keeps one lasting
folder per data folder, where each run replaces the tables of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyspark.plans import design_reports as DR
from surveyspark.plans import harmonization as HZ
from surveyspark.plans import incremental as INC
from surveyspark.plans import quality as QU
from surveyspark.plans import reports as RP
from surveyspark.plans import run as RUN
from surveyspark.plans import trends as TR
from surveyspark.session import lasting_folder
from surveyspark.sources import tables
from surveyspark.streaming import jobs as ST


def harmonize_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized table written partitioned by cycle; orphan component rows set aside."""
    return HZ.run_harmonize_continuous(spark, data_dir, lasting_folder(spark, "harmonize_continuous", data_dir))


def harmonize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return HZ.run_harmonize_legacy(spark, data_dir, lasting_folder(spark, "harmonize_legacy", data_dir))


def build_full_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return HZ.run_build_full_period(spark, data_dir, lasting_folder(spark, "build_full_period", data_dir))


def convert_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return HZ.run_convert_legacy(spark, data_dir, lasting_folder(spark, "convert_legacy", data_dir))


def validate_exam_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return QU.run_validate_exam_values(spark, data_dir, lasting_folder(spark, "validate_exam_values", data_dir))


def validate_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return QU.run_validate_legacy_lines(spark, data_dir, lasting_folder(spark, "validate_legacy_lines", data_dir))


def prevalence_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.prevalence_by_era(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def risk_factors_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.risk_factors_by_era(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def prevalence_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.prevalence_by_sex(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def prevalence_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.prevalence_by_race(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def survey_prevalence_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.survey_prevalence_by_era(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def survey_age_standardized_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.survey_age_standardized_by_era(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def survey_prevalence_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.survey_prevalence_by_sex(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def survey_prevalence_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.survey_prevalence_by_race(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trend_tests(spark, data_dir, lasting_folder(spark, "reports", data_dir))


def merge_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return INC.merge_new_releases_job(spark, data_dir, lasting_folder(spark, "person_table", data_dir))


def resume_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    return INC.resume_harmonization_job(spark, data_dir, lasting_folder(spark, "resume_harmonization", data_dir))


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return RUN.run_study(spark, data_dir, lasting_folder(spark, "study", data_dir))


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.stream_latest_values(spark, ST.table_stream(spark, data_dir, "exam_values"), lasting_folder(spark, "stream_latest_values", data_dir))


def stream_variable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.stream_variable_counts(spark, ST.table_stream(spark, data_dir, "exam_values"), lasting_folder(spark, "stream_variable_counts", data_dir))


def stream_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.stream_fetch_status(spark, ST.table_stream(spark, data_dir, "fetch_log"), lasting_folder(spark, "stream_fetch_status", data_dir))


def stream_latest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.stream_latest_demographics(
        spark, ST.table_stream(spark, data_dir, "demo_records"), lasting_folder(spark, "stream_latest_demographics", data_dir)
    )


def stream_quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.stream_quarantine_orphans(
        spark,
        ST.table_stream(spark, data_dir, "exam_values"),
        tables.demo_records(spark, data_dir),
        lasting_folder(spark, "stream_quarantine_orphans", data_dir),
    )
