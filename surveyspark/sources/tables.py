"""Scans of the raw survey tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyspark.session import size_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table; only the named columns reach the Parquet scan.

    A missing or unreadable table raises instead of being treated as empty.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def demo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics rows: one per person per release of a demographics file."""
    return read_table(spark, data_dir, "demo_records")


def exam_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component values in long form: one row per person, variable and release."""
    size_tasks(spark, table_path(data_dir, "exam_values"))
    return read_table(spark, data_dir, "exam_values")


def legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Latin-1 lines of the legacy fixed-width adult file."""
    return read_table(spark, data_dir, "legacy_lines")


def layout_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-layout programs as whole texts."""
    return read_table(spark, data_dir, "layout_programs")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched listing pages that link to data files."""
    return read_table(spark, data_dir, "listing_pages")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fetch attempt of a data file."""
    return read_table(spark, data_dir, "fetch_log")


def held_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the files held locally, with sizes."""
    return read_table(spark, data_dir, "held_files")


def file_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address of the file that holds each component of each cycle."""
    return read_table(spark, data_dir, "file_urls")


def transport_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched SAS transport files as raw bytes, one row per file."""
    return read_table(spark, data_dir, "transport_files")
