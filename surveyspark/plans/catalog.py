"""Catalog queries over fetched listing pages, the local file listing and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyspark import presets
from surveyspark.operators import catalog as C
from surveyspark.sources import tables


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_links(tables.listing_pages(spark, data_dir))


def select_links(spark: SparkSession, data_dir: str, host: str = presets.DEFAULT_HOST) -> DataFrame:
    return C.select_links(extract_links(spark, data_dir), host)


def dedupe_links(spark: SparkSession, data_dir: str, host: str = presets.DEFAULT_HOST) -> DataFrame:
    return C.dedupe_links(select_links(spark, data_dir, host))


def plan_downloads(spark: SparkSession, data_dir: str, host: str = presets.DEFAULT_HOST) -> DataFrame:
    return C.plan_downloads(dedupe_links(spark, data_dir, host), tables.held_files(spark, data_dir))


def reconcile_catalog(spark: SparkSession, data_dir: str, host: str = presets.DEFAULT_HOST) -> DataFrame:
    return C.reconcile_catalog(dedupe_links(spark, data_dir, host), tables.held_files(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_payloads(tables.fetch_log(spark, data_dir))


def accept_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.accept_fetches(tables.fetch_log(spark, data_dir))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.build_manifest(tables.file_urls(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    return C.pending_files(build_manifest(spark, data_dir), tables.held_files(spark, data_dir), min_bytes)


def discover_component_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.discover_component_files(tables.held_files(spark, data_dir))
