"""Tables and reports at a fixed place, which each write replaces as a whole and at once.

A place holds a folder for every version written and a log of small numbered files. The newest log entry
names the version in force, so a reader sees the old version until the new one is complete, and a stopped
write changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveyspark.session import list_names, put_text_file, read_text_file


def current_state(spark: SparkSession, place: str) -> tuple[int, dict]:
    """Number and contents of the newest log entry of a place; 0 and nothing if there is none."""
    log = f"{place.rstrip('/')}/_log"
    numbers = [int(name.removesuffix(".json")) for name in list_names(spark, log) if name.removesuffix(".json").isdigit()]
    return (max(numbers), json.loads(read_text_file(spark, f"{log}/{max(numbers):08d}.json"))) if numbers else (0, {})


def change_state(spark: SparkSession, place: str, after: int, state: dict) -> None:
    """Add the log entry that follows entry `after`; fails if another run has added one meanwhile."""
    put_text_file(spark, f"{place.rstrip('/')}/_log/{after + 1:08d}.json", json.dumps(state))


def _replace(df: DataFrame, place: str, kind: str, partition_by: list[str]) -> DataFrame:
    spark, place = df.sparkSession, place.rstrip("/")
    after, _ = current_state(spark, place)
    version = f"version-{after + 1:08d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).option("header", True).format(kind).save(f"{place}/{version}")
    change_state(spark, place, after, {"version": version, "format": kind, "schema": df.schema.jsonValue()})
    return read_current(spark, place)


def replace_table(df: DataFrame, place: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table as Parquet in place of the one that is there, and return it read back.

    Earlier versions stay in their folders for readers that still use them; `superseded` lists these.
    """
    return _replace(df, place, "parquet", partition_by or [])


def write_report_csv(df: DataFrame, place: str, order_by: list[str] | None = None) -> DataFrame:
    """Write a small report as one CSV file with a header in place of the one that is there.

    Reports are aggregates with one row per group, so one sorted partition is cheap; never call this on
    person-level tables. Returns the report read back, so callers do not compute it twice.
    """
    out = df.coalesce(1)
    return _replace(out.sortWithinPartitions(*order_by) if order_by else out, place, "csv", [])


def current_folder(spark: SparkSession, place: str) -> str:
    """The folder that holds the version in force of a table or report."""
    return f"{place.rstrip('/')}/{current_state(spark, place)[1]['version']}"


def read_current(spark: SparkSession, place: str) -> DataFrame:
    """The version in force of a table or report, with its columns and types as written; it may have no rows."""
    _, state = current_state(spark, place)
    if not state:
        raise FileNotFoundError(f"no table has been written to {place}")
    schema = StructType.fromJson(state["schema"])
    rows = spark.read.schema(schema).option("header", True).format(state["format"]).load(f"{place.rstrip('/')}/{state['version']}")
    return rows.select(*[f"`{name}`" for name in schema.names])


def superseded(spark: SparkSession, place: str) -> list[str]:
    """Folders of versions that are no longer in force, and of writes that were stopped."""
    _, state = current_state(spark, place)
    return sorted(f"{place.rstrip('/')}/{name}" for name in list_names(spark, place) if name.startswith("version-") and name != state.get("version"))
