"""Harmonization jobs: continuous cycles, the legacy wave, the full-period stack.

The lazy functions return plans; the `run_*` jobs also write their tables
(replacing earlier output as a whole) and return the written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import clean_name
from surveyspark.operators import harmonize as H
from surveyspark.operators import legacy as L
from surveyspark.plans import study
from surveyspark.session import lasting_folder, size_tasks
from surveyspark.sources import tables
from surveyspark.sources.fixed_width import read_lines
from surveyspark.sources.layouts import extract_layouts as extract_layout_table
from surveyspark.sources.layouts import layout_of
from surveyspark.sources.xpt import decode_component_files
from surveyspark.sources.sinks import current_folder, replace_table

log = logging.getLogger(__name__)


def harmonize_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-level table of all continuous cycles with era and clinical indicators."""
    return study.harmonized(spark, data_dir)


def run_harmonize_continuous(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the harmonized table partitioned by cycle and set orphan component rows aside.

    Returns the written table; logs row counts per era and in total.
    """
    demo = tables.demo_records(spark, data_dir)
    exam = tables.exam_values(spark, data_dir)
    written = replace_table(H.harmonize_continuous(demo, exam), f"{out_dir}/harmonized", ["cycle"])
    replace_table(H.orphan_component_rows(exam, demo), f"{out_dir}/orphan_components", ["cycle"])
    counts = written.groupBy("era").count().orderBy("era").collect()
    log.info("harmonized rows per era: %s; total %d", {r["era"]: r["count"] for r in counts}, sum(r["count"] for r in counts))
    return written


def derive_clinical_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.derive_clinical_flags(tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir))


def merge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.merge_components(tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir))


def pool_cycle_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.pool_cycle_weights(study.harmonized(spark, data_dir, study.OUTCOME))


def harmonize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.legacy(spark, data_dir)


def run_harmonize_legacy(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the harmonized legacy table; logs its row and case counts."""
    written = replace_table(study.legacy(spark, data_dir), f"{out_dir}/legacy_harmonized")
    r = written.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("chd_composite") == 1).alias("cases")).collect()[0]
    log.info("legacy rows %d, cases %d", r["n"], r["cases"])
    return written


def build_full_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.full_period(spark, data_dir)


def run_build_full_period(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stack the two harmonized tables once both exist; write the full-period table."""
    legacy_df = run_harmonize_legacy(spark, data_dir, out_dir)
    persons = replace_table(study.continuous_persons(spark, data_dir, study.OUTCOME), f"{out_dir}/continuous_persons", ["cycle"])
    written = replace_table(study.full_period_from(legacy_df, persons), f"{out_dir}/full_period", ["cycle"])
    counts = written.groupBy("era").count().orderBy("era").collect()
    log.info("full-period rows per era: %s", {r["era"]: r["count"] for r in counts})
    return written


def decode_transport_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component rows of all fetched transport files, straight from their bytes."""
    return decode_component_files(tables.transport_files(spark, data_dir))


def component_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Demographics and component values, in the shape of the raw tables, from decoded component rows.

    Files named DEMO or P_DEMO hold demographics, in any case. There are no releases: the largest known
    value of a person and variable counts.
    """
    is_demo = F.upper("file_name").rlike("^(P_)?DEMO")
    undated = F.timestamp_seconds(F.lit(0)).alias("released_at")
    known = rows.where(F.col("SEQN").isNotNull())
    name = clean_name("variable")
    demo = known.where(is_demo).groupBy(*H.PERSON_KEY).agg(*[F.max(F.when(name == c, F.col("value"))).alias(c) for c in H.DEMO_VALUE_COLUMNS])
    exam = known.where(~is_demo).select("SEQN", "cycle", "file_name", "variable", "value", undated)
    return demo.select("*", F.lit(None).cast("string").alias("file_name"), undated), exam


def persons_from_components(rows: DataFrame) -> DataFrame:
    """Harmonized persons from decoded component rows of demographics and other files."""
    return H.harmonize_continuous(*component_tables(rows))


def store_transport_rows(files: DataFrame, out_dir: str) -> DataFrame:
    """Decode transport files once, into a table that later steps read; list and log those that can't be decoded."""
    rows = replace_table(decode_component_files(files), f"{out_dir}/components", ["cycle"])
    size_tasks(rows.sparkSession, current_folder(rows.sparkSession, f"{out_dir}/components"))
    failed = files.select("file_id", "cycle", "file_name").join(rows.select("file_id").distinct(), "file_id", "left_anti")
    failed = replace_table(failed, f"{out_dir}/undecodable_files")
    log.info("%d transport files can't be decoded, see %s", failed.count(), f"{out_dir}/undecodable_files")
    return rows


def harmonize_transport_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonized person table of the fetched transport files, and the list of those that can't be decoded.

    Logs row counts per era and in total.
    """
    out_dir = lasting_folder(spark, "transport", data_dir)
    rows = store_transport_rows(tables.transport_files(spark, data_dir), out_dir)
    written = replace_table(persons_from_components(rows), f"{out_dir}/harmonized", ["cycle"])
    counts = {r["era"]: r["count"] for r in written.groupBy("era").count().collect()}
    log.info("rows per era from transport files: %s; total %d", counts, sum(counts.values()))
    return written


def full_period_from_files(spark: SparkSession, legacy_file: str, files: DataFrame, out_dir: str) -> DataFrame:
    """Write the full-period table from raw files alone: the legacy fixed-width file and fetched transport files.

    Transport files that can't be decoded are listed in a table of their own. Logs row counts per era.
    """
    demo, exam = component_tables(store_transport_rows(files, out_dir))
    full = study.full_period_from(L.harmonize_legacy(read_lines(spark, legacy_file)), H.harmonized_persons(demo, exam, study.OUTCOME))
    written = replace_table(full, f"{out_dir}/full_period", ["cycle"])
    log.info("full-period rows per era: %s", {r["era"]: r["count"] for r in written.groupBy("era").count().collect()})
    return written


def extract_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names, start positions and lengths of every layout program."""
    return extract_layout_table(tables.layout_programs(spark, data_dir))


def _adult_fields(spark: SparkSession, data_dir: str) -> list[tuple[str, int, int]]:
    layouts = extract_layout_table(tables.layout_programs(spark, data_dir))
    return L.collect_layout(layout_of(layouts, presets.LEGACY_ADULT_LAYOUT))


def convert_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legacy record cut into every field of the adult layout, as text."""
    return L.convert_legacy(tables.legacy_lines(spark, data_dir), _adult_fields(spark, data_dir))


def run_convert_legacy(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the raw legacy table (one row per line and field), replacing earlier output."""
    return replace_table(convert_legacy(spark, data_dir), f"{out_dir}/legacy_raw")


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

HARMONIZE_CONTINUOUS_SQL = "WITH " + study.HARMONIZED_SQL + "\nSELECT * FROM harmonized"

DERIVE_CLINICAL_FLAGS_SQL = "WITH " + study.HARMONIZED_PERSONS_SQL + """
SELECT cycle, SEQN, chd_composite, ldl_calc, sbp_mean, dbp_mean, hypertension, diabetes,
  hyperlipidemia, obesity, smoking_status
FROM persons"""

MERGE_COMPONENTS_SQL = "WITH " + study.HARMONIZED_PERSONS_SQL + "\nSELECT " + ", ".join(H.MERGED_COLUMNS) + " FROM persons"

POOL_CYCLE_WEIGHTS_SQL = "WITH " + study.HARMONIZED_SQL + """
SELECT cycle, SEQN, era, weight_exam,
  CASE WHEN era IN ('Era2_1999-2006', 'Era3_2007-2014') THEN 4 ELSE 1 END AS factor,
  weight_exam / CASE WHEN era IN ('Era2_1999-2006', 'Era3_2007-2014') THEN 4 ELSE 1 END AS pooled_weight
FROM harmonized"""

HARMONIZE_LEGACY_SQL = "WITH " + study.LEGACY_SQL + "\nSELECT * FROM legacy"

BUILD_FULL_PERIOD_SQL = "WITH " + study.FULL_PERIOD_SQL + "\nSELECT * FROM full_period"

EXTRACT_LAYOUTS_SQL = r"""
WITH m AS (
  SELECT path, unnest(regexp_extract_all(text, '@(\d+)\s+(\w+)\s+\$?(\d+)\.', 0)) AS entry,
    generate_subscripts(regexp_extract_all(text, '@(\d+)\s+(\w+)\s+\$?(\d+)\.', 0), 1) AS pos
  FROM layout_programs
), e AS (
  SELECT path, pos, upper(regexp_extract(entry, '@(\d+)\s+(\w+)\s+\$?(\d+)\.', 2)) AS name,
    CAST(regexp_extract(entry, '@(\d+)\s+(\w+)\s+\$?(\d+)\.', 1) AS INTEGER) AS start,
    CAST(regexp_extract(entry, '@(\d+)\s+(\w+)\s+\$?(\d+)\.', 3) AS INTEGER) AS length
  FROM m
), per_name AS (
  SELECT path, name, arg_max(start, pos) AS start, arg_max(length, pos) AS length, min(pos) AS first_pos
  FROM e GROUP BY path, name
)
SELECT path, name, start, length,
  CAST(row_number() OVER (PARTITION BY path ORDER BY first_pos) AS INTEGER) AS ordinal
FROM per_name"""
