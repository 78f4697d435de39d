"""The legacy fixed-width wave: raw conversion, validation, harmonization and profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions import clinical
from surveyspark.functions.columns import lookup
from surveyspark.sources.fixed_width import (
    DECIMAL_PATTERN,
    as_bigint,
    as_double,
    as_int,
    cut_field,
    cut_ranges,
    latin1_text,
    scan_fixed_width_lines,
)

FULL_PERIOD_COLUMNS = [
    "SEQN", "RIDAGEYR", "RIAGENDR", "RIDRETH1", "INDFMPIR", "WTMEC2YR",
    "SDMVSTRA", "SDMVPSU", "chd_composite", "era", "cycle",
]


def legacy_persons(lines: DataFrame) -> DataFrame:
    """Cut the adult file by fixed positions and map it to continuous names and codes.

    Per SEQN the record with the smallest line number counts. Besides the full-period columns
    there are the single heart questions (chd, angina, mi), school_years and smoking_status.
    """
    text = scan_fixed_width_lines(lines, keep=["line_no"])
    f = cut_ranges(F.col("text"), presets.LEGACY_FIELDS)
    cut = text.select(
        "line_no",
        as_bigint(f["SEQN"]).alias("SEQN"),
        as_int(f["DMARETHN"]).alias("DMARETHN"),
        as_int(f["HSSEX"]).alias("RIAGENDR"),
        as_double(f["HSAGEIR"]).alias("RIDAGEYR"),
        as_double(f["DMPPIR"]).alias("INDFMPIR"),
        as_int(f["SDPPSU6"]).alias("SDMVPSU"),
        as_int(f["SDPSTRA6"]).alias("SDMVSTRA"),
        as_double(f["WTPFEX6"]).alias("WTMEC2YR"),
        as_int(f["HAD1"]).alias("HAD1"),
        as_int(f["HAD2"]).alias("HAD2"),
        as_int(f["HAD3"]).alias("HAD3"),
        as_int(f["HFA8R"]).alias("school_years"),
        as_int(f["HAR1"]).alias("HAR1"),
        as_int(f["HAR3"]).alias("HAR3"),
    ).filter(F.col("SEQN").isNotNull())
    first = cut.withColumn("_rn", F.row_number().over(Window.partitionBy("SEQN").orderBy("line_no"))).filter("_rn = 1")
    return first.select(
        "SEQN",
        "RIDAGEYR",
        "RIAGENDR",
        lookup("DMARETHN", presets.LEGACY_RACE_RECODE).cast("int").alias("RIDRETH1"),
        "INDFMPIR",
        "WTMEC2YR",
        "SDMVSTRA",
        "SDMVPSU",
        clinical.composite_outcome("HAD1", "HAD2", "HAD3").alias("chd_composite"),
        F.lit(presets.LEGACY_ERA).alias("era"),
        F.lit(presets.LEGACY_CYCLE).alias("cycle"),
        F.col("HAD1").alias("chd"),
        F.col("HAD2").alias("angina"),
        F.col("HAD3").alias("mi"),
        "school_years",
        F.when(F.col("HAR1") == 2, 3.0)
        .when((F.col("HAR1") == 1) & (F.col("HAR3") == 1), 1.0)
        .when((F.col("HAR1") == 1) & (F.col("HAR3") == 2), 2.0)
        .alias("smoking_status"),
    )


def harmonize_legacy(lines: DataFrame) -> DataFrame:
    """The legacy wave in the full-period columns, one row per SEQN."""
    return legacy_persons(lines).select(*FULL_PERIOD_COLUMNS)


def continuous_full_period(persons: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Continuous persons (from harmonized_persons) in the eleven full-period columns, and more if named."""
    return persons.select(
        F.col("SEQN").cast("bigint").alias("SEQN"),
        F.col("age").alias("RIDAGEYR"),
        F.col("sex").try_cast("int").alias("RIAGENDR"),
        F.col("race_eth").try_cast("int").alias("RIDRETH1"),
        F.col("pir").alias("INDFMPIR"),
        F.col("weight_exam").alias("WTMEC2YR"),
        F.col("strata").try_cast("int").alias("SDMVSTRA"),
        F.col("psu").try_cast("int").alias("SDMVPSU"),
        "chd_composite",
        "era",
        "cycle",
        *more,
    )


def build_full_period(legacy: DataFrame, continuous: DataFrame) -> DataFrame:
    """UNION ALL of the harmonized legacy wave and the continuous cycles; ids and strata not offset."""
    return legacy.select(*FULL_PERIOD_COLUMNS).unionByName(continuous.select(*FULL_PERIOD_COLUMNS))


def collect_layout(layout: DataFrame) -> list[tuple[str, int, int]]:
    """Field positions of one program as (name, start, length) in ordinal order.

    A layout is metadata bounded by the size of one program text, not by the
    data, so it is brought to the driver to build the projection.
    """
    rows = layout.select("name", "start", "length", "ordinal").orderBy("ordinal").collect()
    return [(r["name"], int(r["start"]), int(r["length"])) for r in rows]


def convert_legacy(lines: DataFrame, fields: list[tuple[str, int, int]]) -> DataFrame:
    """Cut every non-empty record into every layout field; values stay text.

    One projection cuts all fields of a record, then the fields are unpivoted
    to (line_no, name, value): no join, one pass over the records.
    """
    text = scan_fixed_width_lines(lines, keep=["line_no"])
    if not fields:
        return text.select("line_no", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value")).filter(F.lit(False))
    cells = F.array(
        *[F.struct(F.lit(name).alias("name"), cut_field(F.col("text"), start, length).alias("value")) for name, start, length in fields]
    )
    return text.select("line_no", F.inline(cells))


def _line_text(record: str = "record"):
    """Latin-1 text of a record with one trailing carriage return removed."""
    return F.regexp_replace(latin1_text(record), r"\r\z", "")


def validate_legacy_lines(lines: DataFrame) -> DataFrame:
    """Each line with its length and the first failing reason: empty, no_id, short, repeat."""
    text = _line_text()
    seqn = F.trim(F.substring(F.col("_text"), 1, 5))
    # Equal records are reduced to their first line before a shuffle, so no task gets all copies of one.
    first = lines.groupBy("record").agg(F.min("line_no").alias("line_no")).select("line_no", F.lit(True).alias("_first"))
    checked = lines.select("line_no", text.alias("_text")).join(first, "line_no", "left")
    length = F.char_length("_text")
    reason = (
        F.when(F.trim(F.col("_text")) == "", F.lit("empty"))
        .when(seqn.try_cast("bigint").isNull(), F.lit("no_id"))
        .when(length < presets.LEGACY_MIN_WEIGHT_END, F.lit("short"))
        .when(F.col("_first").isNull(), F.lit("repeat"))
        .otherwise(F.lit(None).cast("string"))
    )
    return checked.select("line_no", length.cast("int").alias("length"), reason.isNull().alias("ok"), reason.alias("reason"))


def legacy_field_profile(lines: DataFrame, fields: list[tuple[str, int, int]]) -> DataFrame:
    """Per layout field over every non-empty line: cut, blank and numeric counts, range, distinct values."""
    text = scan_fixed_width_lines(lines, keep=["line_no"]).withColumn("_len", F.char_length(F.regexp_replace("text", "\r$", "")))
    if not fields:
        return text.select(F.lit(None).cast("string").alias("name")).filter(F.lit(False))
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(start).alias("start"),
                F.lit(length).alias("length"),
                cut_field(F.col("text"), start, length).alias("value"),
            )
            for name, start, length in fields
        ]
    )
    long = text.select("_len", F.inline(cells))
    numeric = F.col("value").rlike(DECIMAL_PATTERN)
    num = F.when(numeric, F.col("value").try_cast("double"))
    return long.groupBy("name").agg(
        F.first("start").cast("int").alias("start"),
        F.first("length").cast("int").alias("length"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(F.col("_len") < F.col("start")).cast("bigint").alias("n_cut"),
        F.count_if((F.col("_len") >= F.col("start")) & F.col("value").isNull()).cast("bigint").alias("n_blank"),
        F.count_if(F.coalesce(numeric, F.lit(False))).cast("bigint").alias("n_numeric"),
        F.min(num).alias("min_value"),
        F.max(num).alias("max_value"),
        F.count_distinct("value").cast("bigint").alias("n_distinct"),
    )


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

VALIDATE_LEGACY_LINES_SQL = """
WITH t AS (
  SELECT line_no, record,
    CASE WHEN octet_length(record) > 0 AND hex(record[octet_length(record):octet_length(record)]) = '0D'
         THEN octet_length(record) - 1 ELSE octet_length(record) END AS len
  FROM legacy_lines
), r AS (
  SELECT *, row_number() OVER (PARTITION BY record ORDER BY line_no) AS copy,
    trim(replace(CAST(record[1:5] AS VARCHAR), '\\x0D', '')) AS seqn,
    replace(CAST(record AS VARCHAR), '\\x0D', '') AS txt
  FROM t
)
SELECT line_no, CAST(len AS INTEGER) AS length,
  CASE WHEN trim(txt) = '' THEN 'empty'
       WHEN TRY_CAST(seqn AS BIGINT) IS NULL THEN 'no_id'
       WHEN len < 69 THEN 'short'
       WHEN copy > 1 THEN 'repeat' END IS NULL AS ok,
  CASE WHEN trim(txt) = '' THEN 'empty'
       WHEN TRY_CAST(seqn AS BIGINT) IS NULL THEN 'no_id'
       WHEN len < 69 THEN 'short'
       WHEN copy > 1 THEN 'repeat' END AS reason
FROM r"""
