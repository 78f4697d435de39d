"""Fixed-width text scans: decode Latin-1 records and cut fields by 1-based positions.

Records arrive as binary lines, from a table or from files on disk.
Decoding the bytes with `decode(..., 'ISO-8859-1')` keeps one character per
byte, so positions stay aligned with the layout.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.functions.columns import col_of

BLANKS = " \r"
# A decimal number as text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def latin1_text(record: str | Column) -> Column:
    """Binary record decoded as Latin-1, one character per byte."""
    return F.decode(col_of(record), "ISO-8859-1")


def trim_blanks(c: str | Column) -> Column:
    """Trim blanks and carriage returns at both ends."""
    return F.trim(col_of(c), F.lit(BLANKS))


def is_blank_line(text: str | Column) -> Column:
    return trim_blanks(text) == ""


def cut_field(text: str | Column, start: int | Column, length: int | Column) -> Column:
    """Trimmed text at a 1-based position; NULL when empty or past the line end."""
    start_c = start if isinstance(start, Column) else F.lit(start)
    length_c = length if isinstance(length, Column) else F.lit(length)
    raw = F.substr(col_of(text), start_c, length_c)
    v = trim_blanks(raw)
    return F.when(v != "", v)


def cut_ranges(text: str | Column, fields: Mapping[str, tuple[int, int]]) -> dict[str, Column]:
    """Fields given as inclusive (start, end) pairs, listed in any order."""
    return {name: cut_field(text, start, end - start + 1) for name, (start, end) in fields.items()}


def as_double(c: str | Column) -> Column:
    """Decimal text to double; anything else gives NULL, also `5D` or `0x1p3`, which a plain cast accepts."""
    return F.when(col_of(c).rlike(DECIMAL_PATTERN), col_of(c).try_cast("double"))


def as_int(c: str | Column) -> Column:
    return as_double(c).try_cast("int")


def as_bigint(c: str | Column) -> Column:
    return col_of(c).try_cast("bigint")


def scan_fixed_width_lines(lines: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Decode binary records and drop lines that are empty after trimming."""
    keep = keep or []
    text = latin1_text(record)
    return lines.select(*keep, text.alias("text")).filter(~is_blank_line("text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as (line_no, file_name, record), bytes unchanged.

    Only a line feed ends a line; a line's number is its place in its file, from 1, empty lines counted. Large
    files are read in splits: lines are counted per split, and the few sums say where each split's numbers begin.
    """
    place = {"path": F.col("_metadata.file_path"), "block": F.col("_metadata.file_block_start"), "at": F.monotonically_increasing_id()}
    lines = spark.read.option("lineSep", "\n").text(path)
    blocks = lines.select(*[column.alias(name) for name, column in place.items()]).groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("start"))
    numbered = lines.select(F.col("value").cast("binary").alias("record"), F.col("_metadata.file_name").alias("file_name"), *[column.alias(name) for name, column in place.items()])
    return numbered.join(starts, ["path", "block"]).select((F.col("at") + F.col("start")).alias("line_no"), "file_name", "record")
