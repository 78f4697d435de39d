"""Record layouts extracted from layout programs, as a table of (path, name, start, length, ordinal)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A layout entry: '@' start, blanks, a field name, blanks, an optional '$', the length and a dot.
# Implied decimals after the dot are ignored; range forms such as 'SEQN 1-5' do not match.
LAYOUT_ENTRY_PATTERN = r"@(\d+)\s+(\w+)\s+\$?(\d+)\."


def extract_layouts(programs: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """One row per (program, field name) found anywhere in the program text.

    A name listed more than once keeps the position and length of its last
    entry but the ordinal of its first; ordinals number distinct names from 1
    in order of first appearance. Programs without entries give no rows.
    """
    pat = F.lit(LAYOUT_ENTRY_PATTERN)
    entries = programs.select(
        F.col(path).alias("path"),
        F.arrays_zip(
            F.regexp_extract_all(F.col(text), pat, 1).alias("start"),
            F.regexp_extract_all(F.col(text), pat, 2).alias("name"),
            F.regexp_extract_all(F.col(text), pat, 3).alias("length"),
        ).alias("m"),
    )
    exploded = entries.select("path", F.posexplode("m").alias("pos", "e")).select(
        "path",
        "pos",
        F.upper(F.col("e.name")).alias("name"),
        F.col("e.start").cast("int").alias("start"),
        F.col("e.length").cast("int").alias("length"),
    )
    per_name = exploded.groupBy("path", "name").agg(
        F.max_by("start", "pos").alias("start"),
        F.max_by("length", "pos").alias("length"),
        F.min("pos").alias("first_pos"),
    )
    w = Window.partitionBy("path").orderBy("first_pos")
    return per_name.select(
        "path", "name", "start", "length", F.row_number().over(w).cast("int").alias("ordinal")
    )


def layout_of(layouts: DataFrame, program_path: str) -> DataFrame:
    """The fields of one program."""
    return layouts.filter(F.col("path") == program_path).select("name", "start", "length", "ordinal")
