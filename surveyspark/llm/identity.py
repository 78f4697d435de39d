"""Tell rows apart where ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.sizing import small
from surveyspark.session import materialize

#: monotonically_increasing_id holds the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a doc_id that no other row has. Only ids are read."""
    return docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()


def number_rows(docs: DataFrame) -> DataFrame:
    """The rows as `doc`, each with a row_id of its own that follows the order of doc_id.

    row_id is the doc_id where each row has its own. Otherwise rows are numbered from 0 by doc_id (none comes
    last), those that share one by a checksum of the text, and equal ones as they are read. Only ids and
    checksums are sorted, in ranges, so one id may hold any share of the rows.
    """
    doc = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    if has_own_ids(docs):
        return docs.select(F.col("doc_id").cast("long").alias("row_id"), doc)
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("read"), doc))
    keys = rows.select("read", F.col("doc.doc_id").cast("long").alias("id"), F.xxhash64("doc.text").alias("text"))
    placed = materialize(keys.sort(F.col("id").asc_nulls_last(), "text", "read").select("read", F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", PLACE_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    numbers = placed.withColumn("part", part).join(small(starts), "part")
    row_id = F.col("start") + F.col("place") - F.shiftleft("part", PLACE_BITS)
    return rows.join(numbers.select("read", row_id.alias("row_id")), "read").select("row_id", "doc")
