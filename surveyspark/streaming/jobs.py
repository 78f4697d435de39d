"""Streaming jobs: latest values and demographics, variable counts, fetch status, orphan routing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import nan_to_null
from surveyspark.operators.catalog import payload_accepted
from surveyspark.operators.harmonize import clean_values, latest_of_releases
from surveyspark.session import list_names, size_tasks
from surveyspark.sources.tables import table_path

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files under a path read as a stream (optionally a few files per micro-batch).

    A path naming a single file is given to the file source as a glob that
    matches only that file, since the source takes a non-glob path as the
    base folder of its files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    path = table_path(data_dir, name)
    size_tasks(spark, path)
    schema = spark.read.parquet(path).schema
    return read_stream(spark, path, schema, max_files)


def run_to_completion(stream: DataFrame, root: str, writer: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, in as many micro-batches as the source gives."""
    q = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(writer)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def reduce_stream(spark: SparkSession, rows: DataFrame, root: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Everything that has arrived, reduced to one row per key.

    `reduce` takes rows of one shape to fewer rows of that shape, and may be applied again to what it gave. Each
    micro-batch is reduced on its own into a folder that a replay overwrites, and the batches are then reduced
    together. So no executor holds the state of all keys, and a restart neither loses nor double-counts rows.
    """
    place = f"{root}/reduced"

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{place}/batches/{BATCH}={batch_id}")

    run_to_completion(rows, place, write)
    batches = list_names(spark, f"{place}/batches")
    if not batches:
        return reduce(spark.createDataFrame([], rows.schema))
    found = spark.read.parquet(f"{place}/batches").drop(BATCH)
    return found if len(batches) == 1 else reduce(found)


# ---- latest value per (cycle, SEQN, variable) ---------------------------------

VALUE_KEY = ["cycle", "SEQN", "variable"]


def stream_latest_values(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Current value per (cycle, SEQN, variable) under the latest-release rule."""
    rows = clean_values(source).select(*VALUE_KEY, "value", "released_at", F.lit(1).cast("bigint").alias("n_rows"))
    return reduce_stream(spark, rows, root, latest_of_releases)


def stream_variable_counts(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Rows, distinct persons, missing values and latest release per (cycle, variable).

    Rows are reduced to one per (cycle, SEQN, variable), so each of them is one person of its (cycle, variable).
    """
    totals = [F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.max("last_release").alias("last_release")]
    rows = clean_values(source).select(
        *VALUE_KEY, F.lit(1).cast("bigint").alias("n_rows"), F.col("value").isNull().cast("bigint").alias("n_missing"),
        F.col("released_at").alias("last_release"),
    )
    persons = reduce_stream(spark, rows, root, lambda df: df.groupBy(*VALUE_KEY).agg(*totals))
    return persons.groupBy("cycle", "variable").agg(*totals, F.count(F.lit(1)).alias("n_persons")).select(
        "cycle", "variable", "n_rows", "n_persons", "n_missing", "last_release"
    )


# ---- fetch status per url -------------------------------------------------------

FETCH_COLUMNS = ["url", "accepted", "attempts", "first_ok_at", "last_status"]


def stream_fetch_status(spark: SparkSession, source: DataFrame, root: str,
                        min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    """Per url: accepted, attempts, first accepted time and status of the last attempt."""
    acc = payload_accepted(F.col("status"), F.col("body_bytes"), min_bytes)
    rows = source.select(
        "url", acc.alias("accepted"), F.lit(1).cast("bigint").alias("attempts"),
        F.when(acc, F.col("fetched_at")).alias("first_ok_at"), F.struct("attempt", "fetched_at", "status").alias("_last"),
    )
    urls = reduce_stream(spark, rows, root, lambda df: df.groupBy("url").agg(
        F.max("accepted").alias("accepted"), F.sum("attempts").alias("attempts"),
        F.min("first_ok_at").alias("first_ok_at"), F.max("_last").alias("_last"),
    ))
    return urls.withColumn("last_status", F.col("_last.status")).select(*FETCH_COLUMNS)


# ---- latest demographics per person ----------------------------------------------

DEMO_OUT = [
    "cycle", "SEQN", "file_name", "RIDAGEYR", "RIAGENDR", "RIDRETH1", "INDFMPIR",
    "WTMEC2YR", "WTMECPRP", "SDMVPSU", "SDMVSTRA", "released_at",
]


def stream_latest_demographics(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Person table holding the latest release per person, with the number of releases seen.

    Rows are reduced per (cycle, SEQN, release) to the preferred row of that
    release (larger exam weight, then larger income ratio). The person table
    takes the latest release per person and counts releases.
    """
    cols = [c for c in DEMO_OUT if c not in ("cycle", "SEQN", "released_at")]
    cleaned = source.select(
        "cycle", "SEQN", "released_at",
        *[(nan_to_null(c) if c != "file_name" else F.col(c)).alias(c) for c in cols],
    )
    order = F.struct(
        F.col("WTMEC2YR").alias("_w"), F.col("INDFMPIR").alias("_p"),
        *[F.col(c) for c in cols],
    )
    per_release = reduce_stream(spark, cleaned, root, lambda df: df.groupBy("cycle", "SEQN", "released_at").agg(F.max(order).alias("_row")).select(
        "cycle", "SEQN", "released_at", *[F.col(f"_row.{c}").alias(c) for c in cols]
    ))
    w = Window.partitionBy("cycle", "SEQN").orderBy(
        F.col("released_at").desc(), F.col("WTMEC2YR").desc_nulls_last(), F.col("INDFMPIR").desc_nulls_last()
    )
    wk = Window.partitionBy("cycle", "SEQN")
    return (
        per_release.withColumn("_rn", F.row_number().over(w))
        .withColumn("n_releases", F.count(F.lit(1)).over(wk).cast("bigint"))
        .filter("_rn = 1")
        .select(*DEMO_OUT, "n_releases")
    )


# ---- orphan routing --------------------------------------------------------------

EXAM_OUT = ["SEQN", "cycle", "file_name", "variable", "value", "released_at"]


def stream_quarantine_orphans(spark: SparkSession, source: DataFrame, demo: DataFrame, root: str) -> DataFrame:
    """Route streamed component rows to a clean table or to a quarantine of orphans.

    Demographics are read in full before the stream starts; each micro-batch
    is joined to the persons and written once per batch id to both tables.
    """
    persons = demo.select("cycle", "SEQN").distinct().withColumn("_has_demo", F.lit(True))
    routed = source.select(*EXAM_OUT).join(persons, ["cycle", "SEQN"], "left").select(
        *EXAM_OUT, F.col("_has_demo").isNull().alias("orphan")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter(~F.col("orphan")).write.mode("overwrite").parquet(f"{root}/clean/{BATCH}={batch_id}")
            batch.filter(F.col("orphan")).write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    run_to_completion(routed, root, write)
    schema = routed.schema
    parts = []
    for name in ("clean", "quarantine"):
        path = f"{root}/{name}"
        # Only a stream without a single batch leaves no folder; a failed read is an error.
        found = bool(list_names(spark, path))
        parts.append(spark.read.schema(schema).parquet(path).select(*EXAM_OUT, "orphan") if found else spark.createDataFrame([], schema))
    return parts[0].unionByName(parts[1])


# ---- Reference SQL (DuckDB): the final tables after all rows have arrived ----------

STREAM_LATEST_VALUES_SQL = """
WITH ev AS (
  SELECT cycle, SEQN, upper(trim(variable)) AS variable,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, released_at
  FROM exam_values
), latest AS (
  SELECT cycle, SEQN, variable, max(released_at) AS released_at, count(*) AS n_rows FROM ev GROUP BY ALL
)
SELECT l.cycle, l.SEQN, l.variable, max(e.value) AS value, l.released_at, CAST(l.n_rows AS BIGINT) AS n_rows
FROM latest l JOIN ev e ON e.cycle = l.cycle AND e.SEQN = l.SEQN AND e.variable = l.variable
  AND e.released_at = l.released_at
GROUP BY l.cycle, l.SEQN, l.variable, l.released_at, l.n_rows"""

STREAM_VARIABLE_COUNTS_SQL = """
SELECT cycle, upper(trim(variable)) AS variable, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT SEQN) AS BIGINT) AS n_persons,
  CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS n_missing,
  max(released_at) AS last_release
FROM exam_values GROUP BY cycle, upper(trim(variable))"""

STREAM_LATEST_DEMOGRAPHICS_SQL = """
WITH d AS (
  SELECT cycle, SEQN, file_name, released_at,
    CASE WHEN isnan(RIDAGEYR) THEN NULL ELSE RIDAGEYR END AS RIDAGEYR,
    CASE WHEN isnan(RIAGENDR) THEN NULL ELSE RIAGENDR END AS RIAGENDR,
    CASE WHEN isnan(RIDRETH1) THEN NULL ELSE RIDRETH1 END AS RIDRETH1,
    CASE WHEN isnan(INDFMPIR) THEN NULL ELSE INDFMPIR END AS INDFMPIR,
    CASE WHEN isnan(WTMEC2YR) THEN NULL ELSE WTMEC2YR END AS WTMEC2YR,
    CASE WHEN isnan(WTMECPRP) THEN NULL ELSE WTMECPRP END AS WTMECPRP,
    CASE WHEN isnan(SDMVPSU) THEN NULL ELSE SDMVPSU END AS SDMVPSU,
    CASE WHEN isnan(SDMVSTRA) THEN NULL ELSE SDMVSTRA END AS SDMVSTRA
  FROM demo_records
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY cycle, SEQN ORDER BY released_at DESC, WTMEC2YR DESC NULLS LAST,
      INDFMPIR DESC NULLS LAST) AS rn,
    count(DISTINCT released_at) OVER (PARTITION BY cycle, SEQN) AS n_releases
  FROM d
)
SELECT cycle, SEQN, file_name, RIDAGEYR, RIAGENDR, RIDRETH1, INDFMPIR, WTMEC2YR, WTMECPRP, SDMVPSU, SDMVSTRA,
  released_at, CAST(n_releases AS BIGINT) AS n_releases
FROM r WHERE rn = 1"""

STREAM_QUARANTINE_ORPHANS_SQL = """
WITH p AS (SELECT DISTINCT cycle, SEQN FROM demo_records)
SELECT e.SEQN, e.cycle, e.file_name, e.variable, e.value, e.released_at, p.SEQN IS NULL AS orphan
FROM exam_values e LEFT JOIN p ON e.cycle = p.cycle AND e.SEQN = p.SEQN"""
