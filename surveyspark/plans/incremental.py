"""Incremental harmonization: merging later releases, their impact, and resumable runs.

The latest-release rule is a maximum over (release time, value), which is
associative and idempotent. So a stored state of the latest value per
(person, variable) and the latest demographics row per person can absorb a
new batch of releases by recomputing only the persons the batch touches, and
merging the same batch twice changes nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from surveyspark import presets
from surveyspark.functions.clinical import clinical_columns
from surveyspark.functions.columns import clean_name, nan_to_null
from surveyspark.operators import harmonize as H
from surveyspark.session import materialize
from surveyspark.sources import tables
from surveyspark.sources.sinks import change_state, current_state, replace_table

log = logging.getLogger(__name__)

KEY = H.PERSON_KEY
DEFAULT_CUTOFF = "2015-01-01 00:00:00"
STATE_VALUE_COLUMNS = ["SEQN", "cycle", "file_name", "variable", "value", "released_at"]
IMPACT_COLUMNS = ["weight_exam", "chd_composite", "hypertension", "diabetes", "hyperlipidemia", "obesity", "smoking_status"]


def _ts(t: str | datetime):
    return F.to_timestamp(F.lit(t if isinstance(t, str) else t.strftime("%Y-%m-%d %H:%M:%S.%f")))


def split_by_release(df: DataFrame, cutoff: str | datetime) -> tuple[DataFrame, DataFrame]:
    """Rows released at or before the cutoff, and rows released after it."""
    t = _ts(cutoff)
    return df.filter(F.col("released_at") <= t), df.filter(F.col("released_at") > t)


def value_state(exam: DataFrame) -> DataFrame:
    """Latest value per (cycle, SEQN, variable) in the shape of component rows."""
    latest = H.latest_release_values(exam)
    return latest.select("SEQN", "cycle", F.lit(None).cast("string").alias("file_name"), "variable", "value", "released_at")


def demo_state(demo: DataFrame) -> DataFrame:
    """Latest demographics row per person, in the shape of demographics rows."""
    return H.latest_demographics(demo).select(*presets.DEMO_COLUMNS)


def cycle_prints(df: DataFrame, upto: str | datetime | None = None) -> tuple[dict[str, str], dict[str, str], str | None]:
    """Number of rows of each cycle with a sum of their checksums, which doesn't depend on their order.

    One scan gives them for the rows released up to a time and for all rows, and the last release after that
    time, if there is one. Without a time, all rows count both times.
    """
    values = [name for name in df.columns if name != "cycle"]
    checksum = F.xxhash64(*values, *[F.col(name).isNull() for name in values]).cast("decimal(20,0)")
    early, late = (F.col("released_at") <= _ts(upto), F.col("released_at") > _ts(upto)) if upto else (F.lit(True), F.lit(False))
    found = df.select("cycle", "released_at", checksum.alias("checksum")).groupBy("cycle").agg(
        F.count_if(early).alias("n_early"), F.sum(F.when(early, F.col("checksum"))).alias("early"),
        F.count("*").alias("n"), F.sum("checksum").alias("total"),
        F.date_format(F.max(F.when(late, F.col("released_at"))), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("reached"),
    ).collect()
    return (
        {r["cycle"]: f"{r['n_early']} rows, {r['early']}" for r in found if r["n_early"]},
        {r["cycle"]: f"{r['n']} rows, {r['total']}" for r in found},
        max((r["reached"] for r in found if r["reached"]), default=None),
    )


def input_prints(
    demo: DataFrame, exam: DataFrame, upto: str | datetime | None = None
) -> tuple[dict[str, list[str | None]], dict[str, list[str | None]], str | None]:
    """What tells the demographics and component values of each cycle from any others, as `cycle_prints` has it."""
    *parts, reached = zip(*[cycle_prints(df, upto) for df in (demo, exam)], strict=True)
    early, total = ({cycle: [part.get(cycle) for part in both] for cycle in sorted(both[0].keys() | both[1].keys())} for both in parts)
    return early, total, max(filter(None, reached), default=None)


class PersonTable:
    """A stored harmonized person table with the state that later releases merge into.

    Under `root` lie the tables `values`, `demo` and `persons`, each with a folder per version and cycle. The
    table's log names the release time covered, the input behind each cycle and, for every table, the version in
    force of each cycle. A merge writes only the cycles its batch touches, and the log changes after all three
    tables are written, so a stopped merge leaves the earlier versions in force.
    """

    PARTS = ("values", "demo", "persons")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> tuple[int, dict]:
        number, state = current_state(self.spark, self.root)
        return number, state or {"cutoff": None, "inputs": {}, "schemas": {}, "cycles": {part: {} for part in self.PARTS}}

    def version(self) -> int:
        return self._current()[0]

    def cutoff(self) -> str | None:
        """The release time up to which all rows have been merged."""
        return self._current()[1]["cutoff"]

    def inputs(self) -> dict[str, list[str | None]]:
        """What the rows behind each cycle were, as `input_prints` tells them."""
        return self._current()[1]["inputs"]

    def _write(self, cutoff: str, inputs: dict, replaced: list[str], tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> None:
        """Write the replaced cycles of the tables, each from the tables before, and put them in force together.

        A cycle without rows in a table has no folder there and reads as empty.
        """
        number, state = self._current()
        version = f"{number + 1:08d}-{uuid.uuid4().hex[:8]}"
        written: dict[str, DataFrame] = {}
        for part, build in tables.items():
            df = build(written)
            path = f"{self.root}/{part}/version={version}"
            df.write.partitionBy("cycle").parquet(path)
            written[part] = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            state["schemas"][part] = df.schema.jsonValue()
            in_force = {cycle: v for cycle, v in state["cycles"][part].items() if cycle not in replaced}
            state["cycles"][part] = in_force | dict.fromkeys(replaced, version)
        change_state(self.spark, self.root, number, state | {"cutoff": cutoff, "inputs": inputs})

    def read(self, part: str = "persons") -> DataFrame:
        """One of the tables, from the version in force of each cycle."""
        _, state = self._current()
        if part not in state["schemas"]:
            raise FileNotFoundError(f"no committed person table under {self.root}")
        schema = StructType.fromJson(state["schemas"][part])
        by_version: dict[str, list[str]] = {}
        for cycle, version in state["cycles"][part].items():
            by_version.setdefault(version, []).append(cycle)
        if not by_version:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{part}"
        reader = self.spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).option("basePath", base)
        rows = reader.parquet(*[f"{base}/version={v}" for v in by_version])
        in_force = [(F.col("version") == v) & F.col("cycle").isin(cycles) for v, cycles in by_version.items()]
        return rows.where(reduce(Column.__or__, in_force)).select(*schema.names)

    def persons(self) -> DataFrame:
        return self.read("persons").select(*H.HARMONIZED_COLUMNS)

    def rebuild(self, demo: DataFrame, exam: DataFrame, cutoff: str, inputs: dict, cycles: list[str]) -> None:
        """Build the given cycles anew from their rows released up to the cutoff; the others stay."""
        demo, exam = (df.where(F.col("cycle").isin(cycles)) for df in (demo, exam))
        self._write(cutoff, inputs, cycles, {
            "values": lambda _: value_state(exam), "demo": lambda _: demo_state(demo),
            "persons": lambda done: H.harmonize_latest(done["demo"], done["values"]),
        })
        log.info("built %d cycles from releases up to %s", len(cycles), cutoff)

    def merge(self, demo_batch: DataFrame, exam_batch: DataFrame, cutoff: str, inputs: dict | None = None) -> None:
        """Merge a batch of later releases; only its cycles are written and only its persons recomputed."""
        # All three tables need these persons; stored once, they don't cost a scan of the batch each time.
        touched = materialize(exam_batch.select(*KEY).unionByName(demo_batch.select(*KEY)).distinct())
        cycles = [r["cycle"] for r in touched.select("cycle").distinct().collect()]
        inputs = self.inputs() if inputs is None else inputs
        if not cycles:
            self._write(cutoff, inputs, [], {})
            return
        old_vals, old_demo, old_persons = (
            self.read(part).where(F.col("cycle").isin(cycles)).select(*columns)
            for part, columns in zip(self.PARTS, (STATE_VALUE_COLUMNS, presets.DEMO_COLUMNS, H.HARMONIZED_COLUMNS), strict=True)
        )
        # The latest-release rule is idempotent, so the stored state and the batch go through it together.
        batch_vals = H.clean_values(exam_batch).select(*STATE_VALUE_COLUMNS)
        new_vals = value_state(old_vals.join(touched, KEY, "left_semi").unionByName(batch_vals))
        new_demo = demo_state(old_demo.join(touched, KEY, "left_semi").unionByName(demo_batch.select(*presets.DEMO_COLUMNS)))

        def persons(done: dict[str, DataFrame]) -> DataFrame:
            # Values are joined onto demographics, so those of other persons drop out without a join of their own.
            recomputed = H.harmonize_latest(done["demo"].join(touched, KEY, "left_semi"), done["values"])
            return old_persons.join(touched, KEY, "left_anti").unionByName(recomputed.select(*H.HARMONIZED_COLUMNS))

        self._write(cutoff, inputs, cycles, {
            "values": lambda _: old_vals.join(touched, KEY, "left_anti").unionByName(new_vals),
            "demo": lambda _: old_demo.join(touched, KEY, "left_anti").unionByName(new_demo),
            "persons": persons,
        })
        log.info("merged releases up to %s into %d cycles", cutoff, len(cycles))


def merge_new_releases_job(spark: SparkSession, data_dir: str, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Bring the person table up to date with all releases.

    The first run builds the table from the releases up to the cutoff and merges the later ones. Each run records
    the release time it reached, and the next one merges only later releases. Where rows up to that time have come,
    gone or changed since, their cycles are built anew first.
    """
    demo, exam = tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir)
    table = PersonTable(spark, root)
    since = table.cutoff() or cutoff
    old, inputs, reached = input_prints(demo, exam, since)
    changed = sorted(cycle for cycle in old.keys() | table.inputs().keys() if old.get(cycle) != table.inputs().get(cycle))
    if changed or table.cutoff() is None:
        table.rebuild(*[split_by_release(df, since)[0] for df in (demo, exam)], since, old, changed)
    if reached:
        table.merge(*[split_by_release(df, since)[1] for df in (demo, exam)], reached, inputs)
    return table.persons()


def release_impact_from(demo: DataFrame, exam: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Persons whose harmonized values differ with and without the releases after the cutoff.

    Both versions come from one pass: per-release values are reduced once to the
    latest value over all releases (b) and over releases up to the cutoff (a), and
    so are demographics rows. No second harmonization and no join of two person tables.
    """
    t = _ts(cutoff)
    old = F.col("released_at") <= t
    ev = H.clean_values(exam).filter(F.col("variable").isin(H.SOURCE_VARIABLES))
    per_release = ev.groupBy(*KEY, "variable", "released_at").agg(F.max("value").alias("value"))
    wide = per_release.repartition(*KEY).groupBy(*KEY).agg(*[
        F.max_by("value", F.when((F.col("variable") == v) & known, F.col("released_at"))).alias(f"{p}_{v}")
        for p, known in (("a", old), ("b", F.lit(True))) for v in H.SOURCE_VARIABLES
    ])
    # Structs compare field by field with NULL lowest, so the largest one is the row that counts.
    row = F.struct("released_at", *[nan_to_null(c).alias(c) for c in ("WTMEC2YR", "INDFMPIR", "WTMECPRP")])
    newest = demo.groupBy(*KEY).agg(F.max(F.when(old, row)).alias("a"), F.max(row).alias("b"))
    d = newest.select(*KEY, F.col("a").isNotNull().alias("_in_a"), *[F.col(f"{p}.{c}").alias(f"{p}_{c}") for p in "ab" for c in presets.EXAM_WEIGHT_COLUMNS])
    j = d.join(wide, KEY, "left")
    canon = []
    for p in ("a_", "b_"):
        for name, sources in presets.COMPONENT_CROSSWALK.items():
            canon.append(F.coalesce(*[F.col(p + s) for s in sources]).alias(p + name))
        canon.append(F.coalesce(F.col(p + "WTMEC2YR"), F.col(p + "WTMECPRP")).alias(p + "weight_exam"))
    base = j.select(*KEY, "_in_a", *canon)
    derived = {p: clinical_columns(p) for p in ("a_", "b_")}
    values = {
        p: {c: (F.col(p + "weight_exam") if c == "weight_exam" else derived[p][c]) for c in IMPACT_COLUMNS}
        for p in ("a_", "b_")
    }
    diffs = F.concat_ws(
        ",", *[F.when(~values["a_"][c].eqNullSafe(values["b_"][c]), F.lit(c)) for c in IMPACT_COLUMNS]
    )
    changed = F.when(~F.col("_in_a"), F.lit("added")).otherwise(diffs)
    return base.select(
        *KEY,
        changed.alias("changed"),
        F.when(F.col("_in_a"), values["a_"]["chd_composite"]).alias("chd_before"),
        values["b_"]["chd_composite"].alias("chd_after"),
        F.when(F.col("_in_a"), values["a_"]["weight_exam"]).alias("weight_before"),
        values["b_"]["weight_exam"].alias("weight_after"),
    ).filter(F.col("changed") != "")


def release_impact(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Persons whose outcome, weight or risk flags change once releases after the cutoff count."""
    return release_impact_from(tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir), cutoff)


class StopRequested(RuntimeError):
    """Raised to simulate a run stopped after some cycles."""


def resume_harmonization_job(
    spark: SparkSession, data_dir: str, root: str, stop_after: int | None = None
) -> DataFrame:
    """Harmonize one cycle at a time; finished cycles are recorded and skipped on restart.

    Each cycle is written whole into a folder of its own and only then recorded, together with what tells its
    input from any other. So an unfinished cycle is rewritten whole on the next run, and so is one whose rows have
    changed since. The raw tables are read once to compare the inputs, and once more to lay the rows of all
    cycles that are due into partitions, which the cycles are then harmonized from.
    """
    root = root.rstrip("/")
    demo, exam = tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir)
    inputs = {cycle: prints for cycle, prints in input_prints(demo, exam)[1].items() if prints[0]}
    number, state = current_state(spark, root)
    done = {cycle: entry for cycle, entry in state.items() if cycle in inputs}
    due = [cycle for cycle in inputs if done.get(cycle, {}).get("input") != inputs[cycle]]
    schema = H.harmonize_continuous(demo, exam).drop("cycle").schema
    if due:
        chosen = clean_name("variable").isin(H.SOURCE_VARIABLES)
        demo = replace_table(demo.where(F.col("cycle").isin(due)), f"{root}/due_demo", ["cycle"])
        exam = replace_table(exam.where(F.col("cycle").isin(due) & chosen), f"{root}/due_values", ["cycle"])
    for finished, cycle in enumerate(due):
        if stop_after is not None and finished >= stop_after:
            raise StopRequested(f"stopped before cycle {cycle}")
        folder = f"harmonized/run={uuid.uuid4().hex[:8]}/cycle={cycle}"
        out = H.harmonize_continuous(*[df.where(F.col("cycle") == cycle) for df in (demo, exam)])
        out.drop("cycle").write.parquet(f"{root}/{folder}")
        done[cycle] = {"folder": folder, "input": inputs[cycle]}
        change_state(spark, root, number, done)
        number += 1
    if not done:
        return H.harmonize_continuous(demo, exam)
    schema = StructType([*schema.fields, StructField("cycle", StringType())])
    rows = spark.read.schema(schema).option("basePath", f"{root}/harmonized").parquet(*[f"{root}/{entry['folder']}" for entry in done.values()])
    return rows.select(*H.HARMONIZED_COLUMNS)
