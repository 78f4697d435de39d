"""Harmonization of raw survey releases into one person-level table.

Raw inputs are long and multi-release: demographics carry one row per person
per file release, and component values one row per person, variable and
release. The latest-release rule picks, per person, the demographics row with
the latest release and, per variable, the values of its latest release (the
largest non-missing one when that release disagrees with itself).

Component values are first reduced per (person, variable, release) with
map-side partial aggregation, so repeated copies collapse before any shuffle
(a group of copies may be a large share of the table). The widening to one
row per person and the join onto demographics then share one partitioning on
(cycle, SEQN).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions import clinical
from surveyspark.functions.columns import clean_name, era_of_cycle, int_code, nan_to_null

PERSON_KEY = ["cycle", "SEQN"]

# Every source variable the crosswalk reads, in a stable order.
SOURCE_VARIABLES = list(dict.fromkeys(chain.from_iterable(presets.COMPONENT_CROSSWALK.values())))

DEMO_VALUE_COLUMNS = [c for c in presets.DEMO_COLUMNS if c not in ("SEQN", "cycle", "file_name", "released_at")]


def clean_values(exam: DataFrame) -> DataFrame:
    """Component values with names upper-cased and trimmed and NaN as NULL."""
    return exam.select(
        "SEQN",
        "cycle",
        "file_name",
        clean_name("variable").alias("variable"),
        nan_to_null("value").alias("value"),
        "released_at",
    )


def latest_release_values(exam: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Per (cycle, SEQN, variable): the latest release and its largest non-missing value.

    Output: cycle, SEQN, variable, value, released_at, n_rows (all rows of the
    key over every release).
    """
    ev = clean_values(exam)
    if variables is not None:
        ev = ev.filter(F.col("variable").isin(variables))
    return latest_of_releases(ev.withColumn("n_rows", F.lit(1)))


def latest_of_releases(rows: DataFrame) -> DataFrame:
    """The latest release per (cycle, SEQN, variable) with its largest value, and the sum of n_rows.

    Its own results may be among the rows, so parts can be reduced first and then together.
    """
    per_release = rows.groupBy(*PERSON_KEY, "variable", "released_at").agg(F.max("value").alias("value"), F.sum("n_rows").alias("n_rows"))
    # All rows of a person stay together from here on, which also serves later steps that need them so.
    return per_release.repartition(*PERSON_KEY).groupBy(*PERSON_KEY, "variable").agg(
        F.max_by("value", "released_at").alias("value"),
        F.max("released_at").alias("released_at"),
        F.sum("n_rows").alias("n_rows"),
    )


def latest_values_wide(exam: DataFrame, variables: list[str] = SOURCE_VARIABLES) -> DataFrame:
    """One row per (cycle, SEQN) with one column per source variable (latest-release rule).

    The per-release maximum is pre-aggregated map-side. Its rows are then dealt
    out by person once, and one aggregate finds the latest release of each
    variable and widens them. So a task holds no row per person and variable,
    and no wide rows of persons whose other variables lie elsewhere.
    """
    ev = clean_values(exam).filter(F.col("variable").isin(variables))
    per_release = ev.groupBy(*PERSON_KEY, "variable", "released_at").agg(F.max("value").alias("value"))
    return per_release.repartition(*PERSON_KEY).groupBy(*PERSON_KEY).agg(
        *[F.max_by("value", F.when(F.col("variable") == v, F.col("released_at"))).alias(v) for v in variables]
    )


def widen_latest(values: DataFrame, variables: list[str] = SOURCE_VARIABLES) -> DataFrame:
    """The same from cleaned rows that hold one value per person and variable already, with a single shuffle."""
    return values.filter(F.col("variable").isin(variables)).groupBy(*PERSON_KEY).agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables]
    )


def latest_demographics(demo: DataFrame) -> DataFrame:
    """Per (cycle, SEQN) the demographics row of the latest release.

    Rows sharing that release are ordered by the larger exam weight, then the
    larger income ratio (NULL and NaN lowest). NaN becomes NULL in every column.
    n_releases counts the distinct releases seen for the person.
    """
    cleaned = demo.select(
        "SEQN", "cycle", "file_name", *[nan_to_null(c).alias(c) for c in DEMO_VALUE_COLUMNS], "released_at"
    )
    w = Window.partitionBy(*PERSON_KEY).orderBy(
        F.col("released_at").desc(),
        F.col("WTMEC2YR").desc_nulls_last(),
        F.col("INDFMPIR").desc_nulls_last(),
    )
    wk = Window.partitionBy(*PERSON_KEY)
    return (
        cleaned.withColumn("_rn", F.row_number().over(w))
        .withColumn("n_releases", F.size(F.collect_set("released_at").over(wk)).cast("bigint"))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def exam_weight(df_cols_prefix: str = "") -> Column:
    """The exam weight: WTMEC2YR, else WTMECPRP (the 2017-2020 name)."""
    return F.coalesce(*[F.col(df_cols_prefix + c) for c in presets.EXAM_WEIGHT_COLUMNS])


def canonical_demographics() -> list[Column]:
    """Canonical demographics columns, design columns and covariates of a latest demographics row."""
    return [
        *[F.col(source).alias(name) for name, source in presets.DEMO_CROSSWALK.items()],
        exam_weight().alias("weight_exam"),
        *[F.coalesce(*sources).alias(name) for name, sources in presets.COVARIATE_CROSSWALK.items()],
    ]


def canonical_components(components: Sequence[str] | None = None) -> dict[str, Column]:
    """Canonical component columns from the wide source variables (first present wins).

    With `components`, all other columns are NULL.
    """
    return {
        name: F.coalesce(*[F.col(s) for s in sources]) if components is None or name in components else F.lit(None).cast("double")
        for name, sources in presets.COMPONENT_CROSSWALK.items()
    }


def merged_persons(
    demo: DataFrame, exam: DataFrame, components: Sequence[str] | None = None,
    widen: Callable[[DataFrame, list[str]], DataFrame] = latest_values_wide,
) -> DataFrame:
    """Latest demographics left-joined to latest component values, with canonical names.

    Persons found only in the component values are left out. Columns: cycle,
    SEQN, age, sex, race_eth, pir, weight_exam, strata, psu (doubles as stored),
    the canonical component columns and the covariates. `components` names those that the
    caller needs: only their source variables are read, the rest is NULL. `widen` gives one row per person.
    """
    d = latest_demographics(demo)
    wanted = presets.COMPONENT_CROSSWALK if components is None else {c: presets.COMPONENT_CROSSWALK[c] for c in components}
    v = widen(exam, list(dict.fromkeys(chain.from_iterable(wanted.values()))))
    return d.join(v, PERSON_KEY, "left").select(
        *PERSON_KEY,
        *canonical_demographics(),
        *[c.alias(n) for n, c in canonical_components(components).items()],
    )


MERGED_COLUMNS = [
    "cycle", "SEQN", "age", "sex", "race_eth", "pir", "weight_exam", "strata", "psu",
    *presets.COMPONENT_CROSSWALK.keys(),
]

CLINICAL_COLUMNS = list(clinical.CLINICAL_NAMES)

HARMONIZED_COLUMNS = [
    "cycle", "SEQN", "era", "age", "sex", "race_eth", "weight_exam", "strata", "psu",
    *CLINICAL_COLUMNS,
]


def harmonized_persons(
    demo: DataFrame, exam: DataFrame, components: Sequence[str] | None = None,
    widen: Callable[[DataFrame, list[str]], DataFrame] = latest_values_wide,
) -> DataFrame:
    """The merged person table plus era and the derived clinical columns (all columns kept).

    Clinical columns are right only where `components` has all they are derived from.
    """
    merged = merged_persons(demo, exam, components, widen)
    derived = clinical.clinical_columns()
    return merged.select(
        *MERGED_COLUMNS,
        *presets.COVARIATE_CROSSWALK,
        era_of_cycle("cycle").alias("era"),
        *[c.alias(n) for n, c in derived.items()],
    )


def harmonize_continuous(demo: DataFrame, exam: DataFrame) -> DataFrame:
    """Person-level table of the continuous cycles with era and clinical indicators."""
    return to_harmonized(harmonized_persons(demo, exam))


def harmonize_latest(demo: DataFrame, values: DataFrame) -> DataFrame:
    """The same table from values that are reduced to the latest per person and variable already."""
    return to_harmonized(harmonized_persons(demo, values, widen=widen_latest))


def to_harmonized(persons: DataFrame) -> DataFrame:
    """Project a harmonized_persons table to the published harmonized columns and types."""
    return persons.select(
        "cycle",
        "SEQN",
        "era",
        "age",
        int_code("sex").alias("sex"),
        int_code("race_eth").alias("race_eth"),
        "weight_exam",
        int_code("strata").alias("strata"),
        int_code("psu").alias("psu"),
        *CLINICAL_COLUMNS,
    )


def derive_clinical_flags(demo: DataFrame, exam: DataFrame) -> DataFrame:
    """Outcome, LDL, blood-pressure means, risk flags and smoking status per person."""
    return harmonized_persons(demo, exam).select("cycle", "SEQN", *CLINICAL_COLUMNS)


def merge_components(demo: DataFrame, exam: DataFrame) -> DataFrame:
    """Each person's latest component values widened onto demographics, canonical names."""
    return merged_persons(demo, exam).select(*MERGED_COLUMNS)


def orphan_component_rows(exam: DataFrame, demo: DataFrame) -> DataFrame:
    """Component rows of persons that have no demographics row in their cycle."""
    persons = demo.select(*PERSON_KEY).distinct()
    return exam.join(persons, PERSON_KEY, "left_anti")


def pool_cycle_weights(harmonized: DataFrame, weight: str = "weight_exam", era: str = "era") -> DataFrame:
    """Weights divided by the number of pooled two-year cycles in four-cycle eras."""
    factor = F.coalesce(
        F.try_element_at(
            F.create_map(*[F.lit(x) for x in chain.from_iterable(presets.POOLED_CYCLE_FACTORS.items())]),
            F.col(era),
        ),
        F.lit(1),
    ).cast("int")
    return harmonized.select(
        "cycle", "SEQN", era, weight, factor.alias("factor"), (F.col(weight) / factor).alias("pooled_weight")
    )


def pooled_weight_column(weight: str, era: str = "era") -> Column:
    """The weight divided by the pooled-cycle factor of its era (1 outside four-cycle eras)."""
    factor = F.coalesce(
        F.try_element_at(
            F.create_map(*[F.lit(x) for x in chain.from_iterable(presets.POOLED_CYCLE_FACTORS.items())]),
            F.col(era),
        ),
        F.lit(1),
    )
    return F.col(weight) / factor
