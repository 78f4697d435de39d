"""Shared building blocks of the study: harmonized tables and analysis cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import age_band, era_number
from surveyspark.operators import harmonize as H
from surveyspark.operators import legacy as L
from surveyspark.operators.cohort import cohort_condition
from surveyspark.operators.survey import SurveyDesign
from surveyspark.sources import tables


# Components behind the heart-disease outcome and behind smoking status.
OUTCOME = ("chd", "angina", "mi")
SMOKING = ("smoke_100", "smoke_now")
MEASURED = ("sbp1", "sbp2", "sbp3", "dbp1", "dbp2", "dbp3", "bmi", "tchol", "hba1c")


def continuous_persons(spark: SparkSession, data_dir: str, components: Sequence[str] | None = None) -> DataFrame:
    """Merged and derived columns per person of the continuous cycles.

    A report names the components it needs, so that only their variables are read.
    """
    return H.harmonized_persons(tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir), components)


def harmonized(spark: SparkSession, data_dir: str, components: Sequence[str] | None = None) -> DataFrame:
    """The person-level table of the continuous cycles."""
    return H.to_harmonized(continuous_persons(spark, data_dir, components))


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonized legacy wave."""
    return L.harmonize_legacy(tables.legacy_lines(spark, data_dir))


def full_period_from(legacy_df: DataFrame, persons: DataFrame) -> DataFrame:
    return L.build_full_period(legacy_df, L.continuous_full_period(persons))


def full_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-column table of the legacy wave and all continuous cycles."""
    return full_period_from(legacy(spark, data_dir), continuous_persons(spark, data_dir, OUTCOME))


def full_period_with(spark: SparkSession, data_dir: str, components: Sequence[str], more: Sequence[str]) -> DataFrame:
    """The full-period table with more person columns; a wave that lacks one has NULL in it."""
    old = L.legacy_persons(tables.legacy_lines(spark, data_dir))
    new = continuous_persons(spark, data_dir, components)
    old = old.select(*L.FULL_PERIOD_COLUMNS, *[c for c in more if c in old.columns])
    return old.unionByName(L.continuous_full_period(new, [c for c in more if c in new.columns]), allowMissingColumns=True)


def full_cohort(full: DataFrame) -> DataFrame:
    """Cohort K of the full period: adults, known outcome, positive exam weight."""
    return full.filter(cohort_condition("RIDAGEYR", "chd_composite", "WTMEC2YR"))


def full_design(cohort: DataFrame, weight: str = "WTMEC2YR") -> SurveyDesign:
    return SurveyDesign(cohort, "SDMVSTRA", "SDMVPSU", weight).check()


def continuous_cohort(harm: DataFrame) -> DataFrame:
    """Cohort of the continuous cycles: adults, known outcome, positive weight."""
    return harm.filter(cohort_condition("age", "chd_composite", "weight_exam"))


def listed_eras(df: DataFrame, era: str = "era", eras: list[str] | None = None) -> DataFrame:
    return df.filter(F.col(era).isin(eras or presets.ERAS))


def with_bands(df: DataFrame, age: str, open_top: bool) -> DataFrame:
    return df.withColumn("age_band", age_band(age, None if open_top else presets.SIMPLE_AGE_UPPER))


def model_frame(cohort: DataFrame, weight: str = "WTMEC2YR") -> DataFrame:
    """Design matrix of the age-adjusted trend model over listed eras.

    Columns: cycle, SEQN, y, era_num, one 0/1 indicator per age band above
    20-29 (80+ open above), w, stratum, psu.
    """
    k = listed_eras(cohort)
    age = F.col("RIDAGEYR")
    indicators = []
    for i, label in enumerate(presets.AGE_BAND_LABELS[1:], start=1):
        lo = presets.AGE_BREAKS[i]
        hi = presets.AGE_BREAKS[i + 1] if i + 1 < len(presets.AGE_BREAKS) else None
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        indicators.append(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)).alias(band_column(label)))
    return k.select(
        "cycle",
        "SEQN",
        F.col("chd_composite").alias("y"),
        era_number("era").cast("int").alias("era_num"),
        *indicators,
        F.col(weight).alias("w"),
        F.col("SDMVSTRA").alias("stratum"),
        F.col("SDMVPSU").alias("psu"),
    )


def band_column(label: str) -> str:
    """Indicator column name of an age band: 30-39 -> age_30_39, 80+ -> age_80_plus."""
    return "age_" + label.replace("-", "_").replace("+", "_plus")


# ---- Reference SQL (DuckDB) over the raw tables, used by the tests -------------

def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _wide_columns() -> str:
    from surveyspark.operators.harmonize import SOURCE_VARIABLES

    return ",\n    ".join(f"max(value) FILTER (WHERE variable = '{v}') AS {v}" for v in SOURCE_VARIABLES)


def _canonical_columns() -> str:
    parts = []
    for name, sources in presets.COMPONENT_CROSSWALK.items():
        src = ", ".join(f"w.{s}" for s in sources)
        parts.append(f"coalesce({src}) AS {name}" if len(sources) > 1 else f"w.{sources[0]} AS {name}")
    return ",\n    ".join(parts)


def _era_case(c: str) -> str:
    whens = " ".join(f"WHEN '{cy}' THEN '{era}'" for cy, era in presets.CYCLE_ERAS.items())
    return f"CASE {c} {whens} ELSE '{presets.UNKNOWN_ERA}' END"


_DEMO_VALUES = [
    "RIDAGEYR", "RIAGENDR", "RIDRETH1", "RIDRETH3", "DMDEDUC2", "INDFMPIR", "WTINT2YR", "WTINTPRP", "WTMEC2YR", "WTMECPRP", "SDMVPSU", "SDMVSTRA",
]

# CTEs ending in `persons`: the merged and derived person table of the continuous cycles.
HARMONIZED_PERSONS_SQL = f"""
ev AS (
  SELECT cycle, SEQN, upper(trim(variable)) AS variable, {_nn('value')} AS value, released_at
  FROM exam_values
),
per_release AS (
  SELECT cycle, SEQN, variable, released_at, max(value) AS value
  FROM ev GROUP BY cycle, SEQN, variable, released_at
),
latest_values AS (
  SELECT cycle, SEQN, variable, value FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle, SEQN, variable ORDER BY released_at DESC) AS rn
    FROM per_release) t WHERE rn = 1
),
wide AS (
  SELECT cycle, SEQN,
    {_wide_columns()}
  FROM latest_values GROUP BY cycle, SEQN
),
demo_clean AS (
  SELECT SEQN, cycle, file_name, released_at, {", ".join(f"{_nn(c)} AS {c}" for c in _DEMO_VALUES)}
  FROM demo_records
),
demo_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle, SEQN
      ORDER BY released_at DESC, WTMEC2YR DESC NULLS LAST, INDFMPIR DESC NULLS LAST) AS rn
    FROM demo_clean) t WHERE rn = 1
),
merged AS (
  SELECT d.cycle, d.SEQN, d.RIDAGEYR AS age, d.RIAGENDR AS sex, d.RIDRETH1 AS race_eth, d.INDFMPIR AS pir,
    coalesce(d.WTMEC2YR, d.WTMECPRP) AS weight_exam, d.SDMVSTRA AS strata, d.SDMVPSU AS psu,
    d.DMDEDUC2 AS education, d.RIDRETH3 AS race_detailed, coalesce(d.WTINT2YR, d.WTINTPRP) AS weight_interview,
    {_canonical_columns()}
  FROM demo_latest d LEFT JOIN wide w ON d.cycle = w.cycle AND d.SEQN = w.SEQN
),
means AS (
  SELECT *,
    CASE WHEN trigly < 400 THEN tchol - hdl - trigly / 5.0 END AS ldl_calc,
    CASE WHEN (sbp1 IS NOT NULL)::INT + (sbp2 IS NOT NULL)::INT + (sbp3 IS NOT NULL)::INT > 0
      THEN (coalesce(sbp1, 0) + coalesce(sbp2, 0) + coalesce(sbp3, 0))
           / ((sbp1 IS NOT NULL)::INT + (sbp2 IS NOT NULL)::INT + (sbp3 IS NOT NULL)::INT) END AS sbp_mean,
    CASE WHEN (dbp1 IS NOT NULL)::INT + (dbp2 IS NOT NULL)::INT + (dbp3 IS NOT NULL)::INT > 0
      THEN (coalesce(dbp1, 0) + coalesce(dbp2, 0) + coalesce(dbp3, 0))
           / ((dbp1 IS NOT NULL)::INT + (dbp2 IS NOT NULL)::INT + (dbp3 IS NOT NULL)::INT) END AS dbp_mean
  FROM merged
),
persons AS (
  SELECT *,
    {_era_case('cycle')} AS era,
    CASE WHEN chd = 1 OR angina = 1 OR mi = 1 THEN 1.0
         WHEN chd = 2 AND angina = 2 AND mi = 2 THEN 0.0 END AS chd_composite,
    CASE WHEN sbp_mean >= 130 OR dbp_mean >= 80 OR bp_med = 1 THEN 1.0 ELSE 0.0 END AS hypertension,
    CASE WHEN hba1c >= 6.5 OR glucose >= 126 OR diabetes_told = 1 OR insulin_use = 1 OR oral_dm_med = 1
         THEN 1.0 ELSE 0.0 END AS diabetes,
    CASE WHEN tchol >= 200 OR ldl_calc >= 130 THEN 1.0 ELSE 0.0 END AS hyperlipidemia,
    CASE WHEN bmi >= 30 THEN 1.0 ELSE 0.0 END AS obesity,
    CASE WHEN smoke_100 = 2 THEN 3.0
         WHEN smoke_100 = 1 AND smoke_now IN (1, 2) THEN 1.0
         WHEN smoke_100 = 1 AND smoke_now = 3 THEN 2.0 END AS smoking_status
  FROM means
)"""

# CTEs ending in `harmonized`: the published person table of the continuous cycles.
HARMONIZED_SQL = HARMONIZED_PERSONS_SQL + """,
harmonized AS (
  SELECT cycle, SEQN, era, age, CAST(sex AS INTEGER) AS sex, CAST(race_eth AS INTEGER) AS race_eth,
    weight_exam, CAST(strata AS INTEGER) AS strata, CAST(psu AS INTEGER) AS psu,
    chd_composite, ldl_calc, sbp_mean, dbp_mean, hypertension, diabetes, hyperlipidemia, obesity, smoking_status
  FROM persons
)"""


def _legacy_field(start: int, end: int) -> str:
    return f"NULLIF(trim(replace(CAST(record[{start}:{end}] AS VARCHAR), '\\x0D', '')), '')"


_LF = {name: _legacy_field(s, e) for name, (s, e) in presets.LEGACY_FIELDS.items()}
_RACE_CASE = " ".join(f"WHEN {k} THEN {v}" for k, v in presets.LEGACY_RACE_RECODE.items())

# CTEs ending in `legacy`: the harmonized legacy wave.
LEGACY_SQL = f"""
legacy_cut AS (
  SELECT line_no,
    TRY_CAST({_LF['SEQN']} AS BIGINT) AS SEQN,
    CAST(TRY_CAST({_LF['DMARETHN']} AS DOUBLE) AS INTEGER) AS DMARETHN,
    CAST(TRY_CAST({_LF['HSSEX']} AS DOUBLE) AS INTEGER) AS RIAGENDR,
    TRY_CAST({_LF['HSAGEIR']} AS DOUBLE) AS RIDAGEYR,
    TRY_CAST({_LF['DMPPIR']} AS DOUBLE) AS INDFMPIR,
    CAST(TRY_CAST({_LF['SDPPSU6']} AS DOUBLE) AS INTEGER) AS SDMVPSU,
    CAST(TRY_CAST({_LF['SDPSTRA6']} AS DOUBLE) AS INTEGER) AS SDMVSTRA,
    TRY_CAST({_LF['WTPFEX6']} AS DOUBLE) AS WTMEC2YR,
    CAST(TRY_CAST({_LF['HAD1']} AS DOUBLE) AS INTEGER) AS HAD1,
    CAST(TRY_CAST({_LF['HAD2']} AS DOUBLE) AS INTEGER) AS HAD2,
    CAST(TRY_CAST({_LF['HAD3']} AS DOUBLE) AS INTEGER) AS HAD3,
    CAST(TRY_CAST({_LF['HFA8R']} AS DOUBLE) AS INTEGER) AS HFA8R,
    CAST(TRY_CAST({_LF['HAR1']} AS DOUBLE) AS INTEGER) AS HAR1,
    CAST(TRY_CAST({_LF['HAR3']} AS DOUBLE) AS INTEGER) AS HAR3
  FROM legacy_lines
  WHERE trim(replace(CAST(record AS VARCHAR), '\\x0D', '')) <> ''
),
legacy_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY SEQN ORDER BY line_no) AS rn
    FROM legacy_cut WHERE SEQN IS NOT NULL) t WHERE rn = 1
),
legacy AS (
  SELECT SEQN, RIDAGEYR, RIAGENDR, CASE DMARETHN {_RACE_CASE} END AS RIDRETH1, INDFMPIR, WTMEC2YR,
    SDMVSTRA, SDMVPSU,
    CASE WHEN HAD1 = 1 OR HAD2 = 1 OR HAD3 = 1 THEN 1.0
         WHEN HAD1 = 2 AND HAD2 = 2 AND HAD3 = 2 THEN 0.0 END AS chd_composite,
    '{presets.LEGACY_ERA}' AS era, '{presets.LEGACY_CYCLE}' AS cycle
  FROM legacy_first
)"""

# CTEs ending in `full_period` and `k` (the full-period analysis cohort).
FULL_PERIOD_SQL = HARMONIZED_PERSONS_SQL + "," + LEGACY_SQL + """,
full_period AS (
  SELECT * FROM legacy
  UNION ALL
  SELECT CAST(SEQN AS BIGINT), age, CAST(sex AS INTEGER), CAST(race_eth AS INTEGER), pir, weight_exam,
    CAST(strata AS INTEGER), CAST(psu AS INTEGER), chd_composite, era, cycle
  FROM persons
),
k AS (
  SELECT * FROM full_period WHERE RIDAGEYR >= 20 AND chd_composite IS NOT NULL AND WTMEC2YR > 0
)"""


def design_se_sql(rows: str, y: str, w: str, design_by: list[str], by: list[str]) -> str:
    """CTEs `est` of the design-based mean and variance per group, over CTE `rows`.

    Columns of `rows`: the group columns, h (stratum), j (PSU), w and y as named.
    """
    dk = ["0 AS all_"] + design_by
    gk = ["all_"] + design_by + [b for b in by if b not in design_by]
    g = ", ".join(gk)
    dks = ", ".join(["all_"] + design_by)
    on_g = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in gk)
    on_n = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ["all_"] + design_by + ["h"])
    sel_g = ", ".join(f"a.{c}" for c in gk)
    return f"""
r0 AS (SELECT *, 0 AS all_ FROM {rows}),
psu_tot AS (
  SELECT {g}, h, j,
    sum(CASE WHEN {y} IS NOT NULL AND {w} IS NOT NULL THEN {w} END) AS sw,
    sum(CASE WHEN {y} IS NOT NULL AND {w} IS NOT NULL THEN {w} * {y} END) AS swy,
    count(CASE WHEN {y} IS NOT NULL AND {w} IS NOT NULL THEN 1 END) AS n
  FROM r0 GROUP BY {g}, h, j
),
nh AS (SELECT {dks}, h, count(DISTINCT coalesce(j, -1)) AS nh FROM psu_tot GROUP BY {dks}, h),
grp AS (SELECT {g}, sum(sw) AS W, sum(swy) / sum(sw) AS p, sum(n) AS n FROM psu_tot GROUP BY {g}),
z AS (
  SELECT {sel_g}, a.h, (a.swy - b.p * a.sw) / b.W AS z
  FROM psu_tot a JOIN grp b ON {on_g} WHERE a.n > 0
),
st AS (SELECT {g}, h, sum(z) AS s1, sum(z * z) AS s2 FROM z GROUP BY {g}, h),
stv AS (
  SELECT {sel_g}, CASE WHEN b.nh > 1 THEN (b.nh * a.s2 - a.s1 * a.s1) / (b.nh - 1) ELSE 0 END AS term
  FROM st a JOIN nh b ON {on_n}
),
v AS (SELECT {g}, sum(term) AS var FROM stv GROUP BY {g}),
est AS (
  SELECT {sel_g}, CAST(a.n AS BIGINT) AS n, a.p AS mean, greatest(coalesce(b.var, 0), 0) AS var,
    sqrt(greatest(coalesce(b.var, 0), 0)) AS se
  FROM grp a LEFT JOIN v b ON {on_g}
)"""


def age_band_sql(age: str, open_top: bool) -> str:
    """SQL CASE for the ten-year bands (last band [80, 120) unless open above)."""
    b, labels = presets.AGE_BREAKS, presets.AGE_BAND_LABELS
    whens = []
    for i, label in enumerate(labels):
        lo = b[i]
        hi = b[i + 1] if i + 1 < len(b) else (None if open_top else presets.SIMPLE_AGE_UPPER)
        cond = f"{age} >= {lo}" + ("" if hi is None else f" AND {age} < {hi}")
        whens.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(whens) + " END"


def std_weight_sql(band: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in presets.STANDARD_POPULATION.items())
    return f"CASE {band} {whens} END"


def label_sql(c: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {k!r} THEN {v!r}" if isinstance(k, str) else f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {c} {whens} END"


LISTED_ERAS_SQL = ", ".join(f"'{e}'" for e in presets.ERAS)
