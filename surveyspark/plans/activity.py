"""Physical activity of persons, and of adults per era."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.functions.columns import era_of_cycle
from surveyspark.operators.activity import ACTIVITY_COLUMNS, activity_persons
from surveyspark.operators.survey import SurveyDesign, survey_means
from surveyspark.plans import study
from surveyspark.session import lasting_folder
from surveyspark.sources import tables
from surveyspark.sources.sinks import replace_table, write_report_csv


def activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    persons = activity_persons(tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir))
    return persons.select("cycle", "SEQN", *ACTIVITY_COLUMNS)


def harmonize_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity answers and weekly minutes of every person; returns the written table."""
    return replace_table(activity_table(spark, data_dir), f"{lasting_folder(spark, 'activity', data_dir)}/activity", ["cycle"])


def _measures() -> dict[str, Column]:
    """Shares as 0/1 columns, one for each level of an answer with more than two, and the weekly minutes."""
    found = {}
    for name, (_, codes) in presets.ACTIVITY_ANSWERS.items():
        for code in codes if len(codes) > 2 else codes[:1]:
            found[name if len(codes) == 2 else f"{name}_{code}"] = (F.col(name) == code).cast("double")
    return found | {"weekly_min": F.col("weekly_min")}


def activity_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    persons = activity_persons(tables.demo_records(spark, data_dir), tables.exam_values(spark, data_dir))
    adults = persons.where("age >= 20 AND weight_exam > 0")
    cells = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in _measures().items()])
    stacked = adults.select(era_of_cycle("cycle").alias("era"), "strata", "psu", "weight_exam", F.inline(cells))
    est = survey_means(SurveyDesign(stacked, "strata", "psu", "weight_exam"), "value", by=["era", "measure"])
    return est.where("n > 0").select("era", "measure", "n", "mean", "se")


def survey_activity_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design-based shares of active adults and mean weekly minutes per era, written as a report."""
    return write_report_csv(activity_by_era(spark, data_dir), f"{lasting_folder(spark, 'reports', data_dir)}/survey_activity_by_era", ["era", "measure"])


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

HARMONIZE_ACTIVITY_SQL = "WITH " + study.HARMONIZED_PERSONS_SQL + """,
a AS (
  SELECT cycle, SEQN, variable, value FROM latest_values WHERE variable LIKE 'PA%'
),
p AS (PIVOT_PLACEHOLDER),
m AS (
  SELECT d.cycle, d.SEQN, d.strata, d.psu, d.age, d.weight_exam, d.era,
    CASE WHEN PAQ605 IN (1, 2) THEN PAQ605 END AS vigorous_work,
    CASE WHEN PAQ620 IN (1, 2) THEN PAQ620 END AS moderate_work,
    CASE WHEN PAQ650 IN (1, 2) THEN PAQ650 END AS vigorous_rec,
    CASE WHEN PAQ665 IN (1, 2) THEN PAQ665 END AS moderate_rec,
    CASE WHEN PAQ100 IN (1, 2) THEN PAQ100 END AS vigorous_activity,
    CASE WHEN PAQ180 IN (1, 2, 3, 4) THEN PAQ180 END AS moderate_activity,
    CASE WHEN PAQ605 = 2 THEN 0 WHEN PAQ605 = 1 AND PAQ610 BETWEEN 1 AND 7 AND PAD615 <= 1440 THEN PAQ610 * PAD615 END AS vigorous_work_min,
    CASE WHEN PAQ620 = 2 THEN 0 WHEN PAQ620 = 1 AND PAQ625 BETWEEN 1 AND 7 AND PAD630 <= 1440 THEN PAQ625 * PAD630 END AS moderate_work_min,
    CASE WHEN PAQ650 = 2 THEN 0 WHEN PAQ650 = 1 AND PAQ655 BETWEEN 1 AND 7 AND PAD660 <= 1440 THEN PAQ655 * PAD660 END AS vigorous_rec_min,
    CASE WHEN PAQ665 = 2 THEN 0 WHEN PAQ665 = 1 AND PAQ670 BETWEEN 1 AND 7 AND PAD675 <= 1440 THEN PAQ670 * PAD675 END AS moderate_rec_min
  FROM persons d LEFT JOIN p ON d.cycle = p.cycle AND d.SEQN = p.SEQN
),
activity AS (SELECT *, vigorous_work_min + moderate_work_min + vigorous_rec_min + moderate_rec_min AS weekly_min FROM m)
SELECT * FROM activity""".replace(
    "PIVOT_PLACEHOLDER",
    "SELECT cycle, SEQN, "
    + ", ".join(
        f"max(value) FILTER (WHERE variable = '{v}') AS {v}"
        for v in "PAQ605 PAQ610 PAD615 PAQ620 PAQ625 PAD630 PAQ650 PAQ655 PAD660 PAQ665 PAQ670 PAD675 PAQ100 PAQ180".split()
    )
    + " FROM a GROUP BY cycle, SEQN",
)

SURVEY_ACTIVITY_BY_ERA_SQL = HARMONIZE_ACTIVITY_SQL.removesuffix("\nSELECT * FROM activity") + """,
d AS (SELECT * FROM activity WHERE age >= 20 AND weight_exam > 0),
rows AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT era, '{measure}' AS measure, strata AS h, psu AS j, weight_exam AS w, CAST({value} AS DOUBLE) AS y FROM d"
    for measure, value in {
        "vigorous_work": "vigorous_work = 1", "moderate_work": "moderate_work = 1", "vigorous_rec": "vigorous_rec = 1",
        "moderate_rec": "moderate_rec = 1", "vigorous_activity": "vigorous_activity = 1",
        "moderate_activity_1": "moderate_activity = 1", "moderate_activity_2": "moderate_activity = 2",
        "moderate_activity_3": "moderate_activity = 3", "moderate_activity_4": "moderate_activity = 4", "weekly_min": "weekly_min",
    }.items()
) + "\n)," + study.design_se_sql("rows", "y", "w", [], ["era", "measure"]) + """
SELECT era, measure, n, mean, se FROM est WHERE n > 0"""
