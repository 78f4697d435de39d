"""Physical activity: two questionnaires brought to one set of answers and weekly minutes."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark import presets
from surveyspark.operators import harmonize as H

VARIABLES = [*[variable for variable, _ in presets.ACTIVITY_ANSWERS.values()], *chain.from_iterable(presets.ACTIVITY_TIMES.values())]
ACTIVITY_COLUMNS = [*presets.ACTIVITY_ANSWERS, *[f"{name}_min" for name in presets.ACTIVITY_TIMES], "weekly_min"]


def _answer(name: str) -> Column:
    variable, codes = presets.ACTIVITY_ANSWERS[name]
    return F.when(F.col(variable).isin(codes), F.col(variable))


def _minutes(name: str) -> Column:
    """Minutes a week: 0 without the activity, NULL when its days or minutes are unknown."""
    days, minutes = (F.col(variable) for variable in presets.ACTIVITY_TIMES[name])
    known = days.between(1, presets.DAYS_A_WEEK) & minutes.between(0, presets.MINUTES_A_DAY)
    return F.when(_answer(name) == 2, 0.0).when((_answer(name) == 1) & known, days * minutes)


def activity_persons(demo: DataFrame, exam: DataFrame) -> DataFrame:
    """Every person with demographics, with the canonical demographics and the activity columns.

    The questionnaire of the early cycles has no minutes, so they are NULL there.
    """
    minutes = {name: _minutes(name) for name in presets.ACTIVITY_TIMES}
    return H.latest_demographics(demo).join(H.latest_values_wide(exam, VARIABLES), H.PERSON_KEY, "left").select(
        *H.PERSON_KEY,
        *H.canonical_demographics(),
        *[_answer(name).alias(name) for name in presets.ACTIVITY_ANSWERS],
        *[value.alias(f"{name}_min") for name, value in minutes.items()],
        reduce(Column.__add__, minutes.values()).alias("weekly_min"),
    )
