"""General column helpers built from Spark SQL functions (they stay inside codegen)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark import presets


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN sorts above every number in Spark, so every source converts it to NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clean_name(c: str | Column) -> Column:
    """Variable names compare upper-cased and trimmed."""
    return F.upper(F.trim(col_of(c)))


def is_true(cond: Column) -> Column:
    """A NULL comparison counts as false."""
    return F.coalesce(cond, F.lit(False))


def flag(cond: Column) -> Column:
    """1.0 when the condition holds, else 0.0 (unknown inputs included)."""
    return F.when(is_true(cond), F.lit(1.0)).otherwise(F.lit(0.0))


def lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Map codes through a literal map; unlisted codes give the default (NULL)."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    out = F.try_element_at(m, col_of(c))
    return out if default is None else F.coalesce(out, F.lit(default))


def era_of_cycle(cycle: str | Column) -> Column:
    return lookup(cycle, presets.CYCLE_ERAS, presets.UNKNOWN_ERA)


def era_label(era: str | Column) -> Column:
    return lookup(era, presets.ERA_LABELS)


def era_number(era: str | Column) -> Column:
    return lookup(era, presets.ERA_NUM)


def age_band(age: str | Column, upper: float | None = None) -> Column:
    """Left-closed ten-year bands from 20; the last band is [80, upper) or open."""
    age = col_of(age)
    breaks = presets.AGE_BREAKS
    labels = presets.AGE_BAND_LABELS
    expr = None
    for i, label in enumerate(labels):
        lo = breaks[i]
        hi = breaks[i + 1] if i + 1 < len(breaks) else upper
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def standard_weight(band: str | Column) -> Column:
    return lookup(band, presets.STANDARD_POPULATION)


def int_code(c: str | Column) -> Column:
    """Codes stored as doubles narrowed to int; NaN and non-integral overflow give NULL."""
    return nan_to_null(c).try_cast("int")
