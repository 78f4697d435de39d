"""Joins with a small side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 50_000


def small(side: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the side has few rows; a larger one is shuffled by its key as usual."""
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side
