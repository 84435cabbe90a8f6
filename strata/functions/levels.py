"""Audit message levels and their order of severity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit levels, least to most severe.
LEVELS = ("TRACE", "DEBUG", "INFO", "WARNING", "ERROR", "FATAL")
FAILURE_LEVELS = ("ERROR", "FATAL")
DEFAULT_LEVEL = "INFO"


def level_rank(c: Column) -> Column:
    """1 for TRACE up to 6 for FATAL; 0 for an unknown level."""
    return F.array_position(F.array(*[F.lit(v) for v in LEVELS]), c)


def level_name(rank: Column) -> Column:
    """Inverse of ``level_rank``; null for 0."""
    return F.when(rank > 0, F.element_at(F.array(*[F.lit(v) for v in LEVELS]), rank.cast("int")))
