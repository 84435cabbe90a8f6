"""Small helpers for array expressions evaluated inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once.

    The optimizer may inline an expression into a lambda that runs for every
    element; a value bound to a lambda variable is safe from that.
    """
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum of an array of numbers, as long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))


def covered(starts: Column, length: Column | int) -> Column:
    """Positions covered by equally long spans that begin at the given ascending starts."""
    size = F.lit(length) if isinstance(length, int) else length
    return let(starts, lambda p: total(F.transform(p, lambda x, i: F.least(size, F.get(p, i + 1) - x))))


def widen(values: Column, width: int, to: int, combine: Callable[..., Column] = F.xxhash64) -> Column:
    """Values of runs of `to` items from those of runs of `width`: hashes, or with F.least the smallest item.

    Two overlapping runs determine the run they cover, so each pass at most
    doubles the width. The last to - width entries are not full runs.
    """
    def joined(v: Column) -> Column:
        return F.transform(v, lambda x, i: combine(x, F.get(v, i + step)))

    while width < to:
        step = min(width, to - width)
        values = let(values, joined)
        width += step
    return values


def running_total(values: Column, most: int = 1 << 24) -> Column:
    """Sums of each item and all before it, for arrays of at most `most` numbers."""
    def added(v: Column) -> Column:
        return F.when(F.size(v) > step, F.transform(v, lambda x, i: x + F.coalesce(F.get(v, i - step), F.lit(0)))
                      ).otherwise(v)

    step = 1
    while step < most:
        values = let(values, added)
        step *= 2
    return values


def run_hashes(items: Column, width: int) -> Column:
    """A 64-bit hash for every run of `width` consecutive items; an empty array if there are fewer."""
    first = F.transform(items, lambda x: F.xxhash64(x)) if width == 1 else widen(items, 1, width)
    return F.slice(first, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
