"""Type names and the widening rule used when sources disagree on a column's type."""

from __future__ import annotations

from pyspark.sql import types as T

# Integer types from narrowest to widest; a column widens to the widest one seen.
INTEGER_WIDTHS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)


def sql_name(dt: T.DataType) -> str:
    """SQL type name as Spark DDL writes it: bigint, decimal(12,2), timestamp_ntz."""
    return dt.simpleString()


def common_type(types: list[T.DataType]) -> T.DataType | None:
    """The type a column takes when its sources hold ``types``.

    The type itself when all agree; the widest integer type when all are
    integers; double when all are float or double; otherwise None (a conflict).
    """
    first = types[0]
    if all(t == first for t in types):
        return first
    if all(isinstance(t, INTEGER_WIDTHS) for t in types):
        return max(types, key=lambda t: [isinstance(t, k) for k in INTEGER_WIDTHS].index(True))
    if all(isinstance(t, FLOATING) for t in types):
        return T.DoubleType()
    return None


def storable(dt: T.DataType) -> bool:
    """Whether ORC and Parquet can hold the type (intervals and NullType cannot)."""
    return not isinstance(
        dt, (T.CalendarIntervalType, T.NullType, T.DayTimeIntervalType, T.YearMonthIntervalType)
    )
