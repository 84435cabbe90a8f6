"""Relational databases may store an all-zero date in place of a missing one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.partitions import q

# MySQL's all-zero DATETIME and DATE values, which mean "no date".
ZERO_DATES = ("0000-00-00 00:00:00", "0000-00-00")
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def zero_date_to_null(c: Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Text date-time to ``timestamp_ntz``: all-zero dates become null, null stays null,
    anything else must parse as ``fmt`` or the query fails (junk is never turned into null)."""
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    return (
        F.when(c.isNull() | c.isin(*ZERO_DATES), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("not a date-time: "), c)).cast("timestamp_ntz"))
        .otherwise(F.to_timestamp_ntz(c, F.lit(fmt)))
    )


def zero_dates_to_null(df: DataFrame, columns: list[str], fmt: str = DATETIME_FORMAT) -> DataFrame:
    """Convert the named text columns in place, keeping column order."""
    wanted = {c.lower() for c in columns}
    return df.select(*[
        zero_date_to_null(F.col(q(name)), fmt).alias(name) if name.lower() in wanted else F.col(q(name))
        for name in df.columns
    ])
