"""Merge stacked, partly filled rows into one record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.partitions import q


def newest_values(df: DataFrame, key: str, time: Column) -> DataFrame:
    """One row per key, in which each column holds its newest non-null value.

    Rows without a time count as the oldest; of values equally new, the greatest
    wins. Every column is one maximum over (time, value), which is combined
    before the shuffle, so a key with very many rows costs no more than others.
    """
    values = [c for c in df.columns if c != key]
    timed = df.withColumn("__time", time)
    newest = timed.groupBy(q(key)).agg(*[
        F.max(F.when(F.col(q(c)).isNotNull(), F.struct(F.col("__time"), F.col(q(c)).alias("value")))).alias(c)
        for c in values])
    return newest.select(*[F.col(q(c)) if c == key else F.col(q(c))["value"].alias(c) for c in df.columns])
