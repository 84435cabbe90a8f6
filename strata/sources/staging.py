"""Staging directories: unpartitioned Parquet snapshots that jobs hand to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_dir_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging directory with the schema inferred from its own files.

    One read gives both the schema and the rows, so the two never disagree.
    Column names keep their stored case; nothing is cast or cleaned.
    """
    return spark.read.parquet(path)
