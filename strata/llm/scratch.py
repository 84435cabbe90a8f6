"""Intermediate tables on the storage that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.runs import Run


def shared_folder(spark: SparkSession) -> str:
    """The folder set as spark.checkpoint.dir, or else the warehouse."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def saved(df: DataFrame, folder: str | None = None) -> DataFrame:
    """df written as Parquet to a new shared folder and read back: computed once, and safe if executors are lost."""
    spark = df.sparkSession
    path = f"{folder or shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """The intermediate tables of one computation; they go when it has its result."""

    def __init__(self, spark: SparkSession):
        self.run = Run(spark, root=shared_folder(spark))
        self.run.made(self.run.dir)

    def saved(self, df: DataFrame) -> DataFrame:
        return saved(df, self.run.dir)

    def finish(self, result: DataFrame) -> DataFrame:
        """The result in a folder of its own, with everything else removed."""
        kept = saved(result)
        self.run.remove(self.run.dir)
        return kept
