"""A history of versions across full snapshots of a source table.

Each snapshot replaces the one before, so what changed between them would be
lost. The history keeps one row per version of a key, with the first and the
last snapshot that hold it. Every applied snapshot adds one folder: the versions
it ended, and all current ones. Ended versions are never written again. A small
file names the last applied snapshot; it is replaced only when the new folder is
complete, so a stopped update leaves the history as it was.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.partitions import q
from strata.runs import path_exists, read_text_file, write_text_file

SPAN = "from_snapshot int, to_snapshot int"


def common_columns(a: DataFrame, b: DataFrame) -> T.StructType:
    """The columns that both frames have, names matched without case, in a type that holds the values of both."""
    other = {f.name.lower(): f for f in b.schema.fields}
    pairs = [(f, other[f.name.lower()]) for f in a.schema.fields if f.name.lower() in other]
    for x, y in pairs:
        if x.dataType != y.dataType and T.StringType() in (x.dataType, y.dataType):
            raise ValueError(f"column {x.name} is {x.dataType.simpleString()} in one snapshot and "
                             f"{y.dataType.simpleString()} in the other")
    sides = [df.select(*[F.col(q(p[i].name)).alias(p[0].name.lower()) for p in pairs]) for i, df in enumerate((a, b))]
    return sides[0].union(sides[1]).schema


def shaped(df: DataFrame, schema: T.StructType) -> DataFrame:
    stored = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(q(stored[f.name])).cast(f.dataType).alias(f.name) for f in schema.fields])


class VersionHistory:
    """The history in one folder on shared storage, by a key of one column."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key.lower()

    def state(self) -> dict:
        """{"snapshots": [numbers applied, ascending], "schema": DDL of the recorded columns}."""
        return json.loads(read_text_file(self.spark, f"{self.folder}/_applied.json") or '{"snapshots": []}')

    def _part(self, number: int, kind: str, schema: T.StructType) -> DataFrame:
        path = f"{self.folder}/snapshot={number}/kind={kind}"
        empty = self.spark.createDataFrame([], T.StructType(schema.fields + T._parse_datatype_string(SPAN).fields))
        return shaped(self.spark.read.parquet(path), empty.schema) if path_exists(self.spark, path) else empty

    def read(self) -> DataFrame:
        """One row per version: the recorded columns, from_snapshot, to_snapshot (null while it is current)."""
        state = self.state()
        if not state["snapshots"]:
            raise ValueError(f"no snapshot was applied to the history in {self.folder}")
        schema = T.StructType.fromJson(state["schema"])
        ended = [self._part(n, "ended", schema) for n in state["snapshots"]]
        return reduce(DataFrame.union, ended, self._part(state["snapshots"][-1], "current", schema))

    def apply(self, snapshot: DataFrame, number: int) -> bool:
        """Add a full snapshot; False if this number was applied before, which changes nothing.

        Versions differ if any column that both the history and the snapshot
        have does; nulls equal each other. Columns that one of them lacks leave
        the history. Keys must be unique and not null.
        """
        state = self.state()
        done = state["snapshots"]
        if number in done:
            return False
        if done and number < done[-1]:
            raise ValueError(f"snapshot {number} comes after snapshot {done[-1]} was applied")
        keys = snapshot.select(F.col(q(self.key)).alias("k"))
        if not keys.groupBy("k").count().where("k IS NULL OR count > 1").isEmpty():
            raise ValueError(f"{self.key} is null or repeated in snapshot {number}")
        if not done:
            schema = T.StructType([T.StructField(f.name.lower(), f.dataType) for f in snapshot.schema.fields])
            versions = shaped(snapshot, schema).select("*", F.lit(number).alias("from_snapshot"),
                                                       F.lit(None).cast("int").alias("to_snapshot"))
        else:
            current = self._part(done[-1], "current", T.StructType.fromJson(state["schema"]))
            schema = common_columns(current.drop("from_snapshot", "to_snapshot"), snapshot)
            versions = self._compare(current, shaped(snapshot, schema), schema, done[-1], number)
        kind = F.when(F.col("to_snapshot").isNull(), "current").otherwise("ended")
        versions.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(
            f"{self.folder}/snapshot={number}")
        write_text_file(self.spark, f"{self.folder}/_applied.json",
                        json.dumps({"snapshots": [*done, number], "schema": schema.jsonValue()}))
        return True

    def _compare(self, current: DataFrame, snapshot: DataFrame, schema: T.StructType, last: int, number: int) -> DataFrame:
        """Current versions that go on, versions that end with snapshot `last`, and those that begin with `number`."""
        whole = F.struct(*[F.col(q(f.name)) for f in schema.fields])
        recorded = T.StructType([*schema.fields, T.StructField("from_snapshot", T.IntegerType())])
        old = shaped(current, recorded).select(F.col(q(self.key)).alias("k"), whole.alias("old"), "from_snapshot")
        new = snapshot.select(F.col(q(self.key)).alias("k"), whole.alias("new"))
        same = F.col("old").eqNullSafe(F.col("new"))
        version = lambda row, first, end: F.struct(F.col(row).alias("row"), first.cast("int").alias("from_snapshot"),
                                                   F.lit(end).cast("int").alias("to_snapshot"))
        ended = F.when(F.col("old").isNotNull(), version("old", F.col("from_snapshot"), last))
        begun = F.when(F.col("new").isNotNull(), version("new", F.lit(number), None))
        versions = F.when(same, F.array(version("old", F.col("from_snapshot"), None))).otherwise(
            F.filter(F.array(ended, begun), lambda v: v.isNotNull()))
        return (old.join(new, "k", "full_outer").select(F.explode(versions).alias("v"))
                .select("v.row.*", "v.from_snapshot", "v.to_snapshot"))
