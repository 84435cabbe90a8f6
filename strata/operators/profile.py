"""Profiles of a loaded table: partition sizes, repeated keys, null-filled columns, distinct users.

All are grouped aggregations whose partial aggregates combine map-side, so a
hot partition or key costs one row per task before the shuffle. Windows run
only over already-aggregated rows (one per partition tuple).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.partitions import q
from strata.operators.schema import plan_table


def partition_sizes(table: DataFrame, partitions: list[str]) -> DataFrame:
    """Per partition tuple (null a value of its own): rows, share of all rows, size rank (ties share)."""
    counts = table.groupBy(*[q(p) for p in partitions]).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy(F.lit(0))
    return counts.select(
        *[q(p) for p in partitions], "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(everything)).alias("share"),
        F.rank().over(everything.orderBy(F.col("n_rows").desc())).cast("int").alias("size_rank"),
    )


def repeated_keys(table: DataFrame, key: str, partitions: list[str]) -> DataFrame:
    """Keys held by more than one row: their row count and distinct partition tuples (nulls a value)."""
    tuple_col = F.struct(*[F.col(q(p)) for p in partitions])
    return (table.groupBy(q(key))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(tuple_col).alias("n_partitions"))
            .where(F.col("n_rows") > 1))


def distinct_estimate(table: DataFrame, key: str, partitions: list[str], precision: int = 14) -> DataFrame:
    """Per partition tuple: exact rows and an estimate of distinct keys from a HyperLogLog sketch.

    A sketch of 2**14 registers has a relative standard error of about 0.8%, and
    is exact for small groups.
    """
    return table.groupBy(*[q(p) for p in partitions]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(q(key), F.lit(precision))), F.lit(0))
        .cast("bigint").alias("approx_users"),
    )


def null_fill_coverage(sources: list[DataFrame], partitions=None) -> DataFrame:
    """Per column of the stacked table: rows holding a value and rows null-filled because
    their source lacked the column. One pass over the sources."""
    schema = plan_table([f.schema for f in sources], partitions)
    spark = sources[0].sparkSession
    per_source = []
    for i, src in enumerate(sources):
        lower = {c.lower(): c for c in src.columns}
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in schema.fields:
            raw = lower.get(f.name)
            aggs.append((F.count(F.col(q(raw))) if raw else F.lit(0).cast("bigint")).alias(f"v_{f.name}"))
            aggs.append(F.lit(0 if raw else 1).alias(f"a_{f.name}"))
        per_source.append(src.agg(*aggs))
    stats = reduce(DataFrame.unionAll, per_source)
    cols = [f.name for f in schema.fields]
    pairs = ", ".join(f"'{c}', `v_{c}`, `a_{c}`" for c in cols)
    long = stats.selectExpr("__rows", f"stack({len(cols)}, {pairs}) AS (column_name, n_non_null, absent)")
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    return (long.groupBy("column_name")
            .agg(F.sum("n_non_null").cast("bigint").alias("n_non_null"),
                 F.sum(F.col("__rows") * F.col("absent")).cast("bigint").alias("n_absent"))
            .join(F.broadcast(order), "column_name").orderBy("position").drop("position"))


def row_checksum(df: DataFrame) -> tuple[int, int]:
    """Order-independent (row count, sum of 64-bit row hashes) of a frame."""
    # The hash of a row skips nulls, so where they are is hashed too.
    h = F.xxhash64(*[F.col(q(c)) for c in df.columns], *[F.col(q(c)).isNull() for c in df.columns])
    r = df.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)"))).first()
    return int(r[0]), int(r[1] or 0)


def verify_same_rows(expected: DataFrame, copies: dict[str, DataFrame]) -> None:
    """Raise unless every copy holds the same multiset of rows as ``expected``.

    Compares schemas, then (row count, sum of row hashes): one aggregate pass per frame.
    """
    cols = [q(c) for c in expected.columns]
    want = row_checksum(expected.select(*cols))
    for what, actual in copies.items():
        b = actual.select(*cols)
        if b.schema != expected.select(*cols).schema:
            raise AssertionError(f"{what}: schema {b.schema.simpleString()} != {expected.schema.simpleString()}")
        if row_checksum(b) != want:
            raise AssertionError(f"{what}: rows differ from the source")
