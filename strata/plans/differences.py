"""Find the rows by which a table and its copy differ, without moving every row between them.

Each side sums up its rows per range of the key: their number and a checksum.
Only ranges whose sums differ are looked at again, in narrower ranges, and only
the rows of the narrowest ones that still differ are joined. Two tables that are
nearly alike thus exchange little more than the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.partitions import q, semi_join_tuples
from strata.plans.history import common_columns, shaped
from strata.runs import work_root

# Keys per range as powers of two, widest first.
RANGE_BITS = (16, 7)


def row_sums(rows: DataFrame, groups: list[Column]) -> DataFrame:
    """Per group: n, its rows, and a checksum that their order does not change."""
    columns = [F.col(q(c)) for c in rows.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns, nulls).cast("decimal(38,0)")).alias("checksum"))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, bits: int) -> DataFrame:
    """The ranges whose sums differ, or that only one side has."""
    ranges = [F.shiftright(q(key), bits).alias("range")]
    both = row_sums(source, ranges).unionAll(row_sums(copy, ranges))
    return both.groupBy("range").agg(F.count(F.lit(1)).alias("sides"), F.min("n") != F.max("n"),
                                     F.min("checksum") != F.max("checksum")) \
        .toDF("range", "sides", "n_differs", "checksum_differs") \
        .where("sides = 1 OR n_differs OR checksum_differs").select("range")


def transfer_differences(source: DataFrame, copy: DataFrame, key: str,
                         range_bits: tuple[int, ...] = RANGE_BITS) -> DataFrame:
    """One row per key that differs: the key, difference and changed_columns.

    A key is ``missing`` if only ``source`` has it, ``extra`` if only ``copy`` has
    it, and ``changed`` if a column that both tables have differs; then
    changed_columns lists those in the order of ``copy``. Names match without case, nulls equal each
    other, and numbers compare by value. The key is an integer, unique and never
    null on either side.
    """
    schema, key = common_columns(copy, source), key.lower()
    if not isinstance(schema[key].dataType, T.IntegralType):
        raise ValueError(f"{key} is not an integer key")
    work_root(source.sparkSession)
    left, right = shaped(source, schema), shaped(copy, schema)
    for bits in range_bits:
        found = differing_ranges(left, right, key, bits).checkpoint()
        left, right = (semi_join_tuples(side.withColumn("range", F.shiftright(q(key), bits)), found, ["range"],
                                        strict=["range"]).drop("range") for side in (left, right))
    others = [f.name for f in schema.fields if f.name != key]
    a = left.select(F.col(q(key)).alias("__a"), *[F.col(q(c)).alias(f"__a_{c}") for c in others])
    b = right.select(F.col(q(key)).alias("__b"), *[F.col(q(c)).alias(f"__b_{c}") for c in others])
    changed = F.concat_ws(",", *[F.when(~F.col(q(f"__a_{c}")).eqNullSafe(F.col(q(f"__b_{c}"))), c) for c in others])
    kind = F.when(F.col("__b").isNull(), "missing").when(F.col("__a").isNull(), "extra").when(changed != "", "changed")
    return (a.join(b, F.col("__a") == F.col("__b"), "full").withColumn("difference", kind)
            .where("difference IS NOT NULL")
            .select(F.coalesce("__a", "__b").alias(key), "difference",
                    F.when(F.col("difference") == "changed", changed).alias("changed_columns")))
