"""Order-dependent operators that stay distributed: dense positions and sorted previews.

``dense_positions`` numbers rows 0..n-1 in a global order without a
single-partition window: rows are range-partitioned on the order (sampled
bounds balance the tasks even when one group holds a third of the rows), each
task numbers its sorted rows, and a per-partition offset, computed from one
count per partition, makes the numbers contiguous. The numbered rows are
checkpointed to the shared checkpoint folder so the range split is fixed once
and every later use sees the same numbers, even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.partitions import q
from strata.runs import work_root


def dense_positions(df: DataFrame, order: list[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` with a bigint column ``name``: 0-based position in ascending ``order``.

    ``order`` must identify rows (ties get an arbitrary but stable order).
    """
    spark = df.sparkSession
    work_root(spark)
    keys = [F.col(q(c)).asc_nulls_first() for c in order]
    # Without a fixed count, adaptive execution merges neighbouring ranges into tasks of
    # its advisory size; merged ranges stay contiguous, so the order still holds.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    tagged = ranged.withColumn("__pid", F.spark_partition_id()) \
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    tagged = tagged.checkpoint(eager=True)
    counts = sorted(tagged.groupBy("__pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    off = spark.createDataFrame(offsets, "__pid int, __off bigint")
    return (tagged.join(F.broadcast(off), "__pid")
            .withColumn(name, F.col("__off") + F.col("__local"))
            .drop("__pid", "__local", "__off"))


def sorted_preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending ``order``, all columns.

    With a single order column the cut-off is found first from that column alone
    (a narrow scan); the full rows are then read behind a filter on it, which the
    file reader uses to skip data.
    """
    if len(order) == 1:
        c = F.col(q(order[0]))
        top = [r[0] for r in df.select(c).orderBy(c.asc()).limit(n).collect()]
        if top and all(v is not None for v in top):
            return df.where(c <= F.lit(top[-1])).orderBy(c.asc()).limit(n)
    return df.orderBy(*[F.col(q(o)).asc() for o in order]).limit(n)
