"""Load: a full refresh of one partitioned table from several staging directories.

1. Every source is read once; its schema is checked against the others and the
   declared partition columns before anything is dropped.
2. The old table and its files are discarded.
3. The sources are stacked (never merged: the row count is the sum) into one
   plan and written in one job, each row routed to its partition.
4. Consumed inputs are removed only when asked, after the write succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.schema import normalize_partitions, plan_table, stack
from strata.plans.audit import AuditLog
from strata.runs import Run
from strata.sources.staging import parquet_dir_scan
from strata.sources.tables import replace_table


def load_frames(spark: SparkSession, frames: list[DataFrame], table: str, partitions=None, fmt: str = "orc",
                audit: AuditLog | None = None, job: str = "load", root: str | None = None) -> DataFrame:
    """Replace ``table`` with the stacked ``frames``; returns the table read back."""
    schema = plan_table([f.schema for f in frames], partitions)
    parts = [p for p, _ in normalize_partitions(partitions)]
    if audit:
        audit.write(job, f"Stacking {len(frames)} sources into {table} partitioned by {', '.join(parts) or '-'}",
                    root=root)
    replace_table(spark, table, stack(frames, schema), parts, fmt)
    if audit:
        audit.write(job, f"Table {table} replaced", root=root)
    return spark.table(table)


def load_from_dirs(spark: SparkSession, paths: list[str], table: str, partitions=None, fmt: str = "orc",
                   run: Run | None = None, consume: bool = False, audit: AuditLog | None = None,
                   job: str = "load", root: str | None = None, origin_column: str | None = None) -> DataFrame:
    """The Load job over staging directories.

    ``origin_column`` names a further text column holding the last part of the
    directory that each row came from.

    ``consume=True`` removes the input directories after the table is written;
    only directories the same ``run`` created are removed.
    """
    if consume and run is None:
        raise ValueError("consume=True needs the run that staged the inputs")
    try:
        if audit:
            for p in paths:
                audit.write(job, f"Reading directory {p}", root=root)
        frames = [parquet_dir_scan(spark, p) for p in paths]
        if origin_column:
            if any(origin_column.lower() == c.lower() for f in frames for c in f.columns):
                raise ValueError(f"a source already has a column {origin_column}")
            frames = [f.withColumn(origin_column, F.lit(p.rstrip("/").rsplit("/", 1)[-1]))
                      for f, p in zip(frames, paths, strict=True)]
        out = load_frames(spark, frames, table, partitions, fmt, audit, job, root)
        if consume:
            for p in paths:
                run.remove(p)
        return out
    except Exception as exc:
        if audit:
            audit.exception(job, exc, root)
        raise
    finally:
        if audit:
            audit.flush()
