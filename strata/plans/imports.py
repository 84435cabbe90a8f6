"""Import: snapshot a source table into a staging directory, read in parallel key ranges.

The source is read whole (no filter, column list or incremental mode) in ``n``
ranges of its split column, plus one split for null keys so that no row is
lost. Text columns named as dates are converted with the all-zero date read as
null. Writing replaces whatever the directory held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import zero_dates_to_null
from strata.plans.audit import AuditLog
from strata.runs import Run
from strata.sources.split_scan import Split, plan_splits


def import_snapshot(spark: SparkSession, source, path: str, split_col: str, n_splits: int = 4,
                    zero_date_columns: list[str] = (), run: Run | None = None, audit: AuditLog | None = None,
                    job: str = "import", root: str | None = None, splits: list[Split] | None = None) -> DataFrame:
    """Replace ``path`` with a snapshot of ``source``; returns the snapshot read back.

    ``source`` is a ``TableSource`` or ``JdbcSource``. ``splits`` are those to read,
    where the caller has planned them (``plan_splits``), together holding every row.
    """
    try:
        if audit:
            audit.write(job, f"Importing {source.name} into {path}, split on {split_col}", root=root)
        splits = splits or plan_splits(source, split_col, n_splits, null_split=True)
        df = source.read(splits, split_col)
        if zero_date_columns:
            df = zero_dates_to_null(df, list(zero_date_columns))
        if run is not None:
            run.made(path)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        out = spark.read.parquet(path)
        if audit:
            audit.write(job, f"Imported {out.count()} rows of {source.name}", root=root)
            audit.write(job, "Job finished", root=root)
        return out
    except Exception as exc:
        if audit:
            audit.exception(job, exc, root)
        raise
    finally:
        if audit:
            audit.flush()
