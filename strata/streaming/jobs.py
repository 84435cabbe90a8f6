"""Streaming load, audit append, key-set delete and export.

Each stream reads Parquet files as they land in a folder, with a schema fixed
before the stream starts, and keeps its progress in a checkpoint folder:

* load and audit append write through Spark's file sink, whose commit log
  makes every file's rows appear exactly once, even across restarts;
* key-set deletes and exports run per micro-batch (``foreachBatch``); each
  batch's work is idempotent when replayed with the same batch id, which a
  restart after a failure does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.schema import align_null_fill
from strata.plans.delete import delete_by_keys
from strata.plans.export import export_dir
from strata.runs import Run, list_files


def _reader(spark: SparkSession, schema: T.StructType, folder: str, files_per_batch: int | None):
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def refuse_unaligned_files(spark: SparkSession, folder: str, schema: T.StructType, partitions: list[str]) -> None:
    """Raise if a Parquet file in ``folder`` lacks a partition column or has another type for a column of ``schema``."""
    declared = {f.name.lower(): f.dataType for f in schema.fields}
    for path in list_files(spark, folder, ".parquet"):
        own = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
        absent = [p for p in partitions if p.lower() in declared and p.lower() not in own]
        clashing = [c for c, kind in own.items() if c in declared and declared[c] != kind]
        if absent or clashing:
            raise ValueError(f"{path} cannot be aligned: lacks {absent}, has another type for {clashing}")


def stream_load(spark: SparkSession, sources: list[tuple[str, T.StructType]], table_schema: T.StructType,
                partitions: list[str], out: str, checkpoint: str, files_per_batch: int | None = None,
                available_now: bool = True):
    """Append landing files of several differently shaped extracts into one partitioned
    Parquet table at ``out``, aligned by name to ``table_schema``.

    Each source's schema is fixed at start and checked against the table's, and so
    are the columns of every file that has landed by then: a file that cannot be
    aligned is refused before any row is written. A stream that is to catch such
    files while it runs is best restarted with ``available_now`` at short intervals.
    """
    for folder, schema in sources:
        refuse_unaligned_files(spark, folder, schema, partitions)
    streams = [align_null_fill(_reader(spark, schema, folder, files_per_batch), table_schema)
               for folder, schema in sources]
    stacked = reduce(DataFrame.unionAll, streams)
    w = (stacked.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .partitionBy(*partitions).outputMode("append"))
    return _run(w, available_now)


def stream_append(spark: SparkSession, folder: str, schema: T.StructType, out: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Append landing files to a Parquet table at ``out`` unchanged. No watermark: a row is
    never dropped for arriving late or with an old timestamp."""
    w = (_reader(spark, schema, folder, files_per_batch).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(w, available_now)


def stream_key_set_deletes(spark: SparkSession, folder: str, schema: T.StructType, table: str, keys: list[str],
                           partitions: list[str], run: Run, checkpoint: str, batch_col: str = "batch_id",
                           files_per_batch: int | None = None, available_now: bool = True):
    """Apply key sets to ``table`` as their rows arrive.

    Every micro-batch first stores its request rows (under its batch id, so a
    replay overwrites rather than duplicates), then re-applies each key set it
    touched with all rows of that set received so far. Keys and partitions of
    one set therefore pair across arrivals, different sets never pair, and
    re-applying a set removes nothing twice.
    """
    store = run.path("requests")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # By key set, so that only the touched sets are read back.
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(batch_col) \
            .parquet(f"{store}/epoch={batch_id}")
        touched = [r[0] for r in batch.select(batch_col).distinct().collect()]
        if not touched:
            return
        received = (spark.read.schema(schema).parquet(store).where(F.col(batch_col).isin(touched))
                    .select(schema.fieldNames()))
        delete_by_keys(spark, table, received, keys, partitions, batch_col, run=run, job=f"stream_epoch_{batch_id}")

    w = _reader(spark, schema, folder, files_per_batch).writeStream.foreachBatch(apply) \
        .option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def stream_export(spark: SparkSession, folder: str, schema: T.StructType, target, run: Run, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True):
    """Append landing rows to a database table, validating each micro-batch by row count.

    Each micro-batch is staged under its batch id and exported with its own
    retry ledger, so a replayed batch is not appended twice.
    """
    def export(batch: DataFrame, batch_id: int) -> None:
        staged = run.made(run.path("export_batches", f"epoch={batch_id}"))
        batch.write.mode("overwrite").parquet(staged)
        report = export_dir(spark, [staged], target, run=run, job=f"stream_export_{batch_id}").first()
        if not report["valid"]:
            raise RuntimeError(f"micro-batch {batch_id} failed row-count validation: {report}")

    w = _reader(spark, schema, folder, files_per_batch).writeStream.foreachBatch(export) \
        .option("checkpointLocation", checkpoint)
    return _run(w, available_now)
