"""Compact: rewrite partitions that hold many small files into few, without changing a row.

Every append leaves at least one file per partition it touches, and a table
appended to daily soon spends more time opening files than reading them. The job
measures each partition's files, works out how many files of the wanted size its
data needs, and rewrites only the partitions that hold more.

Rows are first copied to the run's folder. A stop before the first overwrite
leaves the table as it was, and a rerun measures and copies anew; a stop after
it is finished from the copy. No other job may write to these partitions until
then.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.partitions import match_on, q, renamed, select_tuples
from strata.plans.audit import AuditLog
from strata.runs import Run, read_text_file, write_text_file
from strata.sources.tables import partition_columns

FILE_BYTES = 128 * 1024 * 1024


def _noop(step: str) -> None:
    return None


def partition_files(table: DataFrame, partitions: list[str]) -> DataFrame:
    """Per partition tuple, nulls a value of their own: n_rows, n_files and n_bytes of the files that hold rows."""
    parts = [F.col(q(p)) for p in partitions]
    files = table.groupBy(*parts, F.col("_metadata.file_path").alias("__path")).agg(
        F.count(F.lit(1)).alias("__rows"), F.max("_metadata.file_size").alias("__bytes"))
    return files.groupBy(*parts).agg(F.sum("__rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
                                     F.sum("__bytes").alias("n_bytes"))


def _write_compacted(spark: SparkSession, table: str, rows: DataFrame, wanted: list[list],
                     partitions: list[str]) -> None:
    """Overwrite the partitions of ``rows``; ``wanted`` lists each partition's values, then its number of files."""
    schema = spark.table(table).schema
    texts = [[None if v is None else str(v) for v in r] for r in wanted]
    plan = spark.createDataFrame(texts, ", ".join(f"{q(c)} string" for c in [*partitions, "__files"])).select(
        *[F.col(q(p)).cast(schema[p].dataType).alias(p) for p in partitions], F.col("__files").cast("long"))
    right, names = renamed(plan, [*partitions, "__files"], "w")
    # All rows of one partition and slot meet in one task, which writes them to one file.
    slotted = rows.withColumn("__n", F.monotonically_increasing_id()).join(right, match_on(partitions, names[:-1]))
    slot = F.col("__n") % F.col(names[-1])
    dealt = slotted.withColumn("__slot", slot).repartition(*[F.col(q(p)) for p in partitions], F.col("__slot"))
    dealt.select(*[q(c) for c in schema.names]).write.option("partitionOverwriteMode", "dynamic") \
        .insertInto(table, overwrite=True)


def compact_partitions(spark: SparkSession, table: str, run: Run | None = None, file_bytes: int = FILE_BYTES,
                       audit: AuditLog | None = None, job: str = "compact", root: str | None = None,
                       on_step: Callable[[str], None] = _noop) -> DataFrame:
    """Run the Compact job; returns per partition its columns, n_rows, files_before and files_after.

    A partition of at most ``file_bytes`` ends with one file, a larger one with no
    more files than before. ``on_step`` is called after ``staged`` and ``rewritten``.
    """
    run = run or Run(spark)
    partitions = partition_columns(spark, table)
    if not partitions:
        raise ValueError(f"{table} has no partitions")
    state = run.path("compact", job)
    manifest_path, stage, measured = f"{state}/_manifest.json", f"{state}/rows", f"{state}/measured"
    try:
        spark.catalog.refreshTable(table.replace("`", ""))
        manifest = json.loads(read_text_file(spark, manifest_path) or "{}")
        if manifest.get("phase") == "rewriting" and manifest["table"] != table.replace("`", ""):
            raise ValueError(f"{manifest_path} is the unfinished compaction of {manifest['table']}; finish that first")
        if manifest.get("phase") != "rewriting":
            partition_files(spark.table(table), partitions).write.mode("overwrite").parquet(run.made(measured))
            files = F.greatest(F.ceil(F.col("n_bytes") / file_bytes), F.lit(1))
            # At most one entry per partition of the table.
            wanted = [list(r) for r in spark.read.parquet(measured).where(F.col("n_files") > files)
                      .select(*[F.col(q(p)).cast("string") for p in partitions], files).collect()]
            if wanted:
                select_tuples(spark.table(table), [r[:-1] for r in wanted], partitions) \
                    .write.mode("overwrite").parquet(run.made(stage))
            manifest = {"table": table.replace("`", ""), "wanted": wanted}
        on_step("staged")
        if manifest["wanted"]:
            write_text_file(spark, manifest_path, json.dumps(manifest | {"phase": "rewriting"}))
            rows = spark.read.schema(spark.table(table).schema).parquet(stage)
            _write_compacted(spark, table, rows, manifest["wanted"], partitions)
            on_step("rewritten")
            write_text_file(spark, manifest_path, json.dumps(manifest | {"phase": "committed"}))
            run.remove(stage)
        if audit:
            audit.write(job, f"Compacted {len(manifest['wanted'])} partitions of {table}", root=root)
        spark.catalog.refreshTable(table.replace("`", ""))
        before, names = renamed(spark.read.parquet(measured), [*partitions, "n_files"], "b")
        now = partition_files(spark.table(table), partitions)
        return now.join(before, match_on(partitions, names[:-1]), "left").select(
            *[q(p) for p in partitions], "n_rows", F.col(names[-1]).alias("files_before"),
            F.col("n_files").alias("files_after"))
    except Exception as exc:
        if audit:
            audit.exception(job, exc, root)
        raise
    finally:
        if audit:
            audit.flush()
