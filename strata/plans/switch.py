"""Replace partitions of a table so that readers see all old or all new rows of each, never a part.

New rows are written to a folder of their own inside the table's location, where
no reader looks. Then the catalog is told, partition by partition, to find its
files there. A stop leaves every partition whole, old or new, and another run
finishes the rest. This serves managed and external tables alike.

A partition left without rows stays in the catalog with an empty folder. Were it
dropped, an external table's old files would come back with the next append.
Files of replaced partitions stay for readers that began before; delete them
once none is left.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.partitions import distinct_tuples, q, select_tuples, semi_join_tuples
from strata.operators.schema import align_null_fill
from strata.plans.differences import row_sums
from strata.runs import Run, make_folder, path_exists, read_text_file, write_text_file
from strata.sources.tables import (VERSIONS, partition_columns, rebalanced, set_partition_folder, table_location,
                                   table_partitions)


def _texts(row) -> tuple:
    return tuple(None if v is None else str(v) for v in row)


def _write_version(spark: SparkSession, table: str, rows: DataFrame, named: list[tuple]) -> dict:
    """Write the new rows of the ``named`` partitions apart from the table's own.

    Returns the folder they lie in, ``version``, and per partition its values as text and its folder, null where no
    row was written.
    """
    parts, schema = partition_columns(spark, table), spark.table(table).schema
    fmt = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}["Provider"]
    version = f"{table_location(spark, table)}/{VERSIONS}/{uuid.uuid4().hex}"
    wanted = select_tuples(align_null_fill(rows, schema), named, parts)
    rebalanced(wanted, parts).write.format(fmt).partitionBy(*parts).save(f"{version}/rows")
    folders = {}
    if path_exists(spark, f"{version}/rows"):
        written = spark.read.schema(schema).format(fmt).load(f"{version}/rows").select(
            *[F.col(q(p)).cast("string") for p in parts],
            F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).distinct()
        folders = {tuple(r)[:-1]: unquote(r[-1]) for r in written.collect()}
    keys = sorted({_texts(r) for r in named}, key=str)
    return {"version": version, "partitions": [[k, folders.get(k)] for k in keys]}


def _switch(spark: SparkSession, table: str, written: dict) -> None:
    parts = partition_columns(spark, table)
    present = {tuple(r) for r in table_partitions(spark, table).select(*[F.col(q(p)).cast("string") for p in parts])
               .collect()}
    for i, (key, folder) in enumerate(written["partitions"]):
        known = tuple(key) in present
        if folder or known:
            folder = folder or make_folder(spark, f"{written['version']}/empty/{i}")
            set_partition_folder(spark, table, parts, key, folder, add=not known)
    spark.catalog.refreshTable(table.replace("`", ""))


def switch_partitions(spark: SparkSession, table: str, rows: DataFrame, named: list[tuple]) -> None:
    """Replace the ``named`` partitions with those of ``rows`` that lie in them; others stay untouched.

    ``rows`` may be read from the table itself. ``named`` lists partition values as
    text or in their own type, null included; it is bounded by the number of partitions.
    """
    if named:
        _switch(spark, table, _write_version(spark, table, rows, named))


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, named: list[tuple], run: Run,
                       job: str = "replace") -> DataFrame:
    """Replace the ``named`` partitions with ``rows``, even with none, once per run; others stay untouched.

    Rows outside the named partitions are refused before anything is written.
    ``rows`` may be read from the table itself: after a stop, a rerun under the same
    run name switches to the files written first, and computes no row from a
    partition already replaced. A finished replacement is not repeated.
    """
    ledger = run.path("replace", f"{job}.json")
    written = json.loads(read_text_file(spark, ledger) or "null")
    if written is None:
        parts = partition_columns(spark, table)
        present = distinct_tuples(align_null_fill(rows, spark.table(table).schema), parts)
        if not semi_join_tuples(present, select_tuples(present, named, parts), parts, "left_anti").isEmpty():
            raise ValueError("replacement rows lie outside the named partitions")
        written = _write_version(spark, table, rows, named)
        write_text_file(spark, ledger, json.dumps(written))
    if not written.get("done"):
        _switch(spark, table, written)
        write_text_file(spark, ledger, json.dumps(written | {"done": True}))
    return spark.table(table)


def refresh_changed_partitions(spark: SparkSession, table: str, snapshot: DataFrame) -> DataFrame:
    """Bring ``table`` up to ``snapshot``, replacing only the partitions whose rows differ.

    Returns per partition tuple of either: its columns, rows_before, rows_after and
    outcome (``added``, ``removed``, ``replaced`` or ``same``). Running it again
    finds all partitions the same.
    """
    parts = partition_columns(spark, table)
    keys = [F.col(q(p)) for p in parts]
    new = align_null_fill(snapshot, spark.table(table).schema)
    sums = row_sums(spark.table(table), keys).withColumn("side", F.lit(0)).unionAll(
        row_sums(new, keys).withColumn("side", F.lit(1)))
    of = lambda c, side: F.max(F.when(F.col("side") == side, F.col(c)))
    same = (of("n", 0) == of("n", 1)) & (of("checksum", 0) == of("checksum", 1))
    outcome = (F.when(of("n", 0).isNull(), "added").when(of("n", 1).isNull(), "removed").when(same, "same")
               .otherwise("replaced"))
    report = sums.groupBy(*keys).agg(F.coalesce(of("n", 0), F.lit(0)).alias("rows_before"),
                                     F.coalesce(of("n", 1), F.lit(0)).alias("rows_after"), outcome.alias("outcome"))
    # One row per partition; kept on the driver, as the table it was computed from changes now.
    rows = report.collect()
    switch_partitions(spark, table, new, [tuple(r)[:len(parts)] for r in rows if r["outcome"] != "same"])
    return spark.createDataFrame(rows, report.schema)
