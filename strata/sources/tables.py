"""Partitioned catalog tables: create, replace, append, overwrite and drop partitions.

Tables the loader creates are managed tables in a database whose location is
on shared storage, so dropping a table or a partition removes its files through
the catalog. Every table is created with the ``partitionOverwriteMode`` option
set to ``dynamic``: an overwrite then replaces only the partitions that receive
rows, never the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.partitions import q, select_tuples
from strata.operators.schema import align_null_fill
from strata.runs import clear_leftovers, make_folder, path_exists


def split_name(table: str) -> tuple[str | None, str]:
    parts = [p.strip("`") for p in table.split(".")]
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, at ``location`` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The table's partition columns, in partition order."""
    return [c.name for c in spark.catalog.listColumns(table.replace("`", "")) if c.isPartition]


def rebalanced(df: DataFrame, partitions: list[str]) -> DataFrame:
    """Shuffle rows so each table partition is written by few tasks.

    The ``rebalance`` hint lets adaptive execution split a hot partition over
    several tasks and merge small ones, which bounds both file count and task
    size even when one partition holds a third of the rows.
    """
    if not partitions:
        return df.hint("rebalance")
    return df.hint("rebalance", *partitions)


def replace_table(spark: SparkSession, table: str, df: DataFrame, partitions: list[str],
                  fmt: str = "orc") -> DataFrame:
    """Drop ``table`` with its files and create it anew from ``df`` in one write.

    ``df`` must already be checked and aligned; nothing here inspects its rows.
    Partition columns must be the last columns of ``df``, in order.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    database, name = split_name(table)
    if database:
        clear_leftovers(spark, database, name)
    writer = rebalanced(df, partitions).write.format(fmt).option("partitionOverwriteMode", "dynamic")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.saveAsTable(table)
    return spark.table(table)


def replace_external_table(spark: SparkSession, table: str, df: DataFrame, partitions: list[str],
                           location: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace an external partitioned table whose data lives at ``location``.

    The write uses overwrite mode on the location, so files of an earlier table
    there are replaced rather than read again by the new table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = rebalanced(df, partitions).write.mode("overwrite").format(fmt) \
        .option("partitionOverwriteMode", "static")  # whatever the session asks for
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.save(location)
    cols = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    part = f" PARTITIONED BY ({', '.join(q(p) for p in partitions)})" if partitions else ""
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING {fmt} "
        f"OPTIONS (partitionOverwriteMode 'dynamic'){part} LOCATION '{location}'"
    )
    if partitions:
        spark.catalog.recoverPartitions(table.replace("`", ""))
    return spark.table(table)


def append_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append ``df`` aligned by name to the table; each row lands in its own partition."""
    target = spark.table(table)
    aligned = align_null_fill(df, target.schema)
    rebalanced(aligned, partition_columns(spark, table)).write.insertInto(table)


def overwrite_partitions(spark: SparkSession, table: str, df: DataFrame, gathered: bool = False) -> None:
    """Replace the partitions that ``df``'s rows fall in; all others stay as they are.

    ``gathered`` rows are written as they lie, without a shuffle: few of the files that they are read from hold
    rows of one partition.

    The table itself must ask for this (as those created here do): on any other
    table the same write would replace every partition.
    """
    stored = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Storage Properties'").first()
    if not stored or "partitionoverwritemode=dynamic" not in stored["data_type"].lower():
        raise ValueError(f"{table} lacks the option partitionOverwriteMode=dynamic")
    aligned = align_null_fill(df, spark.table(table).schema)
    rows = aligned if gathered else rebalanced(aligned, partition_columns(spark, table))
    rows.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table.replace("`", ""))  # the rows may come from another session


def sql_literal(value, dt: T.DataType) -> str:
    if value is None:
        return "NULL"
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return f"'{value}'"
    if isinstance(dt, T.BooleanType):
        return "true" if value else "false"
    return str(value)


# Folder inside a table's location that holds partitions switched to new files.
VERSIONS = "_versions"


def table_location(spark: SparkSession, table: str) -> str:
    said = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return said["Location"].rstrip("/")


def set_partition_folder(spark: SparkSession, table: str, cols: list[str], key: tuple, folder: str,
                         add: bool = False) -> None:
    """Let the catalog find a partition's files in ``folder``; ``add`` registers a new partition."""
    schema = spark.table(table).schema
    spec = ", ".join(f"{q(c)} = {sql_literal(v, schema[c].dataType)}" for c, v in zip(cols, key, strict=True))
    at = sql_literal(folder, T.StringType())
    spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION {at}" if add else
              f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {at}")


def drop_partitions(spark: SparkSession, table: str, rows, cols: list[str]) -> None:
    """Drop the given partitions with their files; absent ones are ignored.

    Null values name the default partition. The tuples come from a bounded,
    already-collected set (the partitions a delete emptied).

    In a table whose partitions were switched to other folders, they stay with an
    empty folder instead: the files of their first folder would come back with
    the next append.
    """
    rows = [tuple(r) for r in rows]
    if not rows:
        return
    versions = f"{table_location(spark, table)}/{VERSIONS}"
    if path_exists(spark, versions):
        held = {tuple(r) for r in select_tuples(table_partitions(spark, table), rows, cols)
                .select(*[F.col(q(c)).cast("string") for c in cols]).collect()}
        for i, key in enumerate(sorted(held, key=str)):
            set_partition_folder(spark, table, cols, key, make_folder(spark, f"{versions}/{uuid.uuid4().hex}/{i}"))
        spark.catalog.refreshTable(table.replace("`", ""))
        return
    schema = spark.table(table).schema
    types = [schema[c].dataType for c in cols]
    specs = [
        "PARTITION (" + ", ".join(f"{q(c)} = {sql_literal(v, t)}" for c, v, t in zip(cols, r, types)) + ")"
        for r in rows
    ]
    for i in range(0, len(specs), 100):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(specs[i:i + 100]))
    spark.catalog.refreshTable(table.replace("`", ""))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """Read a partitioned directory with the table's schema, so partition values keep
    their declared type (``'007'`` stays text) and column order."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*[F.col(q(f.name)) for f in schema.fields])


# Value Spark stores in place of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's partition tuples from the catalog, typed like the partition columns.

    Metadata only: no data file is opened. One row per partition, so its size is
    the table's partition count.
    """
    from urllib.parse import unquote

    parts = partition_columns(spark, table)
    schema = spark.table(table).schema
    rows = []
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        values = dict(kv.split("=", 1) for kv in r[0].split("/"))
        rows.append(tuple(None if values[c] == NULL_PARTITION else unquote(values[c]) for c in parts))
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in parts))
    return raw.select(*[F.col(q(c)).cast(schema[c].dataType).alias(c) for c in parts])
