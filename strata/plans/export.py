"""Export: append one staged directory to an existing database table and validate it.

Every staged row is inserted once as a new target row, with no upsert; columns
match by position. The transfer is valid when the target grew by exactly the
source's row count. The input directory is removed only after a valid export,
and only when the same run staged it.

A target may take the rows of one append in several commits, so an export can
stop with part of them in place. Before its first append it therefore stores,
in the run's folder, how often the target already holds each staged row. A rerun
counts again and appends only the copies still missing, repeats included. Once
an export was valid, a rerun returns its report and appends nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.partitions import q
from strata.operators.profile import row_checksum
from strata.plans.audit import AuditLog
from strata.runs import Run, path_exists, read_text_file, write_text_file
from strata.sources.tables import table_exists


class CatalogTarget:
    """A catalog table as export target (a stand-in for a database table, or a real one)."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.name = table

    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def count(self) -> int:
        return self.spark.table(self.name).count()

    def append(self, df: DataFrame) -> None:
        df.write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


class JdbcTarget:
    """A database table reached over JDBC.

    Spark's tasks commit one by one, so they fill a side table next to the
    target; one INSERT in one transaction then moves all rows. A stop before
    that leaves the target as it was, and the next append replaces the side table.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 num_partitions: int = 8, batch_size: int = 10000):
        self.spark = spark
        self.url = url
        self.name = table
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def _query(self, sql: str) -> DataFrame:
        return (self.spark.read.format("jdbc").option("url", self.url).option("query", sql)
                .options(**self.properties).load())

    def exists(self) -> bool:
        self._query("SELECT 1 AS one").schema  # a login or network error is not a missing table
        try:
            self._query(f"SELECT 1 AS one FROM {self.name} WHERE 1 = 0").schema
            return True
        except Exception:
            return False

    def execute(self, statements: list[str]) -> None:
        """Run the statements on one connection, in one transaction."""
        jvm = self.spark.sparkContext._jvm
        options = jvm.java.util.Properties()
        for k, v in self.properties.items():
            options.setProperty(k, v)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            connection.setAutoCommit(False)
            for sql in statements:
                connection.createStatement().executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()

    def count(self) -> int:
        return int(self._query(f"SELECT COUNT(*) AS n FROM {self.name}").first()[0])

    def append(self, df: DataFrame) -> None:
        target_cols = self.read().columns
        if len(target_cols) != len(df.columns):
            raise ValueError(f"staged rows have {len(df.columns)} columns, {self.name} has {len(target_cols)}")
        side, listed = f"{self.name}_incoming", ", ".join(target_cols)
        (df.toDF(*target_cols).write.format("jdbc").mode("overwrite").option("url", self.url)
         .option("dbtable", side).option("numPartitions", self.num_partitions)
         .option("batchsize", self.batch_size).options(**self.properties).save())
        self.execute([f"INSERT INTO {self.name} ({listed}) SELECT {listed} FROM {side}"])
        self.execute([f"DROP TABLE {side}"])

    def read(self) -> DataFrame:
        return (self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.name)
                .options(**self.properties).load())


def count_check(spark: SparkSession, checks: list[tuple[str, int, int]]) -> DataFrame:
    """One row per transfer check: check, source_rows, target_rows, matched."""
    rows = [(name, int(s), int(t), int(s) == int(t)) for name, s, t in checks]
    return spark.createDataFrame(rows, "check string, source_rows bigint, target_rows bigint, matched boolean")


def _report(spark: SparkSession, rows: int, before: int, after: int) -> DataFrame:
    return spark.createDataFrame([(rows, before, after, after - before == rows)],
                                 "source_rows bigint, target_rows_before bigint, target_rows_after bigint, valid boolean")


def _noop(step: str) -> None:
    return None


def fit_by_position(staged: DataFrame, target: DataFrame) -> DataFrame:
    """The staged rows under the target's column names and types."""
    if len(staged.columns) != len(target.columns):
        raise ValueError(f"staged rows have {len(staged.columns)} columns, the target has {len(target.columns)}")
    fields = target.schema.fields
    return staged.select(*[F.col(q(c)).cast(f.dataType).alias(f.name) for c, f in zip(staged.columns, fields, strict=True)])


def copies_held(target: DataFrame, staged: DataFrame) -> DataFrame:
    """The target's rows that equal a staged row, once each, with a column `copies`. Nulls equal each other."""
    columns = [F.col(q(c)) for c in target.columns]
    same = F.xxhash64(*columns, *[c.isNull() for c in columns]).alias("__row")
    wanted = staged.select(same).distinct()
    return (target.withColumn("__row", same).join(wanted, "__row", "left_semi").groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies")))


def missing_rows(staged: DataFrame, held: DataFrame, held_before: DataFrame) -> DataFrame:
    """The staged rows, each as often as the target has not yet taken it over since `held_before`."""
    columns = [F.col(q(c)) for c in staged.columns]
    signed = (staged.withColumn("copies", F.lit(1).cast("long")).unionByName(held.withColumn("copies", -F.col("copies")))
              .unionByName(held_before))
    left = signed.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return left.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")


def export_dir(spark: SparkSession, paths: list[str], target, run: Run | None = None, consume: bool = False,
               audit: AuditLog | None = None, job: str = "export", root: str | None = None,
               on_step: Callable[[str], None] = _noop) -> DataFrame:
    """Run the Export job; returns one report row
    (source_rows, target_rows_before, target_rows_after, valid)."""
    run = run or Run(spark)
    ledger_path, held_path = run.path("export", f"{job}.json"), run.path("export", f"{job}_held")
    try:
        if len(paths) != 1:
            raise ValueError(f"export takes exactly one input directory, got {len(paths)}")
        if not target.exists():
            raise ValueError(f"target table {target.name} does not exist")
        ledger = json.loads(read_text_file(spark, ledger_path) or "{}")
        finished = ledger.get("done") and (ledger["path"], ledger["target"]) == (paths[0], target.name)
        if finished and not path_exists(spark, paths[0]):  # consumed after a valid export
            return _report(spark, ledger["rows"], ledger["before"], ledger["after"])
        src = spark.read.parquet(paths[0])
        n, checksum = row_checksum(src)
        staged = {"path": paths[0], "rows": n, "checksum": str(checksum), "target": target.name}
        known = all(ledger.get(k) == v for k, v in staged.items())
        if known and ledger.get("done"):
            if consume:  # a stop came between validation and removal
                run.remove(paths[0])
            return _report(spark, n, ledger["before"], ledger["after"])
        rows, current = fit_by_position(src, target.read()), target.count()
        before = ledger["before"] if known else current
        if not before <= current <= before + n:
            raise RuntimeError(f"{target.name} holds {current} rows, expected {before} to {before + n}; "
                               "another writer changed it since the earlier attempt")
        if not known:
            copies_held(target.read(), rows).write.mode("overwrite").option("compression", "zstd").parquet(held_path)
            write_text_file(spark, ledger_path, json.dumps(staged | {"before": before}))
        if audit:
            audit.write(job, f"Exporting {n} rows from {paths[0]} to {target.name}", root=root)
        if current == before:
            target.append(rows)
        elif current < before + n:
            # Staged apart from the target, which no append may read from.
            rest = run.made(run.path("export", f"{job}_rest"))
            missing_rows(rows, copies_held(target.read(), rows), spark.read.parquet(held_path)) \
                .write.mode("overwrite").option("compression", "zstd").parquet(rest)
            target.append(spark.read.parquet(rest))
        on_step("appended")
        after = target.count()
        valid = after - before == n
        write_text_file(spark, ledger_path, json.dumps(staged | {"before": before, "after": after, "done": valid}))
        if audit:
            audit.write(job, f"Validation {'passed' if valid else 'FAILED'}: source {n}, target grew by "
                             f"{after - before}", "INFO" if valid else "ERROR", root)
        on_step("validated")
        if valid and consume:
            run.remove(paths[0])
        return _report(spark, n, before, after)
    except Exception as exc:
        if audit:
            audit.exception(job, exc, root)
        raise
    finally:
        if audit:
            audit.flush()
