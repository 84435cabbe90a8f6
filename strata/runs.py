"""Per-run working space: directories, catalog database and removable paths.

A run owns a directory under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and a catalog database of the same name. Everything a
job stages (snapshots, survivors of a delete, export ledgers) lives there, so a
rerun that uses the same run name finds what the stopped run left behind.
"""

from __future__ import annotations

import json
import re
import threading
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder set as ``spark.checkpoint.dir``, or else the warehouse.

    On a cluster, a warehouse on a local path may lie on one machine only; there the setting is required.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    local = _hadoop_path(spark, warehouse)[1].getUri().getScheme() == "file"
    if local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all machines share; {warehouse} may be local")
    return warehouse


def work_root(spark: SparkSession) -> str:
    """The shared folder for working files: ``spark.checkpoint.dir``, or else one in the warehouse.

    The setting itself is read, not the folder Spark derives from it for one
    application, so another process finds the same runs.
    """
    root = shared_folder(spark)
    if not spark.conf.get("spark.checkpoint.dir", None):
        root = f"{root}/_runs"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session with the settings and current database of ``spark``, but for these; ``spark`` itself keeps its own."""
    other = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(name):
            other.conf.set(name, value)
    other.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return other


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files directly in a folder with this ending; none if there is no such folder."""
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    found = [str(f.getPath()) for f in fs.listStatus(p)]
    return sorted(f for f in found if f.endswith(suffix))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small control file (a manifest), or None when it is absent."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file under a temporary name, then rename it, so that it is never half written."""
    jvm = spark.sparkContext._jvm
    part, fs = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(part.toUri(),
                                                                  spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(part, jvm.org.apache.hadoop.fs.Path(path), options)


def clear_leftovers(spark: SparkSession, database: str, table: str) -> None:
    """Remove files that a killed write left where a table of a run's own database is to be created."""
    location = spark.catalog.getDatabase(database).locationUri
    own, _ = _hadoop_path(spark, f"{work_root(spark)}/{database}/_db")
    if own.toUri().getPath() == _hadoop_path(spark, location)[0].toUri().getPath():
        p, fs = _hadoop_path(spark, f"{location}/{table.lower()}")
        fs.delete(p, True)


class Run:
    """One run of a job or root job.

    ``name`` makes the run resumable: the same name gives the same directory and
    database, so a rerun picks up what a stopped run staged. Without a name a
    fresh one is generated.
    """

    def __init__(self, spark: SparkSession, name: str | None = None, root: str | None = None):
        self.spark = spark
        self.name = name or f"run_{uuid.uuid4().hex[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"run name must be an identifier: {self.name!r}")
        self.dir = f"{(root or work_root(spark)).rstrip('/')}/{self.name}"
        self.database = self.name
        self._ledger = f"{self.dir}/_made.json"
        self._made: set[str] = set(json.loads(read_text_file(spark, self._ledger) or "[]"))
        self._lock = threading.Lock()

    def path(self, *parts: str) -> str:
        return "/".join([self.dir, *parts])

    def table(self, name: str) -> str:
        """Qualified catalog name of a table in this run's database."""
        self.ensure_database()
        return f"`{self.database}`.`{name}`"

    def ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.path('_db')}'"
        )

    def made(self, path: str) -> str:
        """Record that this run created ``path``; only such paths may be removed."""
        with self._lock:
            if path not in self._made:
                self._made.add(path)
                write_text_file(self.spark, self._ledger, json.dumps(sorted(self._made)))
        return path

    def remove(self, path: str) -> bool:
        """Delete a directory this run created. Anything else is refused."""
        if path not in self._made:
            raise PermissionError(f"refusing to remove a path this run did not create: {path}")
        p, fs = _hadoop_path(self.spark, path)
        return bool(fs.delete(p, True))
