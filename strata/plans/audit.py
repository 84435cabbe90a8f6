"""The audit table: one row per message a job writes.

Columns: seq (ascending in write order), job_name, root_job, msg, level and
logged_at. Messages are buffered on the driver per job and appended in one
write, not one transaction per message. A failure is recorded as consecutive
rows of one job: the banner ``JOB FAILED``, a line ``<type>: <text>``, and one
row per stack frame (``at ...``).
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.levels import DEFAULT_LEVEL, FAILURE_LEVELS, LEVELS, level_name, level_rank
from strata.operators.ordering import dense_positions
from strata.operators.partitions import q
from strata.runs import path_exists
from strata.sources.tables import split_name, table_exists

log = logging.getLogger("strata.audit")

AUDIT_SCHEMA = "seq bigint, job_name string, root_job string, msg string, level string, logged_at timestamp_ntz"
AUDIT_COLUMNS = ["seq", "job_name", "root_job", "msg", "level", "logged_at"]
BANNER = "JOB FAILED"


def create_audit_table(spark: SparkSession, table: str) -> None:
    """Create the table if absent, over its earlier rows where a session catalog forgot them with its process."""
    if table_exists(spark, table):
        return
    database, name = split_name(table)
    folder = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{name.lower()}"
    kept = f" LOCATION '{folder}'" if path_exists(spark, folder) else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({AUDIT_SCHEMA}) USING parquet{kept}")


def failure_lines(exc: BaseException) -> list[str]:
    """The rows a failure expands into after the banner: the exception line, then its frames."""
    lines = [f"{type(exc).__name__}: {exc}"]
    for fr in traceback.extract_tb(exc.__traceback__):
        lines.append(f"at {fr.name}({fr.filename}:{fr.lineno})")
    return lines


class AuditLog:
    """Append-only audit table with buffered writes.

    Safe to share between jobs running together in threads: seq numbers are
    handed out under a lock, in write order.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table
        create_audit_table(spark, table)
        self._next = None
        self._buffer: list[tuple] = []
        self._lock = threading.Lock()
        # Appends to one table path must not overlap: their commits share a temporary folder.
        self._write_lock = threading.Lock()

    def _seq(self) -> int:
        if self._next is None:
            top = self.spark.table(self.table).agg(F.max("seq")).first()[0]
            self._next = (top or 0) + 1
        s = self._next
        self._next += 1
        return s

    def write(self, job: str, msg: str, level: str = DEFAULT_LEVEL, root: str | None = None) -> None:
        if level not in LEVELS:
            raise ValueError(f"unknown level {level!r}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        with self._lock:
            self._buffer.append((self._seq(), job, root, str(msg), level, now))
        log.log(logging.ERROR if level in FAILURE_LEVELS else logging.INFO, "%s: %s", job, msg)

    def exception(self, job: str, exc: BaseException, root: str | None = None, level: str = "ERROR") -> None:
        self.write(job, BANNER, level, root)
        for line in failure_lines(exc):
            self.write(job, line, level, root)

    def flush(self) -> None:
        with self._write_lock:
            with self._lock:
                rows, self._buffer = self._buffer, []
            if rows:
                self.spark.createDataFrame(rows, AUDIT_SCHEMA).write.insertInto(self.table)

    def lookup(self, by: str, name: str) -> DataFrame:
        return lookup(self.spark.table(self.table), by, name)


def lookup(audit: DataFrame, by: str, name: str) -> DataFrame:
    """Rows whose ``by`` column (job_name or root_job) equals ``name`` exactly."""
    if by not in ("job_name", "root_job"):
        raise ValueError("lookup is by job_name or root_job")
    return audit.where(F.col(by) == F.lit(name))


def expand_events(events: DataFrame, first_seq: int = 1, order: str = "event_no") -> DataFrame:
    """Audit rows from events, expanding each failure.

    ``events`` has job_name, root_job, level, msg, and optionally ``exception``
    (the ``<type>: <text>`` line) and ``frames`` (array of ``at ...`` lines),
    plus an ``order`` column giving write order. A plain event is one row at its
    level (INFO when null). An event with an exception becomes the banner, the
    exception line and one row per frame, all at the event's level (ERROR when
    null). Seq numbers start at ``first_seq`` and follow event order.
    """
    cols = set(events.columns)
    exc = F.col("exception") if "exception" in cols else F.lit(None).cast("string")
    frames = F.col("frames") if "frames" in cols else F.lit(None).cast("array<string>")
    failed = exc.isNotNull()
    lines = F.when(failed, F.concat(F.array(F.lit(BANNER), exc), F.coalesce(frames, F.array().cast("array<string>")))) \
        .otherwise(F.array(F.col("msg")))
    level = F.coalesce(F.col("level"), F.when(failed, F.lit("ERROR")).otherwise(F.lit(DEFAULT_LEVEL)))
    logged = F.col("logged_at") if "logged_at" in cols else F.lit(None).cast("timestamp_ntz")
    rows = events.select(F.col(q(order)).alias("__ev"), "job_name", "root_job", level.alias("level"),
                         logged.alias("logged_at"), F.posexplode(lines).alias("__line", "msg"))
    numbered = dense_positions(rows, ["__ev", "__line"], name="__pos")
    return numbered.select((F.col("__pos") + F.lit(first_seq)).alias("seq"), "job_name", "root_job", "msg",
                           "level", "logged_at")


def append_events(spark: SparkSession, table: str, events: DataFrame, order: str = "event_no") -> DataFrame:
    """Append events to the audit table, expanding failures; returns the table."""
    create_audit_table(spark, table)
    top = spark.table(table).agg(F.max("seq")).first()[0] or 0
    expand_events(events, top + 1, order).write.insertInto(table)
    return spark.table(table)


def job_summary(audit: DataFrame) -> DataFrame:
    """Per job: message and error counts, seq and time span, worst level seen.

    A plain grouped aggregation: partial aggregates are combined map-side, so a
    job that wrote a third of the log costs no more than the others.
    """
    return audit.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_msgs"),
        F.count(F.when(F.col("level").isin(*FAILURE_LEVELS), 1)).alias("n_errors"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        level_name(F.max(level_rank(F.col("level")))).alias("worst_level"),
    )


def failures(audit: DataFrame) -> DataFrame:
    """Rebuild each recorded failure: banner, exception line, number of stack frames.

    The rows of each job are numbered contiguously in seq order over the whole
    table (``dense_positions``), so "the next row of the same job" is an
    equi-join on position + 1 and a run of frames is an island of consecutive
    positions. No window is partitioned by job, so a job with a third of the
    log does not land in one task.
    """
    pos = dense_positions(audit.select("seq", "job_name", "root_job", "msg", "level"), ["job_name", "seq"])
    pos = pos.withColumn("is_frame", F.col("msg").startswith("at "))
    banners = pos.where((F.col("msg") == BANNER) & F.col("level").isin(*FAILURE_LEVELS))
    nxt = pos.select(F.col("pos").alias("n_pos"), F.col("job_name").alias("n_job"), F.col("msg").alias("exception"))
    with_exc = banners.join(nxt, (F.col("n_pos") == F.col("pos") + 1) & (F.col("n_job") == F.col("job_name")), "left")
    # Islands of consecutive frame rows within a job: position minus rank among frames is
    # constant along an island. The frames of a failure are the island holding the row two
    # after the banner, counted from that row on.
    frames = dense_positions(pos.where("is_frame").select("job_name", "pos"), ["pos"], name="frame_no")
    frames = frames.withColumn("run", F.col("pos") - F.col("frame_no"))
    ends = frames.groupBy("job_name", "run").agg(F.max("pos").alias("run_end"))
    frames = frames.join(ends, ["job_name", "run"]).select(
        F.col("job_name").alias("f_job"), F.col("pos").alias("f_pos"), "run_end")
    out = with_exc.join(frames, (F.col("f_pos") == F.col("pos") + 2) & (F.col("f_job") == F.col("job_name")) &
                        F.col("exception").isNotNull(), "left")
    return out.select(F.col("seq").alias("banner_seq"), "job_name", "root_job", "level", "exception",
                      F.coalesce(F.col("run_end") - F.col("f_pos") + 1, F.lit(0)).cast("bigint").alias("n_frames"))


def failure_events(audit: DataFrame) -> DataFrame:
    """Turn audit rows back into events: the inverse of ``expand_events``.

    Each recorded failure (banner, exception line, frames) becomes one event
    with ``exception`` and ``frames`` set, placed at the banner's position; all
    other rows become plain events. Columns: event_no (the row's seq), job_name,
    root_job, level, msg, exception, frames, logged_at.
    """
    cols = ["seq", "job_name", "root_job", "msg", "level", "logged_at"]
    pos = dense_positions(audit.select(*cols), ["job_name", "seq"])
    fails = failures(audit)
    banners = pos.join(fails.select(F.col("banner_seq").alias("seq"), "exception", "n_frames"), "seq")
    # Rows that belong to a failure after its banner: the exception line and its frames.
    members = banners.where(F.col("exception").isNotNull()).select(
        F.col("seq").alias("banner_seq"), "job_name",
        F.explode(F.sequence(F.col("pos") + 1, F.col("pos") + 1 + F.col("n_frames"))).alias("pos"))
    member_rows = members.join(pos.select("job_name", "pos", "msg"), ["job_name", "pos"])
    frames = (member_rows.join(banners.select(F.col("seq").alias("banner_seq"), F.col("pos").alias("b_pos")),
                               "banner_seq")
              .where(F.col("pos") >= F.col("b_pos") + 2)
              .groupBy("banner_seq")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "msg"))).getField("msg").alias("frames")))
    plain = pos.join(members.select("job_name", "pos"), ["job_name", "pos"], "left_anti") \
        .join(banners.select("seq"), "seq", "left_anti")
    plain_events = plain.select(F.col("seq").alias("event_no"), "job_name", "root_job", "level", "msg",
                                F.lit(None).cast("string").alias("exception"),
                                F.lit(None).cast("array<string>").alias("frames"), "logged_at")
    fail_events = banners.join(frames, F.col("banner_seq") == F.col("seq"), "left").select(
        F.col("seq").alias("event_no"), "job_name", "root_job", "level", "msg", "exception",
        F.when(F.col("exception").isNotNull(), F.coalesce("frames", F.array().cast("array<string>")))
        .alias("frames"), "logged_at")
    return plain_events.unionByName(fail_events)


def _ordered_lines(audit: DataFrame, by: str) -> DataFrame:
    rows = audit.where(F.col(by).isNotNull()).select(by, "seq", "msg")
    return rows


def export_text(audit: DataFrame, by: str, path: str) -> None:
    """Write one text folder per ``by`` value (job or root job): its messages, one per
    line, in seq order.

    Rows are range-partitioned on (by, seq) and sorted within each task, so the
    part files of a folder, in name order, hold the messages in seq order, and a
    job with a third of the log is spread over several tasks instead of one.
    Adaptive execution sizes the tasks, so a small job usually gets one file.
    A line break within a message is written as \\n or \\r, and a backslash as two.
    """
    rows = _ordered_lines(audit, by)
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        rows = rows.withColumn("msg", F.replace("msg", F.lit(plain), F.lit(written)))
    (rows.repartitionByRange(by, "seq").sortWithinPartitions(by, "seq")
     .select(by, "msg").write.mode("overwrite").partitionBy(by).text(path, lineSep="\n"))


def read_text_export(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Read an export back: (by, line_no, msg), line_no 1-based within each folder.

    Lines are ordered by file name, block offset within the file and position
    within the block, then numbered contiguously and restarted per folder.
    """
    part = lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    msg = F.array_join(F.transform(F.split("value", r"\\\\"), part), "\\")
    raw = (spark.read.schema(f"value string, {by} string").text(path, lineSep="\n")
           .select(by, msg.alias("msg"), F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("__mid")))
    numbered = dense_positions(raw, ["file", "block", "__mid"], "__pos")
    first = numbered.groupBy(by).agg(F.min("__pos").alias("__first"))
    return (numbered.join(first, by)
            .select(by, (F.col("__pos") - F.col("__first") + 1).alias("line_no"), "msg"))
