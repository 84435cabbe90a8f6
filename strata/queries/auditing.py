"""Audit-table jobs: lookups, per-job summaries, rebuilt failures and text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import audit as A
from strata.plans.audit_layout import lookup_costs, store_by_job
from strata.plans.audit_runs import run_history
from strata.queries.common import read_table
from strata.runs import Run

# Names the lookups search for.
LOOKUP_JOB = "load_joint_users"
LOOKUP_ROOT_JOB = "nightly_users_refresh"


def audit_lookup_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit row the job load_joint_users wrote."""
    return A.lookup(read_table(spark, data_dir, "job_log"), "job_name", LOOKUP_JOB)


def audit_lookup_by_root_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit row written under the root job nightly_users_refresh."""
    return A.lookup(read_table(spark, data_dir, "job_log"), "root_job", LOOKUP_ROOT_JOB)


def audit_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: messages, errors, seq and time span, worst level."""
    return A.job_summary(read_table(spark, data_dir, "job_log"))


def audit_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded failure: banner, job, level, exception line, number of stack frames."""
    return A.failures(read_table(spark, data_dir, "job_log"))


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each single run of each job: its span, number of messages and outcome."""
    return run_history(read_table(spark, data_dir, "job_log"))


def audit_quick_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the audit table by job; per job its messages, and the rows that finding them reads."""
    return lookup_costs(store_by_job(spark, Run(spark).table("audit_by_job"), read_table(spark, data_dir, "job_log")))


def _export(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    run = Run(spark)
    path = run.path("logs", by)
    A.export_text(read_table(spark, data_dir, "job_log"), by, path)
    return A.read_text_export(spark, path, by)


def audit_export_job_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text folder per job with its messages in seq order, read back with line numbers."""
    return _export(spark, data_dir, "job_name")


def audit_export_root_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text folder per root job with its messages in seq order, read back with line numbers."""
    return _export(spark, data_dir, "root_job")


AUDIT_LOOKUP_BY_JOB_SQL = f"SELECT * FROM job_log WHERE job_name = '{LOOKUP_JOB}'"
AUDIT_LOOKUP_BY_ROOT_JOB_SQL = f"SELECT * FROM job_log WHERE root_job = '{LOOKUP_ROOT_JOB}'"

AUDIT_JOB_SUMMARY_SQL = """
SELECT job_name, count(*) AS n_msgs,
       count(*) FILTER (WHERE level IN ('ERROR', 'FATAL')) AS n_errors,
       min(seq) AS first_seq, max(seq) AS last_seq,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       (['TRACE', 'DEBUG', 'INFO', 'WARNING', 'ERROR', 'FATAL'])[max(
          list_position(['TRACE', 'DEBUG', 'INFO', 'WARNING', 'ERROR', 'FATAL'], level))] AS worst_level
FROM job_log GROUP BY job_name
"""

AUDIT_EXPORT_JOB_TEXT_SQL = """
SELECT job_name, row_number() OVER (PARTITION BY job_name ORDER BY seq) AS line_no, msg FROM job_log
"""

AUDIT_EXPORT_ROOT_TEXT_SQL = """
SELECT root_job, row_number() OVER (PARTITION BY root_job ORDER BY seq) AS line_no, msg
FROM job_log WHERE root_job IS NOT NULL
"""

AUDIT_FAILURES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY seq) AS rn,
         starts_with(msg, 'at ') AS is_frame
  FROM job_log),
b AS (SELECT * FROM r WHERE msg = 'JOB FAILED' AND level IN ('ERROR', 'FATAL')),
stop AS (
  SELECT b.seq AS banner_seq, min(r.rn) AS stop_rn
  FROM b JOIN r ON r.job_name = b.job_name AND r.rn >= b.rn + 2 AND NOT r.is_frame
  GROUP BY b.seq),
cnt AS (
  SELECT b.seq AS banner_seq, count(*) AS last_rn FROM b JOIN r ON r.job_name = b.job_name GROUP BY b.seq)
SELECT b.seq AS banner_seq, b.job_name, b.root_job, b.level, e.msg AS exception,
       CASE WHEN e.msg IS NULL THEN 0
            ELSE coalesce(s.stop_rn, c.last_rn + 1) - (b.rn + 2) END AS n_frames
FROM b
LEFT JOIN r e ON e.job_name = b.job_name AND e.rn = b.rn + 1
LEFT JOIN stop s ON s.banner_seq = b.seq
LEFT JOIN cnt c ON c.banner_seq = b.seq
"""

AUDIT_RUN_HISTORY_SQL = """
WITH a AS (
  SELECT *, msg = 'JOB FAILED' AND level IN ('ERROR', 'FATAL') AS banner FROM job_log),
b AS (
  SELECT *, lag(msg) OVER w AS before, coalesce(lag(banner) OVER w, false) AS after_banner
  FROM a WINDOW w AS (PARTITION BY job_name ORDER BY seq)),
c AS (
  SELECT *, last_value(CASE WHEN banner OR after_banner THEN true
                            WHEN before IS NULL OR NOT starts_with(msg, 'at ') THEN false END IGNORE NULLS)
            OVER (PARTITION BY job_name ORDER BY seq) AS failing
  FROM b),
d AS (
  SELECT *, coalesce(lag(failing) OVER (PARTITION BY job_name ORDER BY seq), false) AS after_failing FROM c),
e AS (
  SELECT *, sum(CASE WHEN before IS NULL OR before = 'Job finished' OR (after_failing AND (banner OR NOT failing))
                     THEN 1 ELSE 0 END) OVER (PARTITION BY job_name ORDER BY seq) AS run_no
  FROM d)
SELECT job_name, CAST(run_no AS BIGINT) AS run_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_msgs,
       CASE WHEN bool_or(banner) THEN 'failed' WHEN arg_max(msg, seq) = 'Job finished' THEN 'finished' ELSE 'open' END
         AS outcome,
       min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM e GROUP BY job_name, run_no
"""
