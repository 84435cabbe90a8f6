"""Import-side jobs: range-split snapshots of source tables and date clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import zero_dates_to_null as convert_zero_dates
from strata.plans import differences, switch
from strata.plans.history import VersionHistory, common_columns, shaped
from strata.plans.imports import import_snapshot
from strata.queries.common import PARTITION_COLS, read_table
from strata.runs import Run
from strata.sources.split_scan import TableSource, plan_splits, split_range_report, split_sizes
from strata.sources.tables import replace_table


def import_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot user_accounts into a staging directory in 4 ranges of user_id, zero dates as null.

    The run's audit table records the start, the row count and the outcome.
    """
    from strata.plans.audit import AuditLog

    run = Run(spark)
    audit = AuditLog(spark, run.table("job_log"))
    source = TableSource(read_table(spark, data_dir, "user_accounts"), "user_accounts")
    path = run.path("staging", "user_accounts")
    return import_snapshot(spark, source, path, "user_id", 4, ["signup_date"], run, audit,
                           job="import_user_accounts")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account over two full snapshots of the source table."""
    history = VersionHistory(spark, Run(spark).path("account_history"), "user_id")
    for number, table in enumerate(("user_accounts", "user_accounts_next"), 1):
        history.apply(read_table(spark, data_dir, table), number)
    return history.read()


def transfer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by which the source table as it is now and the copy of an earlier import differ."""
    return differences.transfer_differences(read_table(spark, data_dir, "user_accounts_next"),
                                            read_table(spark, data_dir, "user_accounts"), "user_id")


def refresh_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a table of accounts up to the next snapshot: rows before and after and the outcome per partition."""
    run = Run(spark)
    now, then = (read_table(spark, data_dir, n) for n in ("user_accounts_next", "user_accounts"))
    shared = common_columns(then, now)
    order = [*[c for c in shared.names if c not in PARTITION_COLS], *PARTITION_COLS]
    replace_table(spark, run.table("accounts"), shaped(then, shared).select(order), PARTITION_COLS)
    return switch.refresh_changed_partitions(spark, run.table("accounts"), shaped(now, shared))


def import_key_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot delete_keys into a staging directory in 4 ranges of user_id plus the null keys."""
    run = Run(spark)
    source = TableSource(read_table(spark, data_dir, "delete_keys"), "delete_keys")
    return import_snapshot(spark, source, run.path("staging", "delete_keys"), "user_id", 4, run=run)


def import_by_any_key_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot three tables split on a text, a timestamp and a decimal key; rows per key value of each snapshot."""
    run = Run(spark)
    keys = (("job_log", "job_name"), ("user_scores", "scored_at"), ("user_accounts", "credit_limit"))
    counts = []
    for i, (name, key) in enumerate(keys):
        source = TableSource(read_table(spark, data_dir, name), name)
        snapshot = import_snapshot(spark, source, run.path("staging", name), key, 4, run=run)
        typed = [F.col(key) if i == j else F.lit(None) for j in range(3)]
        counts.append(snapshot.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"), typed[0].cast("string").alias("text_key"),
            typed[1].cast("timestamp_ntz").alias("time_key"), typed[2].cast("decimal(12,2)").alias("decimal_key"),
            "n_rows"))
    return counts[0].unionAll(counts[1]).unionAll(counts[2])


def balanced_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot two tables in 4 parts of similar size, by a text key and by a skewed one; rows and keys per part."""
    run = Run(spark)
    sizes = []
    for name, key in (("user_accounts", "user_email"), ("user_profiles", "visits")):
        source = TableSource(read_table(spark, data_dir, name), name)
        splits = plan_splits(source, key, 4, balanced=True)
        snapshot = import_snapshot(spark, source, run.path("staging", name), key, run=run, splits=splits)
        sizes.append(split_sizes(snapshot, splits, key).select(F.lit(name).alias("source"), "part_no", "n_rows", "n_keys"))
    return sizes[0].unionAll(sizes[1])


def split_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and row count of each of the 4 user_id ranges user_accounts is read in."""
    return split_range_report(TableSource(read_table(spark, data_dir, "user_accounts")), "user_id", 4)


def zero_dates_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id and signup_date of user_accounts with the text date read as a timestamp."""
    df = read_table(spark, data_dir, "user_accounts").select("user_id", "signup_date")
    return convert_zero_dates(df, ["signup_date"])


ZERO_DATES_TO_NULL_SQL = """
SELECT user_id,
       CASE WHEN signup_date IS NULL OR signup_date IN ('0000-00-00 00:00:00', '0000-00-00') THEN NULL
            ELSE strptime(signup_date, '%Y-%m-%d %H:%M:%S') END AS signup_date
FROM user_accounts
"""

SPLIT_RANGE_SCAN_SQL = """
WITH b AS (SELECT min(user_id) AS lo, max(user_id) AS hi FROM user_accounts),
w AS (SELECT lo, hi, greatest((hi - lo) // 4, 1) AS w FROM b),
s AS (SELECT CAST(i AS INTEGER) AS split_no, lo + i * w AS lower_bound,
             CASE WHEN i = 3 THEN hi ELSE lo + (i + 1) * w END AS upper_bound
      FROM w, range(4) t(i))
SELECT split_no, lower_bound, upper_bound,
       (SELECT count(*) FROM user_accounts u
        WHERE u.user_id >= s.lower_bound
          AND (u.user_id < s.upper_bound OR (s.split_no = 3 AND u.user_id = s.upper_bound))) AS n_rows
FROM s
"""

IMPORT_TABLE_SNAPSHOT_SQL = """
SELECT user_id, user_name, user_email, user_age, user_marital_status, user_city,
       CASE WHEN signup_date IS NULL OR signup_date IN ('0000-00-00 00:00:00', '0000-00-00') THEN NULL
            ELSE strptime(signup_date, '%Y-%m-%d %H:%M:%S') END AS signup_date,
       last_login, credit_limit, visits, is_active, profile_note
FROM user_accounts
"""

IMPORT_KEY_SET_SQL = "SELECT * FROM delete_keys"

IMPORT_BY_ANY_KEY_TYPE_SQL = """
SELECT 'job_log' AS source, job_name AS text_key, NULL::TIMESTAMP AS time_key, NULL::DECIMAL(12,2) AS decimal_key,
       count(*) AS n_rows
FROM job_log GROUP BY job_name
UNION ALL SELECT 'user_scores', NULL, scored_at, NULL, count(*) FROM user_scores GROUP BY scored_at
UNION ALL SELECT 'user_accounts', NULL, NULL, credit_limit, count(*) FROM user_accounts GROUP BY credit_limit
"""

ACCOUNT_HISTORY_SQL = """
WITH a AS (
  SELECT user_id, user_name, user_age, user_marital_status, user_city, signup_date, last_login,
         CAST(credit_limit AS DECIMAL(14, 2)) AS credit_limit, visits, is_active FROM user_accounts),
b AS (
  SELECT user_id, user_name, user_age, user_marital_status, user_city, signup_date, last_login,
         CAST(credit_limit AS DECIMAL(14, 2)) AS credit_limit, visits, is_active FROM user_accounts_next),
kept AS (SELECT * FROM a INTERSECT SELECT * FROM b)
SELECT *, 1 AS from_snapshot, CAST(NULL AS INTEGER) AS to_snapshot FROM kept
UNION ALL SELECT *, 1, 1 FROM (SELECT * FROM a EXCEPT SELECT * FROM kept)
UNION ALL SELECT *, 2, NULL FROM (SELECT * FROM b EXCEPT SELECT * FROM kept)
"""

COMPARED = ("user_name", "user_age", "user_marital_status", "user_city", "signup_date", "last_login", "credit_limit",
            "visits", "is_active")
TRANSFER_DIFFERENCES_SQL = f"""
WITH d AS (
  SELECT coalesce(s.user_id, c.user_id) AS user_id,
         CASE WHEN c.user_id IS NULL THEN 'missing' WHEN s.user_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
         concat_ws(',', {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in COMPARED)}) AS names
  FROM user_accounts_next s FULL JOIN user_accounts c ON s.user_id = c.user_id)
SELECT user_id, difference, CASE WHEN difference = 'changed' THEN names END AS changed_columns
FROM d WHERE difference <> 'changed' OR names <> ''
"""

_SHARED = f"user_id, {', '.join(COMPARED)}".replace("credit_limit", "CAST(credit_limit AS DECIMAL(14, 2)) AS credit_limit")
REFRESH_CHANGED_PARTITIONS_SQL = f"""
WITH a AS (SELECT {_SHARED} FROM user_accounts), b AS (SELECT {_SHARED} FROM user_accounts_next),
r AS (SELECT user_age, user_marital_status, 1 AS a, 0 AS b, 0 AS d FROM a
      UNION ALL SELECT user_age, user_marital_status, 0, 1, 0 FROM b
      UNION ALL SELECT user_age, user_marital_status, 0, 0, 1 FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
      UNION ALL SELECT user_age, user_marital_status, 0, 0, 1 FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT user_age, user_marital_status, CAST(sum(a) AS BIGINT) AS rows_before, CAST(sum(b) AS BIGINT) AS rows_after,
       CASE WHEN sum(a) = 0 THEN 'added' WHEN sum(b) = 0 THEN 'removed' WHEN sum(d) = 0 THEN 'same'
            ELSE 'replaced' END AS outcome
FROM r GROUP BY ALL
"""
