"""Delete-side jobs: key-set checks, dry runs, impact reports and the copy-on-write delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import keys as K
from strata.operators.ordering import sorted_preview as preview
from strata.operators.partitions import affected_partitions as partition_tuples_per_set
from strata.operators.partitions import distinct_tuples, partition_filter as select_named, semi_join_tuples
from strata.plans import delete as D
from strata.plans.undo import delete_keeping_removed, undo_key_set
from strata.queries.common import (JOINT_KEY, JOINT_TABLE_SQL, PARTITION_COLS, REMOVED_BY_BATCH_SQL, joint_frame,
                                   joint_table, read_table)
from strata.runs import Run
from strata.sources.tables import append_rows

# Key set that was deleted by mistake.
MISTAKEN_SET = 3


def affected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct partition tuples each key set names, with the key rows naming each."""
    return partition_tuples_per_set(read_table(spark, data_dir, "delete_keys"), PARTITION_COLS)


def partition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-table rows in the partition tuples any key set names, nulls comparing equal."""
    return select_named(joint_frame(spark, data_dir), read_table(spark, data_dir, "delete_keys"), PARTITION_COLS)


def anti_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_accounts rows whose user_id no key set names."""
    return K.anti_join_keys(read_table(spark, data_dir, "user_accounts"),
                            read_table(spark, data_dir, "delete_keys"), ["user_id"])


def sorted_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 user_accounts rows with the smallest user_id."""
    return preview(read_table(spark, data_dir, "user_accounts"), ["user_id"], 20)


def key_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key set: rows, distinct rows, null keys, named partition tuples and how many exist."""
    keys = read_table(spark, data_dir, "delete_keys")
    joint = joint_frame(spark, data_dir)
    base = keys.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_null_user_id"),
        F.count(F.when(F.col("user_age").isNull(), 1)).alias("n_null_user_age"),
    )
    distinct_rows = keys.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    tuples = distinct_tuples(keys, ["batch_id", *PARTITION_COLS])
    n_tuples = tuples.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_tuples"))
    in_table = (semi_join_tuples(tuples, distinct_tuples(joint, PARTITION_COLS), PARTITION_COLS)
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_tuples_in_table")))
    return (base.join(distinct_rows, "batch_id").join(n_tuples, "batch_id").join(in_table, "batch_id", "left")
            .select("batch_id", F.col("n_rows").cast("bigint"), F.col("n_distinct_rows").cast("bigint"),
                    F.col("n_null_user_id").cast("bigint"), F.col("n_null_user_age").cast("bigint"),
                    F.col("n_tuples").cast("bigint"),
                    F.coalesce("n_tuples_in_table", F.lit(0)).cast("bigint").alias("n_tuples_in_table")))


def delete_by_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the joint table, then delete the key sets' rows, rewriting only named partitions."""
    from strata.plans.audit import AuditLog

    run = Run(spark)
    table = joint_table(spark, data_dir, run)
    audit = AuditLog(spark, run.table("job_log"))
    return D.delete_by_keys(spark, table, read_table(spark, data_dir, "delete_keys"), JOINT_KEY, PARTITION_COLS,
                            run=run, audit=audit, job="delete_from_joint_users", preview_order=["user_id"])


def undo_key_set_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all key sets' rows from the joint table, then take the mistaken key set back."""
    run = Run(spark)
    table = joint_table(spark, data_dir, run)
    delete_keeping_removed(spark, table, read_table(spark, data_dir, "delete_keys"), JOINT_KEY, run)
    return undo_key_set(spark, table, MISTAKEN_SET, run)


def delete_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the single-source table partitioned by user_age, then delete by user_id within the
    user_age partitions each key set names."""
    from strata.queries.loading import load_users_by_age

    run = Run(spark)
    table = load_users_by_age(spark, data_dir, run)
    key_sets = read_table(spark, data_dir, "delete_keys")
    return D.delete_by_keys(spark, table, key_sets, ["user_id"], ["user_age"], run=run,
                            job="delete_users_by_age", preview_order=["user_id"])


def delete_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-set rows whose user_id occurs nowhere in the joint table: requests that can never
    delete anything, often a sign of a stale or mistyped key set. Null user_ids are
    included, since they never match either."""
    keys = read_table(spark, data_dir, "delete_keys")
    ids = joint_frame(spark, data_dir).select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return K.anti_join_keys(keys, ids, ["user_id"])


def erasure_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the deletes ran: users whose deletion was requested but who still have rows, per store."""
    stores = {"joint_table": delete_by_key_sets(spark, data_dir)}
    stores |= {name: read_table(spark, data_dir, name) for name in ("outbound_users", "mirror_users")}
    return K.leftover_keys(read_table(spark, data_dir, "delete_keys"), stores, "user_id", "requested_at")


def delete_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named partition tuple of the joint table: rows before, deleted, after, emptied."""
    return D.impact_report(joint_frame(spark, data_dir), read_table(spark, data_dir, "delete_keys"), JOINT_KEY,
                           PARTITION_COLS)


def delete_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the key-set delete would remove, each with the first key set removing it."""
    return D.dry_run(joint_frame(spark, data_dir), read_table(spark, data_dir, "delete_keys"), JOINT_KEY,
                     PARTITION_COLS)


def sequential_key_set_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key sets in ascending order: rows each newly removes and rows left after it."""
    return D.sequential_report(joint_frame(spark, data_dir), read_table(spark, data_dir, "delete_keys"),
                               JOINT_KEY, PARTITION_COLS)


def append_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the key sets' rows from the joint table, then append user_scores again, also into
    the partitions the delete removed."""
    run = Run(spark)
    table = joint_table(spark, data_dir, run)
    D.delete_by_keys(spark, table, read_table(spark, data_dir, "delete_keys"), JOINT_KEY, PARTITION_COLS, run=run)
    append_rows(spark, table, read_table(spark, data_dir, "user_scores"))
    return spark.table(table)


# Reference SQL (DuckDB over the source tables).

DELETE_BY_KEY_SETS_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL})
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT batch_id FROM delete_keys) b WHERE {REMOVED_BY_BATCH_SQL})
"""

UNDO_KEY_SET_DELETE_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL})
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT batch_id FROM delete_keys WHERE batch_id <> {MISTAKEN_SET}) b
  WHERE {REMOVED_BY_BATCH_SQL})
"""

DELETE_DRY_RUN_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL})
SELECT t.*, (SELECT min(b.batch_id) FROM (SELECT DISTINCT batch_id FROM delete_keys) b
             WHERE {REMOVED_BY_BATCH_SQL}) AS first_batch
FROM t WHERE first_batch IS NOT NULL
"""

SEQUENTIAL_KEY_SET_DELETES_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL}),
f AS (SELECT (SELECT min(b.batch_id) FROM (SELECT DISTINCT batch_id FROM delete_keys) b
              WHERE {REMOVED_BY_BATCH_SQL}) AS first_batch FROM t),
c AS (SELECT b.batch_id, count(f.first_batch) AS rows_deleted
      FROM (SELECT DISTINCT batch_id FROM delete_keys) b LEFT JOIN f ON f.first_batch = b.batch_id
      GROUP BY b.batch_id)
SELECT batch_id, rows_deleted,
       (SELECT count(*) FROM t) - sum(rows_deleted) OVER (ORDER BY batch_id) AS rows_left
FROM c
"""

DELETE_IMPACT_REPORT_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL}),
f AS (SELECT t.user_age, t.user_marital_status,
             EXISTS (SELECT 1 FROM (SELECT DISTINCT batch_id FROM delete_keys) b
                     WHERE {REMOVED_BY_BATCH_SQL}) AS gone FROM t),
named AS (SELECT DISTINCT user_age, user_marital_status FROM delete_keys)
SELECT f.user_age, f.user_marital_status, count(*) AS rows_before,
       count(*) FILTER (WHERE gone) AS rows_deleted,
       count(*) - count(*) FILTER (WHERE gone) AS rows_after,
       count(*) = count(*) FILTER (WHERE gone) AS emptied
FROM f JOIN named n ON n.user_age IS NOT DISTINCT FROM f.user_age
                   AND n.user_marital_status IS NOT DISTINCT FROM f.user_marital_status
GROUP BY ALL
"""

PARTITION_FILTER_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL})
SELECT * FROM t WHERE EXISTS (SELECT 1 FROM delete_keys k
  WHERE k.user_age IS NOT DISTINCT FROM t.user_age
    AND k.user_marital_status IS NOT DISTINCT FROM t.user_marital_status)
"""

AFFECTED_PARTITIONS_SQL = """
SELECT batch_id, user_age, user_marital_status, count(*) AS n_key_rows FROM delete_keys GROUP BY ALL
"""

ANTI_JOIN_KEYS_SQL = """
SELECT * FROM user_accounts a WHERE NOT EXISTS (SELECT 1 FROM delete_keys k WHERE k.user_id = a.user_id)
"""

SORTED_PREVIEW_SQL = "SELECT * FROM user_accounts ORDER BY user_id LIMIT 20"

KEY_SET_CHECK_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL}),
tt AS (SELECT DISTINCT user_age, user_marital_status FROM t),
tup AS (SELECT DISTINCT batch_id, user_age, user_marital_status FROM delete_keys),
d AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM delete_keys) GROUP BY batch_id)
SELECT k.batch_id, count(*) AS n_rows, any_value(d.n) AS n_distinct_rows,
       count(*) FILTER (WHERE k.user_id IS NULL) AS n_null_user_id,
       count(*) FILTER (WHERE k.user_age IS NULL) AS n_null_user_age,
       (SELECT count(*) FROM tup WHERE tup.batch_id = k.batch_id) AS n_tuples,
       (SELECT count(*) FROM tup JOIN tt ON tt.user_age IS NOT DISTINCT FROM tup.user_age
          AND tt.user_marital_status IS NOT DISTINCT FROM tup.user_marital_status
        WHERE tup.batch_id = k.batch_id) AS n_tuples_in_table
FROM delete_keys k JOIN d USING (batch_id) GROUP BY k.batch_id
"""

APPEND_AFTER_DELETE_SQL = f"""
{DELETE_BY_KEY_SETS_SQL}
UNION ALL
SELECT user_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       user_score, risk_band, scored_at, model_tag, user_age, user_marital_status
FROM user_scores
"""

DELETE_BY_USER_ID_SQL = """
WITH t AS (
  SELECT user_id, user_name, user_email, user_marital_status, user_city,
         CASE WHEN signup_date IS NULL OR signup_date IN ('0000-00-00 00:00:00', '0000-00-00') THEN NULL
              ELSE strptime(signup_date, '%Y-%m-%d %H:%M:%S') END AS signup_date,
         last_login, credit_limit, visits, is_active, profile_note, user_age
  FROM user_accounts)
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT batch_id FROM delete_keys) b
  WHERE EXISTS (SELECT 1 FROM delete_keys p WHERE p.batch_id = b.batch_id
                  AND p.user_age IS NOT DISTINCT FROM t.user_age)
    AND EXISTS (SELECT 1 FROM delete_keys k WHERE k.batch_id = b.batch_id AND k.user_id = t.user_id))
"""

DELETE_KEY_ORPHANS_SQL = f"""
WITH t AS ({JOINT_TABLE_SQL})
SELECT * FROM delete_keys k WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = k.user_id)
"""

ERASURE_LEFTOVERS_SQL = f"""
WITH kept AS ({DELETE_BY_KEY_SETS_SQL}),
stores AS (SELECT user_id, 'joint_table' AS store FROM kept
           UNION ALL SELECT user_id, 'outbound_users' FROM outbound_users
           UNION ALL SELECT user_id, 'mirror_users' FROM mirror_users),
asked AS (SELECT user_id, min(requested_at) AS first_requested_at FROM delete_keys GROUP BY user_id)
SELECT user_id, store, count(*) AS n_rows, first_requested_at
FROM stores JOIN asked USING (user_id) GROUP BY ALL
"""
