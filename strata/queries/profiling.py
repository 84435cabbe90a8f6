"""Profiles of the joint table, computed from the stacked extracts without writing the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import profile
from strata.operators.merge import newest_values
from strata.queries.common import JOINT_TABLE_SQL, PARTITION_COLS, USER_PARTITIONS, joint_frame, joint_sources


def partition_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and size rank of each partition tuple of the joint table, to expose skew."""
    return profile.partition_sizes(joint_frame(spark, data_dir), PARTITION_COLS)


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_ids held by more than one joint-table row, with their row and partition counts."""
    return profile.repeated_keys(joint_frame(spark, data_dir), "user_id", PARTITION_COLS)


def null_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joint-table column: rows with a value, and rows null-filled because their source lacked it."""
    return profile.null_fill_coverage(joint_sources(spark, data_dir), USER_PARTITIONS)


def approx_distinct_users_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct users per partition tuple of the joint table."""
    return profile.distinct_estimate(joint_frame(spark, data_dir), "user_id", PARTITION_COLS)


def merge_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per user: each column's newest value among the user's joint-table rows."""
    return newest_values(joint_frame(spark, data_dir), "user_id", F.coalesce("last_login", "updated_at", "scored_at"))


# Reference SQL over the source tables (registered as views under their names).
JOINT_ROWS_SQL = """
SELECT user_id, user_age, user_marital_status FROM user_accounts
UNION ALL SELECT user_id, user_age, user_marital_status FROM user_profiles
UNION ALL SELECT user_id, user_age, user_marital_status FROM user_scores
"""

PARTITION_SIZE_PROFILE_SQL = f"""
WITH j AS ({JOINT_ROWS_SQL}), c AS (
  SELECT user_age, user_marital_status, count(*) AS n_rows FROM j GROUP BY ALL)
SELECT user_age, user_marital_status, n_rows,
       n_rows / sum(n_rows) OVER () AS share,
       CAST(rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS size_rank
FROM c
"""

DUPLICATE_KEYS_SQL = f"""
WITH j AS ({JOINT_ROWS_SQL})
SELECT user_id, count(*) AS n_rows,
       count(DISTINCT (coalesce(user_age, -2147483648), coalesce(user_marital_status, -2147483648),
                       user_age IS NULL, user_marital_status IS NULL)) AS n_partitions
FROM j GROUP BY user_id HAVING count(*) > 1
"""

MERGED_COLUMNS = ("user_name", "user_email", "user_city", "signup_date", "last_login", "credit_limit", "visits",
                  "is_active", "profile_note", "phone", "avatar_digest", "updated_at", "user_score", "risk_band",
                  "scored_at", "model_tag", "user_age", "user_marital_status")
MERGE_USER_ROWS_SQL = f"""
WITH j AS (SELECT *, coalesce(last_login, updated_at, scored_at, TIMESTAMP '0001-01-01') AS t FROM ({JOINT_TABLE_SQL}))
SELECT user_id, {", ".join(f"(max({{'t': t, 'v': {c}}}) FILTER (WHERE {c} IS NOT NULL)).v AS {c}" for c in MERGED_COLUMNS)}
FROM j GROUP BY user_id
"""
