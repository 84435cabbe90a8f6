"""The user tables every job reads, and how they combine into the joint table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.schema import plan_table, stack
from strata.plans.load import load_frames
from strata.runs import Run

# Extracts stacked into the joint table, in load order.
JOINT_SOURCES = ("user_accounts", "user_profiles", "user_scores")
# Partition columns of the joint table and their declared types.
USER_PARTITIONS = "user_age int, user_marital_status int"
PARTITION_COLS = ["user_age", "user_marital_status"]
# Delete key of the joint table.
JOINT_KEY = ["user_id", "user_age"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def joint_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in JOINT_SOURCES]


def joint_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joint table's rows as a plan, without writing it: the stacked extracts."""
    frames = joint_sources(spark, data_dir)
    return stack(frames, plan_table([f.schema for f in frames], USER_PARTITIONS))


def joint_table(spark: SparkSession, data_dir: str, run: Run, name: str = "joint_users", audit=None) -> str:
    """Load the joint table into ``run``'s database; returns its qualified name."""
    table = run.table(name)
    try:
        load_frames(spark, joint_sources(spark, data_dir), table, USER_PARTITIONS, audit=audit,
                    job="load_joint_users")
    except Exception as exc:
        if audit:
            audit.exception("load_joint_users", exc)
        raise
    finally:
        if audit:
            audit.flush()
    return table


# Reference SQL (DuckDB, source tables registered as views under their names): the joint
# table, each extract projected into its columns with typed nulls for what it lacks.
JOINT_TABLE_SQL = """
SELECT user_id, user_name, user_email, user_city, signup_date, last_login, credit_limit,
       CAST(visits AS BIGINT) AS visits, is_active, profile_note, NULL::VARCHAR AS phone,
       NULL::BLOB AS avatar_digest, NULL::TIMESTAMP AS updated_at, NULL::FLOAT AS user_score,
       NULL::SMALLINT AS risk_band, NULL::TIMESTAMP AS scored_at, NULL::VARCHAR AS model_tag,
       user_age, user_marital_status
FROM user_accounts
UNION ALL
SELECT user_id, NULL, NULL, User_City, NULL, NULL, NULL, visits, NULL, NULL, phone, avatar_digest, updated_at,
       NULL, NULL, NULL, NULL, user_age, user_marital_status
FROM user_profiles
UNION ALL
SELECT user_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       user_score, risk_band, scored_at, model_tag, user_age, user_marital_status
FROM user_scores
"""

# Whether joint row t is removed by key set b: t's partition tuple is named by some row of
# b (nulls equal) and t's key is the key of some row of b (null equals nothing).
REMOVED_BY_BATCH_SQL = """
EXISTS (SELECT 1 FROM delete_keys p WHERE p.batch_id = b.batch_id
          AND p.user_age IS NOT DISTINCT FROM t.user_age
          AND p.user_marital_status IS NOT DISTINCT FROM t.user_marital_status)
AND EXISTS (SELECT 1 FROM delete_keys k WHERE k.batch_id = b.batch_id
          AND k.user_id = t.user_id AND k.user_age = t.user_age)
"""
