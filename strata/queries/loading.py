"""Load-side jobs: checking extracts, stacking them, and writing partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import schema as sch
from strata.plans import compact
from strata.queries.common import (JOINT_SOURCES, JOINT_TABLE_SQL, PARTITION_COLS, USER_PARTITIONS, joint_frame,
                                   joint_sources, joint_table, read_table, table_path)
from strata.runs import Run
from strata.sources.staging import parquet_dir_scan
from strata.sources.tables import append_rows, read_partitioned, replace_external_table, replace_table


def load_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased column of the three extracts: sources having it, resolved type, ok.

    A load must not start unless every row is ok.
    """
    return sch.precheck_frame(spark, [f.schema for f in joint_sources(spark, data_dir)], USER_PARTITIONS)


def staging_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged extract's columns: position, stored and lower-cased name, SQL type, partition flag."""
    named = [(n, parquet_dir_scan(spark, table_path(data_dir, n)).schema) for n in JOINT_SOURCES]
    return sch.schema_listing(spark, named, PARTITION_COLS)


def load_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that the next extracts add to the joint table, drop from it or store in another type."""
    table = sch.plan_table([f.schema for f in joint_sources(spark, data_dir)], USER_PARTITIONS)
    extracts = ("user_accounts_next", "user_profiles", "user_scores")
    return sch.schema_drift(spark, [(n, read_table(spark, data_dir, n).schema) for n in extracts], table)


def staging_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user_profiles staging directory exactly as stored."""
    return parquet_dir_scan(spark, table_path(data_dir, "user_profiles"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three extracts stacked by column name, first-seen column order, repeats kept."""
    return sch.union_by_name(joint_sources(spark, data_dir))


def align_null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_scores projected into the joint table's columns, typed nulls for the rest."""
    frames = joint_sources(spark, data_dir)
    schema = sch.plan_table([f.schema for f in frames], USER_PARTITIONS)
    return sch.align_null_fill(frames[2], schema)


def load_joint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three extracts into a new ORC table partitioned by age and marital status.

    The run's audit table records what the load did.
    """
    from strata.plans.audit import AuditLog

    run = Run(spark)
    return spark.table(joint_table(spark, data_dir, run, audit=AuditLog(spark, run.table("job_log"))))


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the joint table by one append per extract, then compact it: files per partition before and after."""
    run = Run(spark)
    frames = joint_sources(spark, data_dir)
    schema = sch.plan_table([f.schema for f in frames], USER_PARTITIONS)
    table = run.table("joint_users")
    replace_table(spark, table, sch.align_null_fill(frames[0], schema), PARTITION_COLS)
    for frame in frames[1:]:
        append_rows(spark, table, frame)
    return compact.compact_partitions(spark, table, run)


def load_users_by_age(spark: SparkSession, data_dir: str, run: Run) -> str:
    """Import user_accounts into ``run``'s staging area and load it alone into a table
    partitioned by user_age; returns the table's name."""
    from strata.plans.imports import import_snapshot
    from strata.plans.load import load_from_dirs
    from strata.sources.split_scan import TableSource

    staged = run.path("staging", "user_accounts")
    import_snapshot(spark, TableSource(read_table(spark, data_dir, "user_accounts"), "user_accounts"), staged,
                    "user_id", zero_date_columns=["signup_date"], run=run)
    table = run.table("users_by_age")
    load_from_dirs(spark, [staged], table, "user_age int", run=run)
    return table


def single_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import user_accounts (zero dates to null) and load it alone, partitioned by user_age."""
    return spark.table(load_users_by_age(spark, data_dir, Run(spark)))


def load_partitioned_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_accounts loaded alone into a table partitioned by the free-text user_city."""
    run = Run(spark)
    frames = [read_table(spark, data_dir, "user_accounts")]
    from strata.plans.load import load_frames

    return load_frames(spark, frames, run.table("users_by_city"), "user_city string")


def orc_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an ORC table from user_profiles, then replace it from user_scores."""
    run = Run(spark)
    table = run.table("profile_scores")
    for name in ("user_profiles", "user_scores"):
        df = read_table(spark, data_dir, name)
        replace_table(spark, table, sch.stack_for_table([df], USER_PARTITIONS), PARTITION_COLS, "orc")
    return spark.table(table)


def external_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external Parquet table at a location from mirror_users, then replace it there
    from outbound_users."""
    run = Run(spark)
    table = run.table("mirror_external")
    location = run.path("external", "mirror_users")
    for name in ("mirror_users", "outbound_users"):
        df = sch.stack_for_table([read_table(spark, data_dir, name)], USER_PARTITIONS)
        replace_external_table(spark, table, df, PARTITION_COLS, location, "parquet")
    return spark.table(table)


def dynamic_partition_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a partitioned table from mirror_users and append outbound_users aligned by name."""
    run = Run(spark)
    table = run.table("mirror_appended")
    first = sch.stack_for_table([read_table(spark, data_dir, "mirror_users")], USER_PARTITIONS)
    replace_table(spark, table, first, PARTITION_COLS, "orc")
    append_rows(spark, table, read_table(spark, data_dir, "outbound_users"))
    return spark.table(table)


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joint table as partitioned ORC and as partitioned Parquet, check both read
    back equal, and return the ORC copy."""
    from strata.operators.profile import verify_same_rows

    run = Run(spark)
    joint = joint_frame(spark, data_dir)
    copies = {}
    for fmt in ("orc", "parquet"):
        path = run.path("round_trip", fmt)
        joint.hint("rebalance", *PARTITION_COLS).write.mode("overwrite").partitionBy(*PARTITION_COLS) \
            .option("partitionOverwriteMode", "static").format(fmt).save(path)
        copies[fmt] = read_partitioned(spark, path, joint.schema, fmt)
    verify_same_rows(joint, {"ORC copy": copies["orc"], "Parquet copy": copies["parquet"]})
    return copies["orc"]


# Reference SQL (DuckDB, source tables registered as views under their names).
LOAD_JOINT_TABLE_SQL = JOINT_TABLE_SQL
FORMAT_ROUND_TRIP_SQL = JOINT_TABLE_SQL
ALIGN_NULL_FILL_SQL = """
SELECT user_id, NULL::VARCHAR AS user_name, NULL::VARCHAR AS user_email, NULL::VARCHAR AS user_city,
       NULL::VARCHAR AS signup_date, NULL::TIMESTAMP AS last_login, NULL::DECIMAL(12,2) AS credit_limit,
       NULL::BIGINT AS visits, NULL::BOOLEAN AS is_active, NULL::VARCHAR AS profile_note,
       NULL::VARCHAR AS phone, NULL::BLOB AS avatar_digest, NULL::TIMESTAMP AS updated_at,
       user_score, risk_band, scored_at, model_tag, user_age, user_marital_status
FROM user_scores
"""
UNION_BY_NAME_SQL = """
SELECT user_id, user_name, user_email, user_age, user_marital_status, user_city, signup_date, last_login,
       credit_limit, CAST(visits AS BIGINT) AS visits, is_active, profile_note, NULL::VARCHAR AS phone,
       NULL::BLOB AS avatar_digest, NULL::TIMESTAMP AS updated_at, NULL::FLOAT AS user_score,
       NULL::SMALLINT AS risk_band, NULL::TIMESTAMP AS scored_at, NULL::VARCHAR AS model_tag
FROM user_accounts
UNION ALL
SELECT user_id, NULL, NULL, user_age, user_marital_status, User_City, NULL, NULL, NULL, visits, NULL, NULL,
       phone, avatar_digest, updated_at, NULL, NULL, NULL, NULL
FROM user_profiles
UNION ALL
SELECT user_id, NULL, NULL, user_age, user_marital_status, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, user_score, risk_band, scored_at, model_tag
FROM user_scores
"""
STAGING_DIR_SCAN_SQL = "SELECT * FROM user_profiles"
ORC_TABLE_REPLACE_SQL = """
SELECT user_id, user_score, risk_band, scored_at, model_tag, user_age, user_marital_status FROM user_scores
"""
EXTERNAL_PARQUET_TABLE_SQL = """
SELECT user_id, user_name, user_city, staged_at, user_age, user_marital_status FROM outbound_users
"""
DYNAMIC_PARTITION_APPEND_SQL = """
SELECT user_id, user_name, user_city, exported_at, user_age, user_marital_status FROM mirror_users
UNION ALL
SELECT user_id, user_name, user_city, NULL::TIMESTAMP, user_age, user_marital_status FROM outbound_users
"""
LOAD_PARTITIONED_BY_TEXT_SQL = """
SELECT user_id, user_name, user_email, user_age, user_marital_status, signup_date, last_login, credit_limit,
       visits, is_active, profile_note, nullif(user_city, '') AS user_city
FROM user_accounts
"""
SIGNUP_TIMESTAMP_SQL = """CASE WHEN signup_date IS NULL OR signup_date IN ('0000-00-00 00:00:00', '0000-00-00')
            THEN NULL ELSE strptime(signup_date, '%Y-%m-%d %H:%M:%S') END"""
SINGLE_TABLE_LOAD_SQL = f"""
SELECT user_id, user_name, user_email, user_marital_status, user_city, {SIGNUP_TIMESTAMP_SQL} AS signup_date,
       last_login, credit_limit, visits, is_active, profile_note, user_age
FROM user_accounts
"""
