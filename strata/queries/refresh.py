"""The nightly users refresh as one root job over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.refresh import ImportSpec, partition_totals, users_refresh
from strata.queries.common import PARTITION_COLS, read_table
from strata.queries.deleting import DELETE_BY_KEY_SETS_SQL
from strata.runs import Run
from strata.sources.split_scan import TableSource


def refresh_specs(spark: SparkSession, data_dir: str) -> tuple[list[ImportSpec], ImportSpec]:
    """The three extracts (user_accounts' signup_date holds zero dates) and the key sets."""
    def src(name):
        return TableSource(read_table(spark, data_dir, name), name)

    extracts = [
        ImportSpec("user_accounts", src("user_accounts"), zero_date_columns=["signup_date"]),
        ImportSpec("user_profiles", src("user_profiles")),
        ImportSpec("user_scores", src("user_scores")),
    ]
    return extracts, ImportSpec("delete_keys", src("delete_keys"))


def users_refresh_root_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, load, import key sets, delete; totals per remaining partition."""
    extracts, keys = refresh_specs(spark, data_dir)
    run = Run(spark)
    table = users_refresh(spark, extracts, keys, run)
    return partition_totals(spark.table(table), PARTITION_COLS)


USERS_REFRESH_ROOT_JOB_SQL = f"""
WITH t AS ({DELETE_BY_KEY_SETS_SQL})
SELECT user_age, user_marital_status, count(*) AS n_rows, count(user_email) AS n_email,
       count(user_score) AS n_score, CAST(sum(CAST(credit_limit * 100 AS BIGINT)) AS BIGINT) AS credit_cents
FROM t GROUP BY ALL
"""
