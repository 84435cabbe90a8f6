"""The refresh with an export at its end, stopped at many points. All rows are made up for the tests."""

import subprocess
import sys

import pytest

from strata.plans.export import CatalogTarget
from strata.plans.mirror import refresh_and_mirror
from strata.plans.refresh import ImportSpec
from strata.runs import Run
from strata.sources.split_scan import TableSource

COLUMNS = ["user_id", "user_name", "user_age", "user_marital_status"]
MIRROR = "user_id long, user_name string, user_age int, user_marital_status int, exported_at timestamp_ntz"
# User 1 is mirrored already (twice), 2 is deleted, 3 to 6 are new; 5 also has a row in another extract.
EXPECTED = [(1, "old", 30, 0)] * 2 + [(3, "c", 30, 0), (4, "d", None, 1), (5, None, 40, 1), (6, "f", 40, 1)]


class Stop(Exception):
    pass


def specs(spark):
    accounts = [(1, "a", 30, 0), (2, "b", 30, 0), (3, "c", 30, 0), (4, "d", None, 1), (5, None, 40, 1), (6, "f", 40, 1)]
    frames = {
        "user_accounts": spark.createDataFrame([(*r, f"{r[0]}@x", 1) for r in accounts],
                                               "user_id long, user_name string, user_age int, user_marital_status int, "
                                               "user_email string, credit_limit int"),
        "user_scores": spark.createDataFrame([(5, 40, 1, 0.5), (7, 40, 1, 0.1)],
                                             "user_id long, user_age int, user_marital_status int, user_score float"),
        "delete_keys": spark.createDataFrame([(1, 2, 30, 0)], "batch_id long, user_id long, user_age int, "
                                                              "user_marital_status int"),
    }
    made = [ImportSpec(n, TableSource(f, n)) for n, f in frames.items()]
    return made[:2], made[2]


def mirrored(target):
    return sorted((tuple(r) for r in target.read().select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("step", ["stage:delete", "stage:stage_accounts", "appended", "validated", "stage:export"])
def test_each_account_arrives_once(spark, step):
    run = Run(spark)
    spark.createDataFrame([(1, "old", 30, 0, None)] * 2, MIRROR).write.format("parquet").saveAsTable(run.table("m"))
    target = CatalogTarget(spark, run.table("m"))

    def stop(reached):
        if reached == step:
            raise Stop

    with pytest.raises(Stop):
        refresh_and_mirror(spark, *specs(spark), target, run, COLUMNS, on_step=stop)
    report = refresh_and_mirror(spark, *specs(spark), target, Run(spark, run.name), COLUMNS).first()
    assert tuple(report) == (4, 2, 6, True) and mirrored(target) == EXPECTED


KILLED = """
import os, sys
from pyspark.sql import SparkSession
from strata.plans.export import CatalogTarget
from strata.plans.mirror import refresh_and_mirror
from strata.runs import Run
from tests.test_mirror import COLUMNS, MIRROR, specs

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1])
         .config("spark.sql.warehouse.dir", sys.argv[1] + "/warehouse").getOrCreate())
spark.createDataFrame([(1, "old", 30, 0, None)] * 2, MIRROR).write.parquet(sys.argv[2])
spark.sql(f"CREATE TABLE mirrored ({MIRROR.replace(' long', ' bigint')}) USING parquet LOCATION '{sys.argv[2]}'")

class Torn(CatalogTarget):
    def append(self, df):
        super().append(df.where("user_id IN (3, 5)"))
        os._exit(9)

refresh_and_mirror(spark, *specs(spark), Torn(spark, "mirrored"), Run(spark, sys.argv[3]), COLUMNS)
"""


def test_another_process_finishes_after_a_kill(spark):
    """The first process dies with part of the accounts exported, and its session catalog with it."""
    run = Run(spark)
    location = run.path("mirror")
    root = spark.conf.get("spark.checkpoint.dir")
    ended = subprocess.run([sys.executable, "-c", KILLED, root, location, run.name], timeout=300, capture_output=True)
    assert ended.returncode == 9, ended.stderr[-2000:]
    spark.sql(f"CREATE TABLE {run.table('m')} ({MIRROR.replace(' long', ' bigint')}) USING parquet "
              f"LOCATION '{location}'")
    target = CatalogTarget(spark, run.table("m"))
    assert target.count() == 4
    refresh_and_mirror(spark, *specs(spark), target, Run(spark, run.name), COLUMNS)
    assert mirrored(target) == EXPECTED
    started = spark.table(run.table("job_log")).where("msg LIKE 'Root job % started in run%'")
    assert started.count() == 2  # the messages of the process that died are kept
