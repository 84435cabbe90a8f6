"""Audit rows stored by job. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.audit import AUDIT_SCHEMA, AuditLog, lookup
from strata.plans.audit_layout import append_by_job, lookup_costs, store_by_job
from strata.queries import auditing
from strata.runs import Run

JOBS = ["load", "Load", " load", "import a", "import b", "é", "", "zz"]


def messages(spark, first, n):
    """Every third row is of one job; the others take turns."""
    at = dt.datetime(2024, 1, 1)
    rows = [(i, JOBS[0] if i % 3 == 0 else JOBS[i % len(JOBS)], None if i % 5 else "root", f"message {i % 7}", "INFO",
             None if i % 11 == 0 else at) for i in range(first, first + n)]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def rows_read(df):
    """How many rows the scan hands on after skipping blocks and pages, and how many are left after the filter."""
    plan = df._jdf.queryExecution().executedPlan()
    found = len(plan.executeCollect())
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value(), found


@pytest.fixture
def no_adaptive(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan that ran is hidden
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_lookups_read_little_else(spark, no_adaptive):
    table = Run(spark).table("audit")
    rows = messages(spark, 0, 20_000)
    stored = store_by_job(spark, table, rows)
    costs = {r.job_name: (r.n_read, r.n_msgs) for r in lookup_costs(stored).collect()}
    assert set(costs) == set(JOBS) and sum(n for _, n in costs.values()) == 20_000
    for job, (n_read, n_msgs) in costs.items():
        assert (n_read, n_msgs) == rows_read(lookup(stored, "job_name", job))
        assert n_msgs <= n_read <= n_msgs + 2_000
        assert lookup(stored, "job_name", job).exceptAll(lookup(rows, "job_name", job)).isEmpty()
    with pytest.raises(ValueError):
        store_by_job(spark, table, rows)


def test_appended_messages_are_found(spark):
    table = Run(spark).table("audit")
    store_by_job(spark, table, messages(spark, 0, 3_000))
    append_by_job(spark, table, messages(spark, 3_000, 1_500))
    log = AuditLog(spark, table)
    log.write("import a", "one more")
    log.flush()
    found = log.lookup("job_name", "import a")
    assert found.agg(F.max("seq")).first()[0] == 4_500
    assert found.count() == messages(spark, 0, 4_500).where("job_name = 'import a'").count() + 1
    assert lookup_costs(spark.table(table)).agg(F.sum("n_msgs")).first()[0] == 4_501


def test_an_empty_log(spark):
    assert lookup_costs(store_by_job(spark, Run(spark).table("audit"), messages(spark, 0, 1).limit(0))).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_the_stored_log_keeps_every_message(spark, data_root, folder):
    log = spark.read.parquet(f"{data_root}/{folder}/job_log.parquet")
    n = log.count()
    counts = {r[0]: r[1] for r in log.groupBy("job_name").count().collect()}
    costs = auditing.audit_quick_lookup(spark, f"{data_root}/{folder}").collect()
    assert {r.job_name: r.n_msgs for r in costs} == counts
    assert all(r.n_msgs <= r.n_read <= (r.n_msgs + n / 10 if n >= 10_000 else n) for r in costs)
