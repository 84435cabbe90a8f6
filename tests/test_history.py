"""Version history across snapshots and single runs in the audit table. All rows are made up for the tests."""

import datetime as dt

import pytest

from strata.plans.audit_runs import run_history
from strata.plans.history import VersionHistory
from strata.runs import Run


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_over_three_snapshots(spark):
    history = VersionHistory(spark, Run(spark).path("history"), "id")
    first = spark.createDataFrame([(1, "a", 5), (2, None, 5), (3, "c", 5), (4, "d ", None)], "id int, Name string, n int")
    second = spark.createDataFrame([("a", 1, 5, 0), (None, 2, 5, 0), ("C", 3, 5, 0), ("e", 5, 5, 0)],
                                   "name string, ID int, n bigint, extra int")
    assert history.apply(first, 1) and rows(history.read())[0] == (1, "a", 5, 1, None)
    assert history.apply(second, 2)
    versions = [(1, "a", 5, 1, None), (2, None, 5, 1, None), (3, "C", 5, 2, None), (3, "c", 5, 1, 1),
                (4, "d ", None, 1, 1), (5, "e", 5, 2, None)]
    assert rows(history.read()) == sorted(versions, key=str)
    assert not history.apply(second, 2) and rows(history.read()) == sorted(versions, key=str)
    third = spark.createDataFrame([(4, "d ", None), (1, "a", 5)], "id int, name string, n int")
    assert history.apply(third, 3)
    versions = [(1, "a", 5, 1, None), (2, None, 5, 1, 2), (3, "C", 5, 2, 2), (3, "c", 5, 1, 1), (4, "d ", None, 1, 1),
                (4, "d ", None, 3, None), (5, "e", 5, 2, 2)]
    assert rows(history.read()) == sorted(versions, key=str)


def test_stopped_snapshot_is_applied_anew(spark):
    history = VersionHistory(spark, Run(spark).path("history"), "id")
    history.apply(spark.createDataFrame([(1, "a")], "id int, name string"), 1)
    spark.range(3).write.parquet(f"{history.folder}/snapshot=2/kind=current")  # left by a stop before the end
    assert rows(history.read()) == [(1, "a", 1, None)]
    assert history.apply(spark.createDataFrame([(1, "b")], "id int, name string"), 2)
    assert rows(history.read()) == [(1, "a", 1, 1), (1, "b", 2, None)]


def test_history_refuses_unclear_snapshots(spark):
    history = VersionHistory(spark, Run(spark).path("history"), "id")
    for ids in ([1, 1], [None]):
        with pytest.raises(ValueError, match="null or repeated"):
            history.apply(spark.createDataFrame([(i,) for i in ids], "id int"), 1)
    history.apply(spark.createDataFrame([(1, 2)], "id int, n int"), 5)
    with pytest.raises(ValueError, match="comes after"):
        history.apply(spark.createDataFrame([(1, 2)], "id int, n int"), 4)
    with pytest.raises(ValueError, match="is int in one snapshot"):
        history.apply(spark.createDataFrame([(1, "2")], "id int, n string"), 6)


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_runs_do_not_depend_on_how_the_log_is_cut(spark, stretch):
    log = [("a", "at start", "INFO"), ("a", "work", "INFO"), ("a", "Job finished", "INFO"),
           ("a", "JOB FAILED", "ERROR"), ("a", "Error: x", "ERROR"), ("a", "at f", "ERROR"), ("a", "at g", "ERROR"),
           ("a", "at h", "ERROR"), ("a", "JOB FAILED", "FATAL"), ("a", "JOB FAILED", "FATAL"), ("a", "Error: y", "FATAL"),
           ("a", "JOB FAILED", "INFO"), ("a", "at sea", "INFO"), ("A", "Job finished", "INFO"), ("A", "Job finished", "INFO")]
    at = [dt.datetime(2024, 1, 1, 0, i) if i != 14 else None for i in range(len(log))]
    df = spark.createDataFrame([(i, *r, t) for i, (r, t) in enumerate(zip(log, at, strict=True))],
                               "seq long, job_name string, msg string, level string, logged_at timestamp_ntz")
    want = [("a", 1, 0, 2, 3, "finished"), ("a", 2, 3, 7, 5, "failed"), ("a", 3, 8, 8, 1, "failed"), ("a", 4, 9, 10, 2, "failed"),
            ("a", 5, 11, 12, 2, "open"), ("A", 1, 13, 13, 1, "finished"), ("A", 2, 14, 14, 1, "finished")]
    assert rows(run_history(df, stretch)) == sorted([(*w, at[w[2]], at[w[3]]) for w in want], key=str)
    assert run_history(df.limit(0), stretch).count() == 0
