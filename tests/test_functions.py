"""Scalar helpers, key ranges and the audit operators on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import zero_dates_to_null
from strata.operators.ordering import dense_positions, sorted_preview
from strata.plans.audit import expand_events, export_text, failure_events, failures, job_summary, read_text_export
from strata.runs import Run
from strata.sources.split_scan import Split, TableSource, split_range_report, split_ranges, split_scan


def test_zero_dates(spark):
    df = spark.createDataFrame([(1, "0000-00-00 00:00:00"), (2, "0000-00-00"), (3, None), (4, "2020-02-29 23:59:59")],
                               "id int, d string")
    rows = {r.id: r.d for r in zero_dates_to_null(df, ["d"]).collect()}
    assert rows == {1: None, 2: None, 3: None, 4: dt.datetime(2020, 2, 29, 23, 59, 59)}
    assert zero_dates_to_null(df, ["d"]).schema["d"].dataType.simpleString() == "timestamp_ntz"
    junk = spark.createDataFrame([(5, "not a date")], "id int, d string")
    with pytest.raises(Exception):
        zero_dates_to_null(junk, ["d"]).collect()


def test_split_ranges_cover_every_row_once(spark):
    assert split_ranges(0, 10, 4) == [Split(0, 0, 2, first=True), Split(1, 2, 4), Split(2, 4, 6),
                                      Split(3, 6, 10, last=True)]
    assert [s.lower for s in split_ranges(5, 6, 4)] == [5, 6, 7, 8]
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 7, 7, 100]] + [(None,)], "k bigint")
    src = TableSource(df)
    assert split_scan(src, "k").count() == 7
    assert split_scan(src, "k", null_split=False).count() == 6
    rep = {r.split_no: r.n_rows for r in split_range_report(src, "k").collect()}
    assert sum(rep.values()) == 6 and rep[3] == 1
    assert Split(3, 6, 10, last=True).predicate("k") == "k >= 6"
    assert Split(4, None, None).predicate("k") == "k IS NULL"


def test_dense_positions_are_contiguous(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    pos = dense_positions(df, ["g", "k"])
    rows = sorted((r.g, r.k, r.pos) for r in pos.collect())
    assert [p for _, _, p in rows] == list(range(5000))


def test_sorted_preview(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(100, 0, -1)], "id int, s string")
    assert [r.id for r in sorted_preview(df, ["id"], 5).collect()] == [1, 2, 3, 4, 5]


# Audit rows below are made up for the test.
LOG = [
    (1, "load", "root", "start", "INFO"),
    (2, "load", "root", "JOB FAILED", "ERROR"),
    (3, "other", "root", "unrelated", "INFO"),
    (4, "load", "root", "ValueError: bad", "ERROR"),
    (5, "load", "root", "at f(a.py:1)", "ERROR"),
    (6, "load", "root", "at g(a.py:2)", "ERROR"),
    (7, "load", None, "done", "WARNING"),
    (8, "load", None, "at h(a.py:3)", "DEBUG"),
    (9, "imp", None, "JOB FAILED", "FATAL"),
    (10, "imp", None, "at x: exception line that looks like a frame", "FATAL"),
    (11, "imp", None, "at y(b.py:1)", "FATAL"),
    (12, "exp", "root", "JOB FAILED", "ERROR"),
]


def audit_frame(spark):
    return spark.createDataFrame([(*r, None) for r in LOG],
                                 "seq bigint, job_name string, root_job string, msg string, level string, "
                                 "logged_at timestamp_ntz")


def test_failures(spark):
    got = {r.banner_seq: (r.job_name, r.level, r.exception, r.n_frames) for r in failures(audit_frame(spark)).collect()}
    assert got == {
        2: ("load", "ERROR", "ValueError: bad", 2),
        9: ("imp", "FATAL", "at x: exception line that looks like a frame", 1),
        12: ("exp", "ERROR", None, 0),
    }


def test_job_summary(spark):
    got = {r.job_name: (r.n_msgs, r.n_errors, r.first_seq, r.last_seq, r.worst_level)
           for r in job_summary(audit_frame(spark)).collect()}
    assert got["load"] == (7, 4, 1, 8, "ERROR")
    assert got["imp"] == (3, 3, 9, 11, "FATAL")


def test_events_round_trip(spark):
    log = audit_frame(spark)
    back = expand_events(failure_events(log), first_seq=1)
    a = sorted((r.job_name, r.msg, r.level) for r in back.collect())
    b = sorted((j, m, lv) for _, j, _, m, lv in LOG)
    assert a == b
    per_job = {}
    for r in back.orderBy("seq").collect():
        per_job.setdefault(r.job_name, []).append(r.msg)
    assert per_job["load"] == ["start", "JOB FAILED", "ValueError: bad", "at f(a.py:1)", "at g(a.py:2)", "done",
                               "at h(a.py:3)"]


def test_text_export_keeps_order(spark):
    run = Run(spark)
    log = audit_frame(spark)
    path = run.path("logs")
    export_text(log, "job_name", path)
    got = [(r.job_name, r.line_no, r.msg) for r in read_text_export(spark, path, "job_name").collect()]
    want = []
    for job in {r[1] for r in LOG}:
        msgs = [r[3] for r in LOG if r[1] == job]
        want += [(job, i + 1, m) for i, m in enumerate(msgs)]
    assert sorted(got) == sorted(want)


def test_verify_same_rows_detects_changes(spark):
    from strata.operators.profile import verify_same_rows

    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, None)], "k int, v float")
    verify_same_rows(df, {"same": df.orderBy("k")})
    with pytest.raises(AssertionError):
        verify_same_rows(df, {"one copy lost": df.dropDuplicates()})
    with pytest.raises(AssertionError):
        verify_same_rows(df, {"value changed": df.withColumn("v", F.coalesce("v", F.lit(0.0)))})
