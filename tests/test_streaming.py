"""Streams keep their progress: a restart neither loses nor repeats rows."""

from pyspark.sql import types as T

from strata.operators.schema import plan_table
from strata.runs import Run
from strata.streaming.jobs import stream_append, stream_load


def land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_load_restart_is_exactly_once(spark):
    # Users and cities below are made up for the test.
    run = Run(spark)
    a_schema = "user_id bigint, user_age int, user_marital_status int, user_name string"
    b_schema = "user_marital_status int, user_age int, user_id bigint, User_City string"
    fa, fb = run.path("landing", "a"), run.path("landing", "b")
    land(spark, fa, [(1, 30, 0, "ann"), (2, 31, 1, "bob")], a_schema, "a1")
    land(spark, fb, [(0, 30, 3, "Oslo")], b_schema, "b1")
    sa, sb = T._parse_datatype_string(a_schema), T._parse_datatype_string(b_schema)
    schema = plan_table([sa, sb], "user_age int, user_marital_status int")
    out, ckpt = run.path("table"), run.path("ckpt")
    sources = [(fa, sa), (fb, sb)]
    stream_load(spark, sources, schema, ["user_age", "user_marital_status"], out, ckpt, files_per_batch=1)
    assert spark.read.schema(schema).parquet(out).count() == 3
    stream_load(spark, sources, schema, ["user_age", "user_marital_status"], out, ckpt, files_per_batch=1)
    assert spark.read.schema(schema).parquet(out).count() == 3
    land(spark, fb, [(1, 50, 4, "Lima"), (None, None, 5, None)], b_schema, "b2")
    stream_load(spark, sources, schema, ["user_age", "user_marital_status"], out, ckpt, files_per_batch=1)
    rows = spark.read.schema(schema).parquet(out).collect()
    assert sorted(r.user_id for r in rows) == [1, 2, 3, 4, 5]
    assert {r.user_id: r.user_city for r in rows}[4] == "Lima"


def test_stream_append_keeps_late_rows(spark):
    run = Run(spark)
    schema = "seq bigint, msg string, logged_at timestamp_ntz"
    folder = run.path("landing")
    import datetime as dt
    land(spark, folder, [(1, "a", dt.datetime(2024, 1, 2)), (2, "b", None)], schema, "1")
    land(spark, folder, [(3, "late", dt.datetime(2019, 1, 1))], schema, "2")
    out = run.path("out")
    stream_append(spark, folder, T._parse_datatype_string(schema), out, run.path("ckpt"), files_per_batch=1)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == [1, 2, 3]
