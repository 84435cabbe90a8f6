"""Load: checks before anything is dropped, reruns replace, inputs removed only when owned."""

import pytest

from strata.operators.schema import SchemaConflict
from strata.plans.load import load_from_dirs
from strata.runs import Run

PARTS = "user_age int, user_marital_status int"


def stage(spark, run, name, rows, schema):
    path = run.made(run.path("staging", name))
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return path


def test_rejected_load_leaves_table_and_inputs(spark):
    # Users below are made up for the test.
    run = Run(spark)
    a = stage(spark, run, "a", [(1, "ann", 30, 0), (2, "bob", 30, 1)],
              "user_id int, user_name string, user_age int, user_marital_status int")
    b = stage(spark, run, "b", [(3, 40, 0, 1.5)], "user_id bigint, user_age int, user_marital_status int, s float")
    table = run.table("users")
    out = load_from_dirs(spark, [a, b], table, PARTS, run=run)
    assert out.count() == 3 and out.schema["user_id"].dataType.simpleString() == "bigint"
    assert load_from_dirs(spark, [a, b], table, PARTS, run=run).count() == 3
    bad = stage(spark, run, "bad", [("x", 40, 0)], "user_id string, user_age int, user_marital_status int")
    with pytest.raises(SchemaConflict):
        load_from_dirs(spark, [a, bad], table, PARTS, run=run, consume=True)
    no_part = stage(spark, run, "no_part", [(5, 0)], "user_id int, user_marital_status int")
    with pytest.raises(SchemaConflict):
        load_from_dirs(spark, [a, no_part], table, PARTS, run=run, consume=True)
    assert spark.table(table).count() == 3
    assert spark.read.parquet(a).count() == 2


def test_consume_removes_only_owned_inputs(spark):
    run = Run(spark)
    a = stage(spark, run, "a", [(1, 30, 0)], "user_id int, user_age int, user_marital_status int")
    load_from_dirs(spark, [a], run.table("t"), PARTS, run=run, consume=True)
    with pytest.raises(Exception):
        spark.read.parquet(a).count()
    other = Run(spark)
    b = stage(spark, other, "b", [(1, 30, 0)], "user_id int, user_age int, user_marital_status int")
    with pytest.raises(PermissionError):
        load_from_dirs(spark, [b], run.table("t"), PARTS, run=run, consume=True)
    assert spark.read.parquet(b).count() == 1
