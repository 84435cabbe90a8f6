"""Stacking sources with differing columns: names without case, widening, conflicts."""

import pytest
from pyspark.sql import types as T

from strata.operators.schema import (SchemaConflict, align_null_fill, plan_table, precheck_frame, schema_drift,
                                     stack_for_table, union_by_name)
from strata.functions.types import common_type

PARTS = "user_age int, user_marital_status int"


def frames(spark):
    # Users, cities and scores below are made up for the test.
    a = spark.createDataFrame([(1, "ann", 30, 0), (2, "bob", 30, 1), (3, "cy", 40, 0), (None, "dee", 30, 0)],
                              "user_id int, user_name string, user_age int, user_marital_status int")
    b = spark.createDataFrame([(0, 30, 1, "Oslo"), (1, 50, 2, "Lima"), (0, None, 5, "Pune")],
                              "user_marital_status int, user_age int, user_id int, User_City string")
    c = spark.createDataFrame([(3, 30, 0, 1.5), (6, 60, 1, 2.5)],
                              "user_id bigint, user_age int, user_marital_status int, user_score double")
    return a, b, c


def test_table_schema_first_seen_order_partitions_last(spark):
    schema = plan_table([f.schema for f in frames(spark)], PARTS)
    assert schema.fieldNames() == ["user_id", "user_name", "user_city", "user_score", "user_age",
                                   "user_marital_status"]
    assert schema["user_id"].dataType == T.LongType()


def test_stack_fills_missing_columns_and_matches_case(spark):
    rows = stack_for_table(list(frames(spark)), PARTS).collect()
    assert len(rows) == 9
    cities = sorted(r.user_city for r in rows if r.user_city)
    assert cities == ["Lima", "Oslo", "Pune"]
    assert sum(1 for r in rows if r.user_score is not None) == 2


def test_union_by_name_keeps_first_seen_positions(spark):
    df = union_by_name(list(frames(spark)))
    assert df.columns == ["user_id", "user_name", "user_age", "user_marital_status", "user_city", "user_score"]
    assert df.count() == 9


def test_widening_rules():
    assert common_type([T.IntegerType(), T.LongType(), T.ShortType()]) == T.LongType()
    assert common_type([T.FloatType(), T.DoubleType()]) == T.DoubleType()
    assert common_type([T.FloatType()]) == T.FloatType()
    assert common_type([T.IntegerType(), T.StringType()]) is None
    assert common_type([T.DecimalType(12, 2), T.DecimalType(10, 2)]) is None


def test_conflicts_are_refused(spark):
    a, b, c = frames(spark)
    bad = c.withColumn("user_id", c.user_id.cast("string"))
    with pytest.raises(SchemaConflict):
        plan_table([a.schema, b.schema, bad.schema], PARTS)
    with pytest.raises(SchemaConflict):
        plan_table([a.schema, b.drop("user_age").schema], PARTS)
    twice = spark.createDataFrame([(1, 2, 30, 0)], "user_id int, USER_ID int, user_age int, user_marital_status int")
    with pytest.raises(SchemaConflict):
        plan_table([a.schema, twice.schema], PARTS)


def test_precheck_reports_every_problem(spark):
    a, b, c = frames(spark)
    bad = c.withColumn("user_id", c.user_id.cast("string")).drop("user_age")
    rows = {r.column_name: r for r in precheck_frame(spark, [a.schema, b.schema, bad.schema], PARTS).collect()}
    assert rows["user_id"].resolved_type is None and not rows["user_id"].ok
    assert rows["user_age"].n_sources == 2 and not rows["user_age"].ok
    assert rows["user_age"].resolved_type == "int"
    assert rows["user_score"].resolved_type == "double" and rows["user_score"].ok
    assert rows["user_city"].n_sources == 1


def test_align_refuses_narrowing(spark):
    target = T.StructType([T.StructField("x", T.IntegerType())])
    df = spark.createDataFrame([(1.9,)], "x double")
    with pytest.raises(SchemaConflict):
        align_null_fill(df, target)
    wide = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.StringType())])
    out = align_null_fill(spark.createDataFrame([(1.5,)], "X float"), wide)
    assert out.schema == wide and out.first() == (1.5, None)


def test_drift_of_new_extracts(spark):
    struct = lambda ddl: T._parse_datatype_string(ddl)
    table = struct("id bigint, name string, credit decimal(12,2), gone int")
    new = [("a", struct("ID int, Name string, credit decimal(14,2), extra date")), ("b", struct("id string"))]
    assert {tuple(r) for r in schema_drift(spark, new, table).collect()} == {
        ("a", "id", "int", "bigint", "same"), ("a", "name", "string", "string", "same"),
        ("a", "credit", "decimal(14,2)", "decimal(12,2)", "retyped"), ("a", "extra", "date", None, "added"),
        ("b", "id", "string", "bigint", "retyped"), (None, "gone", None, "int", "dropped")}
