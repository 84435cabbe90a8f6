"""Differences between a table and its copy. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from strata.plans.differences import differing_ranges, transfer_differences

SOURCE = [(-5, "a", None, 1), (1, "a", 1.5, 1), (2, None, 2.0, 1), (3, "c ", None, 1), (70000, "d", 4.0, 1)]
COPY = [(-5, "a", None, "x"), (1, "a", 1.5, "x"), (2, "", 2.0, "x"), (3, "c", 3.0, "x"), (9 ** 15, "e", None, "x")]


def frames(spark):
    return (spark.createDataFrame(SOURCE, "Id long, Name string, score double, added int"),
            spark.createDataFrame(COPY, "id long, name string, Score float, dropped string"))


def test_names_each_difference(spark):
    source, copy = frames(spark)
    out = sorted(map(tuple, transfer_differences(source, copy, "id").collect()))
    assert out == [(2, "changed", "name"), (3, "changed", "name,score"), (70000, "missing", None),
                   (9 ** 15, "extra", None)]
    assert transfer_differences(source, source, "id").count() == 0
    assert transfer_differences(source.limit(0), copy, "id").count() == len(COPY)
    with pytest.raises(ValueError):
        transfer_differences(source, copy, "name")


def test_only_ranges_with_a_difference_are_compared(spark):
    source = spark.range(100000).withColumn("v", F.col("id") % 7)
    copy = source.withColumn("v", F.when(F.col("id") == 4321, None).otherwise(F.col("v")))
    assert [r[0] for r in differing_ranges(source, copy, "id", 7).collect()] == [4321 >> 7]
    assert [tuple(r) for r in transfer_differences(source, copy, "id").collect()] == [(4321, "changed", "v")]
