"""Partitions replaced as a whole. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from strata.plans import switch
from strata.plans.compact import compact_partitions
from strata.plans.delete import delete_by_keys
from strata.runs import Run
from strata.sources.tables import append_rows, replace_external_table, replace_table

SCHEMA = "id int, age int, city string"
OLD = [(1, 30, "x y"), (2, 30, "x y"), (3, None, "é/="), (4, 40, None), (5, 50, "gone")]
NEW = [(2, 30, "x y"), (2, 30, "x y"), (3, None, "é/="), (6, 40, None), (7, 60, "it's new")]
OUTCOMES = {(30, "x y"): "replaced", (None, "é/="): "same", (40, None): "replaced", (50, "gone"): "removed",
            (60, "it's new"): "added"}


def content(spark, table):
    return sorted((tuple(r) for r in spark.table(table).collect()), key=str)


@pytest.mark.parametrize("external", [False, True])
def test_only_changed_partitions_are_replaced(spark, external):
    run = Run(spark)
    table, old, new = run.table("t"), *(spark.createDataFrame(r, SCHEMA) for r in (OLD, NEW))
    if external:
        replace_external_table(spark, table, old, ["age", "city"], run.path("outside"))
    else:
        replace_table(spark, table, old, ["age", "city"])
    kept = spark.table(table).where("age IS NULL").select("_metadata.file_path").first()
    out = switch.refresh_changed_partitions(spark, table, new)
    assert {(r.age, r.city): r.outcome for r in out.collect()} == OUTCOMES
    assert content(spark, table) == sorted(NEW, key=str)
    assert spark.table(table).where("age IS NULL").select("_metadata.file_path").first() == kept
    assert {r.outcome for r in switch.refresh_changed_partitions(spark, table, new).collect()} == {"same"}
    append_rows(spark, table, spark.createDataFrame([(8, 50, "gone"), (9, 30, "x y")], SCHEMA))
    assert content(spark, table) == sorted([*NEW, (8, 50, "gone"), (9, 30, "x y")], key=str)


def test_partitions_replaced_by_no_rows(spark):
    run = Run(spark)
    table, old = run.table("t"), spark.createDataFrame(OLD, SCHEMA)
    replace_table(spark, table, old, ["age", "city"])
    switch.switch_partitions(spark, table, old.limit(0), [(30, "x y"), (None, "é/="), (99, "absent")])
    assert content(spark, table) == sorted(OLD[3:], key=str)


def test_a_stop_leaves_every_partition_whole(spark, monkeypatch):
    run = Run(spark)
    table, new = run.table("t"), spark.createDataFrame(NEW, SCHEMA)
    replace_table(spark, table, spark.createDataFrame(OLD, SCHEMA), ["age", "city"])

    def fail(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(switch, "make_folder", fail)  # reached after some partitions were switched
        with pytest.raises(OSError):
            switch.refresh_changed_partitions(spark, table, new)
    found = content(spark, table)
    for age in (30, 40, 50, 60, None):
        assert [r for r in found if r[1] == age] in [[r for r in rows if r[1] == age] for rows in (OLD, NEW)]
    switch.refresh_changed_partitions(spark, table, new)
    assert content(spark, table) == sorted(NEW, key=str)


def test_a_stopped_replacement_computes_its_rows_once(spark, monkeypatch):
    """Each replaced row is made from the table's own, so computing it again would count it up twice."""
    run = Run(spark)
    table = run.table("t")
    replace_table(spark, table, spark.createDataFrame(OLD, SCHEMA), ["age", "city"])
    named = [(30, "x y"), (40, None), (50, "gone")]
    raised = lambda: spark.table(table).where("age IN (30, 40)").withColumn("id", F.col("id") + 10)
    with pytest.raises(ValueError):
        switch.replace_partitions(spark, table, raised(), named[1:], run)

    def fail(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(switch, "make_folder", fail)
        with pytest.raises(OSError):
            switch.replace_partitions(spark, table, raised(), named, run)
    want = sorted([(11, 30, "x y"), (12, 30, "x y"), (3, None, "é/="), (14, 40, None)], key=str)
    for _ in range(2):
        switch.replace_partitions(spark, table, raised(), named, Run(spark, run.name))
        assert content(spark, table) == want


def test_deleted_rows_of_a_switched_partition_stay_away(spark):
    """The delete empties a partition whose first folder still holds the rows of an older snapshot."""
    run = Run(spark)
    table, new = run.table("t"), spark.createDataFrame(NEW, SCHEMA)
    replace_table(spark, table, spark.createDataFrame(OLD, SCHEMA), ["age", "city"])
    switch.refresh_changed_partitions(spark, table, new)
    keys = spark.createDataFrame([(1, 2, 30, "x y"), (1, 7, 60, "it's new")], "batch_id int, " + SCHEMA)
    delete_by_keys(spark, table, keys, ["id"], run=run)
    append_rows(spark, table, spark.createDataFrame([(9, 30, "x y"), (9, 60, "it's new")], SCHEMA))
    append_rows(spark, table, spark.createDataFrame([(10, 30, "x y")], SCHEMA))
    compact_partitions(spark, table, run)
    assert content(spark, table) == sorted(
        [(3, None, "é/="), (6, 40, None), (9, 30, "x y"), (9, 60, "it's new"), (10, 30, "x y")], key=str)
