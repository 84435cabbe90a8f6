"""Partitions of many files rewritten into few. All rows are made up for the tests."""

import pytest

from strata.plans.compact import compact_partitions
from strata.runs import Run
from strata.sources.tables import append_rows, replace_table

ROWS = [(1, "a", 30, "x y"), (1, "a", 30, "x y"), (2, None, None, "é/="), (3, "c", 30, None), (None, "d", 40, "x y")]
SCHEMA = "id int, name string, age int, city string"


class Stop(Exception):
    pass


def many_files(spark, run, appends=3):
    df = spark.createDataFrame(ROWS, SCHEMA)
    replace_table(spark, run.table("t"), df, ["age", "city"])
    for _ in range(appends - 1):
        append_rows(spark, run.table("t"), df.where("age = 30 OR age IS NULL"))
    return run.table("t")


def content(spark, table):
    return sorted(str(tuple(r)) for r in spark.table(table).collect())


@pytest.mark.parametrize("step", [None, "staged", "rewritten"])
def test_compaction_changes_no_row(spark, step):
    run = Run(spark)
    table = many_files(spark, run)
    before = content(spark, table)

    def stop(reached):
        if reached == step:
            raise Stop

    if step:
        with pytest.raises(Stop):
            compact_partitions(spark, table, run, on_step=stop)
    out = {(r.age, r.city): tuple(r)[2:] for r in compact_partitions(spark, table, Run(spark, run.name)).collect()}
    assert out == {(30, "x y"): (6, 3, 1), (None, "é/="): (3, 3, 1), (30, None): (3, 3, 1), (40, "x y"): (1, 1, 1)}
    assert content(spark, table) == before


def test_stop_inside_the_overwrite_loses_no_row(spark):
    run = Run(spark)
    table = many_files(spark, run)
    before = content(spark, table)

    def damage(step):
        if step == "rewritten":  # as if the overwrite had removed this partition and written nothing yet
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (age = 30, city = 'x y')")
            raise Stop

    with pytest.raises(Stop):
        compact_partitions(spark, table, run, on_step=damage)
    compact_partitions(spark, table, Run(spark, run.name))
    assert content(spark, table) == before


def test_large_partitions_keep_several_files(spark):
    run = Run(spark)
    df = spark.range(40000).selectExpr("id", "sha2(string(id), 256) AS text", "1 AS p")
    replace_table(spark, run.table("t"), df, ["p"], "parquet")
    for _ in range(5):
        append_rows(spark, run.table("t"), df)
    total = 6 * 40000
    size = spark.table(run.table("t")).selectExpr("_metadata.file_size AS s").first().s
    row = compact_partitions(spark, run.table("t"), run, file_bytes=2 * size).first()
    assert (row.n_rows, row.files_before) == (total, 6) and 1 < row.files_after <= 3
    assert spark.table(run.table("t")).distinct().count() == 40000
