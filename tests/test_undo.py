"""Deletes taken back by key set. All rows are made up for the tests."""

import pytest

from strata.operators import keys as key_rules
from strata.plans import switch
from strata.plans.undo import delete_keeping_removed, undo_key_set
from strata.runs import Run
from strata.sources.tables import append_rows, replace_table

SCHEMA = "id int, note string, age int"
ROWS = [(1, "a", 30), (1, "a", 30), (2, None, 30), (3, "c", 30), (4, "d", 40), (5, "e", None), (6, "f", 50),
        (None, "g", 30)]
# Set 3 alone removes 1 (twice), 4 (the only row of its partition) and 5; sets 2 and 3 both remove 2.
KEYS = [(3, 1, 30), (3, 2, 30), (3, 4, 40), (3, 5, None), (3, None, 30), (2, 2, 30), (2, 6, 99)]


def content(spark, table):
    return sorted((tuple(r) for r in spark.table(table).collect()), key=str)


def ids(spark, table):
    return sorted((r[0] or 0) for r in content(spark, table))


@pytest.fixture(params=[500_000, 1])
def deleted(spark, request, monkeypatch):
    monkeypatch.setattr(key_rules, "BROADCAST_KEYS", request.param)
    run = Run(spark)
    table = run.table("t")
    replace_table(spark, table, spark.createDataFrame(ROWS, SCHEMA), ["age"])
    keys = spark.createDataFrame(KEYS, "batch_id int, id int, age int")
    for _ in range(2):
        delete_keeping_removed(spark, table, keys, ["id"], run)
        assert ids(spark, table) == [0, 3, 6]
    with pytest.raises(ValueError):
        delete_keeping_removed(spark, table, keys.limit(1), ["id"], run)
    return run, table


def test_rows_return_when_no_other_set_removes_them(spark, deleted):
    run, table = deleted
    untouched = spark.table(table).where("age = 50").select("_metadata.file_path").first()
    append_rows(spark, table, spark.createDataFrame([(7, "new", 40)], SCHEMA))
    for _ in range(2):
        undo_key_set(spark, table, 3, Run(spark, run.name))
        assert ids(spark, table) == [0, 1, 1, 3, 4, 5, 6, 7]
    undo_key_set(spark, table, 8, run)
    assert spark.table(table).where("age = 50").select("_metadata.file_path").first() == untouched
    undo_key_set(spark, table, 2, run)
    assert content(spark, table) == sorted([*ROWS, (7, "new", 40)], key=str)


def test_a_stopped_undo_is_finished(spark, deleted, monkeypatch):
    run, table = deleted
    switched = []

    def stop_at_second(*args, **options):
        if switched:
            raise OSError("made-up failure")
        switched.append(set_folder(*args, **options))

    set_folder = switch.set_partition_folder
    with monkeypatch.context() as m:
        m.setattr(switch, "set_partition_folder", stop_at_second)
        with pytest.raises(OSError):
            undo_key_set(spark, table, 3, run)
    undo_key_set(spark, table, 3, Run(spark, run.name))
    assert ids(spark, table) == [0, 1, 1, 3, 4, 5, 6]


def test_a_stopped_delete_keeps_all_removed_rows(spark):
    run = Run(spark)
    table = run.table("t")
    replace_table(spark, table, spark.createDataFrame(ROWS, SCHEMA), ["age"])
    keys = spark.createDataFrame(KEYS, "batch_id int, id int, age int")

    def stop(step):
        if step == "rewritten":
            raise OSError("made-up failure")

    with pytest.raises(OSError):
        delete_keeping_removed(spark, table, keys, ["id"], run, on_step=stop)
    delete_keeping_removed(spark, table, keys, ["id"], Run(spark, run.name))
    undo_key_set(spark, table, 2, run)
    undo_key_set(spark, table, 3, run)
    assert content(spark, table) == sorted(ROWS, key=str)
