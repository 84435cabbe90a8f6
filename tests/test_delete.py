"""Copy-on-write delete by key sets on a small hand-built table."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import keys as key_rules
from strata.plans import delete
from strata.plans.delete import delete_by_keys, dry_run, impact_report, sequential_report
from strata.plans.load import load_frames
from strata.runs import Run
from strata.sources.tables import append_rows

PARTS = ["user_age", "user_marital_status"]


def build(spark):
    # Users, cities and scores below are made up for the test.
    a = spark.createDataFrame([(1, "ann", 30, 0), (2, "bob", 30, 1), (3, "cy", 40, 0), (None, "dee", 30, 0)],
                              "user_id int, user_name string, user_age int, user_marital_status int")
    b = spark.createDataFrame([(0, 30, 1, "Oslo"), (1, 50, 2, "Lima"), (0, None, 5, "Pune")],
                              "user_marital_status int, user_age int, user_id int, User_City string")
    c = spark.createDataFrame([(3, 30, 0, 1.5), (6, 60, 1, 2.5)],
                              "user_id int, user_age int, user_marital_status int, user_score double")
    run = Run(spark)
    table = run.table("users")
    load_frames(spark, [a, b, c], table, "user_age int, user_marital_status int")
    return run, table


def key_set(spark, rows, batch=1):
    return spark.createDataFrame([(batch, *r) for r in rows],
                                 "batch_id bigint, user_id int, user_age int, user_marital_status int")


K = [(1, 30, 0), (1, 30, 0), (3, 40, 0), (2, 70, 1), (None, 30, 0), (5, None, 0)]


def ids(df):
    rows = [(r.user_id, r.user_age, r.user_marital_status) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, v or 0) for v in t))


def location(spark, table):
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    loc = next(r.data_type for r in rows if r.col_name == "Location")
    return loc.replace("file:", "")


def files_under(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if not f.startswith((".", "_")))


def test_load_stacks_all_rows(spark):
    _, table = build(spark)
    df = spark.table(table)
    assert df.count() == 9
    assert df.columns == ["user_id", "user_name", "user_city", "user_score", "user_age", "user_marital_status"]


def test_delete_on_user_id(spark):
    run, table = build(spark)
    loc = location(spark, table)
    untouched = files_under(f"{loc}/user_age=60")
    out = delete_by_keys(spark, table, key_set(spark, K), ["user_id"], PARTS, run=run)
    assert ids(out) == [(2, 30, 1), (2, 50, 1), (6, 60, 1), (None, 30, 0)]
    # The emptied partitions are gone with their files; an untouched one keeps its files.
    assert files_under(f"{loc}/user_age=40") == []
    assert files_under(f"{loc}/user_age=__HIVE_DEFAULT_PARTITION__") == []
    assert files_under(f"{loc}/user_age=60") == untouched
    # A rerun removes nothing more.
    again = delete_by_keys(spark, table, key_set(spark, K), ["user_id"], PARTS, run=Run(spark))
    assert again.count() == 4


def test_delete_on_composite_key(spark):
    run, table = build(spark)
    out = delete_by_keys(spark, table, key_set(spark, K), ["user_id", "user_age"], PARTS, run=run)
    assert out.count() == 6
    assert (3, 30, 0) in ids(out) and (5, None, 0) in ids(out)


def test_key_sets_are_not_pooled(spark):
    run, table = build(spark)
    sets = key_set(spark, [(6, 30, 0)], 1).unionByName(key_set(spark, [(9, 60, 1)], 2))
    out = delete_by_keys(spark, table, sets, ["user_id"], PARTS, run=run)
    assert out.count() == 9


def test_empty_key_set_and_missing_columns(spark):
    run, table = build(spark)
    empty = key_set(spark, []).limit(0)
    assert delete_by_keys(spark, table, empty, ["user_id"], PARTS, run=run).count() == 9
    with pytest.raises(ValueError):
        delete_by_keys(spark, table, key_set(spark, K).drop("user_marital_status"), ["user_id"], PARTS, run=run)
    assert spark.table(table).count() == 9


def test_append_after_delete_brings_nothing_back(spark):
    run, table = build(spark)
    delete_by_keys(spark, table, key_set(spark, K), ["user_id"], PARTS, run=run)
    new = spark.createDataFrame([(7, 40, 0)], "user_id int, user_age int, user_marital_status int")
    append_rows(spark, table, new)
    rows = ids(spark.table(table).where(F.col("user_age") == 40))
    assert rows == [(7, 40, 0)]


def test_resume_after_stop_mid_rewrite(spark):
    run, table = build(spark)

    class Stop(Exception):
        pass

    def stop(step):
        if step == "rewritten:0":
            raise Stop()

    with pytest.raises(Stop):
        delete_by_keys(spark, table, key_set(spark, K), ["user_id"], PARTS, run=run, on_step=stop,
                       partitions_per_commit=1)
    out = delete_by_keys(spark, table, key_set(spark, K), ["user_id"], PARTS, run=Run(spark, run.name),
                         partitions_per_commit=1)
    assert out.count() == 4


def test_reports_agree_with_the_delete(spark):
    run, table = build(spark)
    df = spark.table(table)
    keys = key_set(spark, K, 1).unionByName(key_set(spark, [(6, 60, 1)], 2))
    removed = dry_run(df, keys, ["user_id"], PARTS)
    assert removed.count() == 6
    assert {r.first_batch for r in removed.collect()} == {1, 2}
    impact = {(r.user_age, r.user_marital_status): (r.rows_before, r.rows_deleted, r.emptied)
              for r in impact_report(df, keys, ["user_id"], PARTS).collect()}
    assert impact[(40, 0)] == (1, 1, True)
    assert impact[(30, 0)] == (4, 3, False)
    assert impact[(None, 0)] == (1, 1, True)
    assert (70, 1) not in impact
    seq = {r.batch_id: (r.rows_deleted, r.rows_left) for r in sequential_report(df, keys, ["user_id"], PARTS).collect()}
    assert seq == {1: (5, 4), 2: (1, 3)}
    left = delete_by_keys(spark, table, keys, ["user_id"], PARTS, run=run)
    assert left.count() == 3


def test_text_partitions_keep_their_values(spark):
    # City names below are made up for the test.
    rows = [(1, "O'Neil"), (2, "a/b"), (3, "007"), (4, " Velmora "), (5, "VELMORA"), (6, "Ølby"), (7, "7"),
            (8, "a/b"), (9, None)]
    df = spark.createDataFrame(rows, "user_id int, city string")
    run = Run(spark)
    table = run.table("by_city")
    load_frames(spark, [df], table, "city string")
    assert sorted((r.user_id, r.city) for r in spark.table(table).collect()) == \
        sorted(rows, key=lambda t: t[0])
    keys = spark.createDataFrame([(1, 2, "a/b"), (1, 3, "007"), (1, 9, None), (1, 1, "O'Neil")],
                                 "batch_id bigint, user_id int, city string")
    out = delete_by_keys(spark, table, keys, ["user_id"], ["city"], run=run)
    assert sorted(r.user_id for r in out.collect()) == [4, 5, 6, 7, 8]
    assert {r.city for r in out.collect()} == {" Velmora ", "VELMORA", "Ølby", "7", "a/b"}


def test_external_tables_are_refused(spark):
    from strata.sources.tables import replace_external_table

    run = Run(spark)
    df = spark.createDataFrame([(1, 30, 0)], "user_id int, user_age int, user_marital_status int")
    table = run.table("ext")
    replace_external_table(spark, table, df, PARTS, run.path("ext"))
    with pytest.raises(ValueError):
        delete_by_keys(spark, table, key_set(spark, [(1, 30, 0)]), ["user_id"], PARTS, run=run)
    assert spark.table(table).count() == 1


def shuffled_writes(monkeypatch):
    """Counts the writes that bring each partition's rows together first."""
    from strata.sources import tables

    seen, original = [], tables.rebalanced
    monkeypatch.setattr(tables, "rebalanced", lambda df, parts: seen.append(parts) or original(df, parts))
    return seen


@pytest.mark.parametrize("size", [None, 1])
def test_partitions_in_few_files_are_rewritten_without_a_shuffle(spark, monkeypatch, size):
    run, table = build(spark)
    seen = shuffled_writes(monkeypatch)
    out = delete_by_keys(spark, table, key_set(spark, K), ["user_id"], PARTS, run=run, partitions_per_commit=size)
    assert ids(out) == [(2, 30, 1), (2, 50, 1), (6, 60, 1), (None, 30, 0)] and seen == []


def test_scattered_survivors_are_brought_together(spark, monkeypatch):
    run = Run(spark)
    rows = spark.range(2000).selectExpr("int(id) AS user_id", "int(id % 20) AS user_age", "0 AS user_marital_status")
    table = run.table("scattered")
    load_frames(spark, [rows], table, "user_age int, user_marital_status int")
    keys = key_set(spark, [(i, i, 0) for i in range(20)])
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    seen = shuffled_writes(monkeypatch)
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        out = delete_by_keys(spark, table, keys, ["user_id"], PARTS, run=run)
    finally:
        for name in changed:
            spark.conf.unset(name)
    assert out.count() == 1980 and len(seen) == 1


@pytest.mark.parametrize("most, hints", [(500_000, ["broadcast"]), (4, ["broadcast"] * 3), (1, ["broadcast"] * 3 + [None])])
def test_many_removed_keys_shuffle_no_survivors(spark, monkeypatch, most, hints):
    """Only partitions that lose more keys than are broadcast at a time are left to a shuffle."""
    run = Run(spark)
    rows = spark.range(500).selectExpr("int(id) AS user_id", "nullif(int(id % 5), 3) AS user_age",
                                       "0 AS user_marital_status")
    table = run.table("much_removed")
    load_frames(spark, [rows], table, "user_age int, user_marital_status int")
    removed = [i for i in range(20) if i % 5 < 2 or i < 5]  # four keys of two partitions, one of the other three
    keys = key_set(spark, [(i, None if i % 5 == 3 else i % 5, 0) for i in removed])
    monkeypatch.setattr(key_rules, "BROADCAST_KEYS", most)
    seen, original = [], key_rules.semi_join_tuples
    monkeypatch.setattr(key_rules, "semi_join_tuples", lambda *args, **options: seen.append(options) or original(
        *args, **options))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        out = delete_by_keys(spark, table, keys, ["user_id"], PARTS, run=run)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.user_id for r in out.collect()) == [i for i in range(500) if i not in removed]
    assert [o.get("hint") for o in seen if o.get("how") == "left_anti"] == hints


def test_tasks_rewrite_few_rows_at_a_time(spark, monkeypatch):
    """A task that writes partitions sorts what it has read, so it must not read a whole staged file."""
    run = Run(spark)
    rows = spark.range(0, 200_000, 1, 1).selectExpr("int(id) AS user_id", "uuid() AS note", "int(id div 50000) AS user_age",
                                                    "0 AS user_marital_status")
    table = run.table("long_partitions")
    load_frames(spark, [rows], table, "user_age int, user_marital_status int")
    keys = key_set(spark, [(i * 50_000, i, 0) for i in range(4)])
    monkeypatch.setattr(delete, "STAGED_BLOCK", 100_000, raising=False)
    seen, original = [], delete.overwrite_partitions

    def overwrite(spark, table, df, gathered=False):
        seen.extend(r[1] for r in df.groupBy(F.spark_partition_id()).count().collect())
        original(spark, table, df, gathered)

    monkeypatch.setattr(delete, "overwrite_partitions", overwrite)
    before = dict(spark.conf.getAll)
    out = delete_by_keys(spark, table, keys, ["user_id"], PARTS, run=run)
    assert out.count() == sum(seen) == 199_996 and max(seen) < 20_000
    assert spark.conf.getAll == before
