"""Jobs stopped at awkward moments, and inputs that earlier lost rows. All rows here are made up for the tests."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.partitions import select_tuples
from strata.operators.profile import distinct_estimate, null_fill_coverage, row_checksum
from strata.plans.audit import export_text, read_text_export
from strata.plans.delete import delete_by_keys
from strata.plans.export import CatalogTarget, JdbcTarget, export_dir
from strata.plans.load import load_frames
from strata.queries.common import PARTITION_COLS, joint_frame
from strata.runs import Run, read_text_file
from strata.sources.split_scan import TableSource, plan_splits, split_scan
from strata.sources.tables import append_rows, replace_external_table
from strata.streaming.jobs import stream_export, stream_load


class Stop(Exception):
    pass


def stop_at(step):
    def on_step(reached):
        if reached == step:
            raise Stop(reached)
    return on_step


@pytest.mark.parametrize("values,kind", [
    ([decimal.Decimal("1.0"), decimal.Decimal("5.5"), decimal.Decimal("10.7"), None], "decimal(6,1)"),
    ([dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2025, 3, 9), None], "date"),
    ([dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 6, 0, 0, 7), None], "timestamp_ntz"),
    (["a", "Zed", "é", "", None], "string"), ([1.5, 2.5, float("nan"), None], "double"), ([3, 3, None], "int"),
    ([None], "int")])
def test_any_split_key_loses_no_row(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], f"k {kind}")
    source = TableSource(df)
    assert split_scan(source, "k").count() == len(values)
    # Every row lies in exactly one range.
    tests = [F.expr(s.predicate("k")).cast("int") for s in plan_splits(source, "k")]
    assert {r[0] for r in df.select(sum((F.coalesce(t, F.lit(0)) for t in tests), F.lit(0))).collect()} == {1}


@pytest.mark.parametrize("count", [3, 20])
def test_date_tuples_select_alike(spark, count):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(30)]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days)] + [(None, 99)], "day date, n int")
    wanted = [(str(d),) for d in days[:count]] + [(None,)]
    assert sorted(r.n for r in select_tuples(df, wanted, ["day"]).collect()) == [*range(count), 99]


def users(spark, run):
    rows = [(1, 30, 0), (2, 30, 0), (3, 30, 0), (4, 40, 0)]
    df = spark.createDataFrame(rows, "user_id int, user_age int, user_marital_status int")
    load_frames(spark, [df], run.table("t"), "user_age int, user_marital_status int")
    return run.table("t"), df.where("user_id = 1").withColumn("batch_id", F.lit(1))


def test_half_done_overwrite_recovers_survivors(spark):
    run = Run(spark)
    table, keys = users(spark, run)
    with pytest.raises(Stop):
        delete_by_keys(spark, table, keys, ["user_id"], run=run, on_step=stop_at("rewritten:0"))
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (user_age = 30, user_marital_status = 0)")  # its files are gone
    again = Run(spark, run.name)
    assert "rewriting" in read_text_file(spark, again.path("delete", "delete", "_manifest.json"))
    with pytest.raises(ValueError, match="unfinished"):
        delete_by_keys(spark, table, keys.withColumn("user_id", F.lit(2)), ["user_id"], run=again)
    out = delete_by_keys(spark, table, keys, ["user_id"], run=again)
    assert sorted(r.user_id for r in out.collect()) == [2, 3, 4]


def test_rows_appended_before_the_overwrite_survive(spark):
    run = Run(spark)
    table, keys = users(spark, run)
    with pytest.raises(Stop):
        delete_by_keys(spark, table, keys, ["user_id"], run=run, on_step=stop_at("staged"))
    append_rows(spark, table, spark.createDataFrame([(9, 30, 0)], "user_id int, user_age int, user_marital_status int"))
    out = delete_by_keys(spark, table, keys, ["user_id"], run=Run(spark, run.name))
    assert sorted(r.user_id for r in out.collect()) == [2, 3, 4, 9]


def test_load_over_leftover_files(spark):
    run = Run(spark)
    spark.range(3).write.parquet(f"{run.path('_db')}/t/user_age=1")  # as a killed write leaves them
    table, _ = users(spark, run)
    assert spark.table(table).count() == 4


def test_external_replace_in_a_dynamic_session(spark):
    run = Run(spark)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for rows in ([(1, 5)], [(2, 6)]):
            df = spark.createDataFrame(rows, "id int, p int")
            out = replace_external_table(spark, run.table("e"), df, ["p"], run.path("e"))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in out.collect()] == [(2, 6)]


def staged_export(spark):
    run = Run(spark)
    spark.range(5).write.format("parquet").saveAsTable(run.table("target"))
    spark.range(7).write.parquet(run.made(run.path("out")))
    return run, CatalogTarget(spark, run.table("target")), run.path("out")


def test_export_appends_once(spark):
    run, target, path = staged_export(spark)
    with pytest.raises(Stop):
        export_dir(spark, [path], target, run=run, on_step=stop_at("appended"))
    for _ in range(2):
        report = export_dir(spark, [path], target, run=Run(spark, run.name), consume=False).first()
        assert tuple(report) == (7, 5, 12, True) and target.count() == 12
    export_dir(spark, [path], target, run=Run(spark), job="other")
    with pytest.raises(ValueError):
        export_dir(spark, [path, path], target, run=run)
    with pytest.raises(ValueError):
        export_dir(spark, [path], CatalogTarget(spark, run.table("absent")), run=run)


@pytest.mark.parametrize("committed", [[], [0], [0, 1, 5], [2, 3, 4], [0, 1, 2, 3, 4, 5]])
def test_export_stopped_in_mid_append_adds_each_row_once(spark, committed):
    """The target already holds rows equal to staged ones; those never count as exported."""
    run = Run(spark)
    staged = [(1, "a"), (1, "a"), (1, None), (None, "a"), (2, "b"), (2, "b")]
    held = [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (9, None)]
    spark.createDataFrame(held, "id long, name string").write.format("parquet").saveAsTable(run.table("target"))
    path = run.made(run.path("out"))
    spark.createDataFrame(staged, "staged_id int, staged_name string").write.parquet(path)

    class Torn(CatalogTarget):
        def append(self, df):
            part = [staged[i] for i in committed]
            super().append(spark.createDataFrame(part, df.schema))
            raise Stop

    with pytest.raises(Stop):
        export_dir(spark, [path], Torn(spark, run.table("target")), run=run, consume=True)
    target = CatalogTarget(spark, run.table("target"))
    with pytest.raises(Stop):
        export_dir(spark, [path], target, run=Run(spark, run.name), consume=True, on_step=stop_at("validated"))
    for _ in range(2):  # the first removes the staged rows, the second finds them gone
        report = export_dir(spark, [path], target, run=Run(spark, run.name), consume=True).first()
        assert tuple(report) == (6, 5, 11, True) and not os.path.exists(path.removeprefix("file:"))
    assert sorted(map(str, map(tuple, target.read().collect()))) == sorted(map(str, staged + held))


def test_failed_validation_is_not_done(spark):
    run, target, path = staged_export(spark)

    def lose(step):  # another writer empties the target after the append
        spark.sql(f"TRUNCATE TABLE {target.name}")

    assert not export_dir(spark, [path], target, run=run, consume=True, on_step=lose).first()["valid"]
    assert spark.read.parquet(path).count() == 7
    with pytest.raises(RuntimeError):
        export_dir(spark, [path], target, run=run)


def test_consumed_input_is_removed(spark):
    run, target, path = staged_export(spark)
    assert export_dir(spark, [path], target, run=run, consume=True).first()["valid"]
    assert not os.path.exists(path.removeprefix("file:"))


def test_stream_export_restarted_before_its_commit(spark):
    run, target, path = staged_export(spark)
    schema, progress = T._parse_datatype_string("id bigint"), run.path("progress")
    stream_export(spark, path, schema, target, run, progress)
    assert target.count() == 12
    for name in os.listdir(f"{progress}/commits"):
        os.remove(f"{progress}/commits/{name}")
    stream_export(spark, path, schema, target, Run(spark, run.name), progress)
    assert target.count() == 12


def test_database_append_moves_rows_in_one_statement(spark):
    class Recorded(JdbcTarget):
        statements = []

        def execute(self, statements):
            self.statements.append(statements)

        def read(self):
            return spark.range(0)

    target = Recorded(spark, "jdbc:none:", "t")
    with pytest.raises(ValueError):
        target.append(spark.range(1).withColumn("more", F.lit(1)))
    with pytest.raises(Exception):  # no driver answers, and nothing may reach the target
        target.append(spark.range(1))
    assert target.statements == []


@pytest.mark.parametrize("row,schema", [((1, 5), "id int, city int"), ((1, "x", 5), "id int, age string, n int")])
def test_stream_refuses_files_it_cannot_align(spark, row, schema):
    run = Run(spark)
    declared = T._parse_datatype_string("id int, age int")
    spark.createDataFrame([row], schema).write.parquet(run.path("in"))
    with pytest.raises(ValueError, match="aligned"):
        stream_load(spark, [(run.path("in"), declared)], declared, ["age"], run.path("out"), run.path("progress"))
    assert not os.path.exists(run.path("out"))


def test_text_export_keeps_line_breaks(spark):
    said = ["a\nb", "c\r\nd", "back\\slash \\n", "\\\\\n", "", "plain"]
    run = Run(spark)
    log = spark.createDataFrame([(i, "job", m) for i, m in enumerate(said)], "seq long, job_name string, msg string")
    export_text(log, "job_name", run.path("text"))
    out = read_text_export(spark, run.path("text"), "job_name").orderBy("line_no").collect()
    assert [r.msg for r in out] == said


def test_checksum_sees_where_nulls_are(spark):
    frames = [spark.createDataFrame([r], "a int, b int") for r in ((5, None), (None, 5))]
    assert row_checksum(frames[0]) != row_checksum(frames[1])


def test_distinct_estimate_is_close(spark, data_root):
    joint = joint_frame(spark, os.path.join(data_root, "sf0.01"))
    exact = {tuple(r[:2]): r[2] for r in joint.groupBy(*PARTITION_COLS).agg(F.countDistinct("user_id")).collect()}
    for r in distinct_estimate(joint, "user_id", PARTITION_COLS).collect():
        assert abs(r.approx_users - exact[tuple(r[:2])]) <= 0.05 * exact[tuple(r[:2])]


def test_null_fill_counts(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "id int, name string")
    b = spark.createDataFrame([(3, 1.5)], "id int, score double")
    got = {r.column_name: (r.n_non_null, r.n_absent) for r in null_fill_coverage([a, b]).collect()}
    assert got == {"id": (3, 0), "name": (1, 1), "score": (1, 2)}
