"""Physical plans: pruned partitions, anti joins, single scans, rebalanced writes."""

import contextlib
import io
import os

from strata.operators.keys import anti_join_keys, removal_matches, surviving_rows
from strata.operators.partitions import distinct_tuples, select_tuples, semi_join_tuples
from strata.operators.schema import stack_for_table
from strata.queries.common import JOINT_KEY, PARTITION_COLS, USER_PARTITIONS, joint_sources, joint_table, read_table
from strata.runs import Run
from strata.sources.split_scan import TableSource, plan_splits
from strata.sources.tables import rebalanced, table_partitions


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_delete_scans_only_named_partitions_and_key_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    run = Run(spark)
    table = joint_table(spark, d, run)
    keys = read_table(spark, d, "delete_keys")
    present = semi_join_tuples(table_partitions(spark, table), distinct_tuples(keys, PARTITION_COLS),
                               PARTITION_COLS).collect()
    named = select_tuples(spark.table(table), present, PARTITION_COLS)
    matches = removal_matches(named, keys, JOINT_KEY, PARTITION_COLS)
    text = plan(matches)
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    assert "ReadSchema: struct<user_id:bigint>" in text
    survivors = plan(surviving_rows(named, matches, JOINT_KEY, PARTITION_COLS))
    assert "LeftAnti" in survivors


def test_anti_join_is_an_anti_join(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan(anti_join_keys(read_table(spark, d, "user_accounts"), read_table(spark, d, "delete_keys"),
                               ["user_id"]))
    assert "LeftAnti" in text and "ReadSchema: struct<user_id:bigint>" in text


def test_table_source_reads_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    src = TableSource(read_table(spark, d, "user_accounts"))
    text = plan(src.read(plan_splits(src, "user_id", 4), "user_id"))
    tree = text.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_load_is_one_rebalanced_union(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = rebalanced(stack_for_table(joint_sources(spark, d), USER_PARTITIONS), PARTITION_COLS)
    text = plan(df)
    assert "REBALANCE_PARTITIONS_BY_COL" in text and "Union" in text


def test_selecting_partitions_shuffles_no_row(spark):
    df = spark.range(100).selectExpr("id", "int(id % 7) AS a", "int(id % 3) AS b")
    chosen = select_tuples(df, [(1, 2), (None, 0), (3, 1)], ["a", "b"])
    assert "BroadcastHashJoin" in plan(chosen) and "SortMergeJoin" not in plan(chosen)
