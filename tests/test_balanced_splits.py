"""Splits of similar size for text keys and skewed keys. All rows are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest

from strata.queries import importing
from strata.sources.split_scan import JdbcSource, TableSource, plan_splits, split_sizes

SKEWED = [1] * 900 + [2] * 300 + [10 ** 9] + list(range(3, 803)) + [None] * 50
KEYS = {
    "skewed int": ("int", SKEWED),
    "one key": ("int", [7] * 1000),
    "text": ("string", [None if k is None else f"käy {k % 1000} " for k in SKEWED]),
    "few texts": ("string", [t for t in "aAbBcCdD" for _ in range(125)]),
    "double": ("double", [float("nan"), float("-inf"), *(k / 7 for k in range(1000))] + [-5.25] * 500),
    "time": ("timestamp_ntz", [dt.datetime(2024, 1, 1) + dt.timedelta(seconds=k * k) for k in range(1000)]),
}


def check_balance(sizes, keys):
    """`sizes`: (rows, keys) per part. No part exceeds its share by half and the most frequent key."""
    counts = Counter(map(str, keys))
    assert sum(s[0] for s in sizes) == len(keys) and sum(s[1] for s in sizes) == len(counts)
    assert max(s[0] for s in sizes) <= 1.5 * len(keys) / 4 + max(counts.values())


@pytest.mark.parametrize("kind", KEYS)
def test_parts_have_similar_sizes(spark, kind):
    sql_type, keys = KEYS[kind]
    df = spark.createDataFrame([(k,) for k in keys], f"`the key` {sql_type}")
    splits = plan_splits(TableSource(df), "the key", balanced=True)
    check_balance([(r.n_rows, r.n_keys) for r in split_sizes(df, splits, "the key").collect()], keys)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_balanced_import(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    out = importing.balanced_import(spark, path).collect()
    for name, key in (("user_accounts", "user_email"), ("user_profiles", "visits")):
        keys = [r[0] for r in spark.read.parquet(f"{path}/{name}.parquet").select(key).collect()]
        sizes = [(r.n_rows, r.n_keys) for r in out if r.source == name]
        if len(keys) >= 1000:
            check_balance(sizes, keys)
        assert sum(s[0] for s in sizes) == len(keys)


def test_database_answers_the_same_plan(spark):
    """The statements sent to a database, answered by Spark over a view of the same rows."""
    spark.createDataFrame([(k, f"user {k}") for k in SKEWED], "k int, name string").createOrReplaceTempView("crowded")

    class Answered(JdbcSource):
        def _query(self, sql):
            return self.spark.sql(sql)

    source, table = Answered(spark, "jdbc:none:", "crowded"), spark.table("crowded")
    for key in ("k", "name"):
        splits = plan_splits(source, key, balanced=True)
        keys = [r[0] for r in table.select(key).collect()]
        assert len(splits) >= 3
        assert sum(table.where(s.predicate(key)).count() for s in splits) == len(keys)
        check_balance([(r.n_rows, r.n_keys) for r in split_sizes(table, splits, key).collect()], keys)
