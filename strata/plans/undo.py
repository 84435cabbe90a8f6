"""Deletes that can be taken back, one key set at a time.

``delete_keeping_removed`` first copies the rows it is about to remove to the
run's folder, each with all key sets that remove it. ``undo_key_set`` returns
those that no other key set removes, to the partitions they came from. A row
that two key sets removed returns once both were taken back. The extracts that
the table was loaded from are not needed.

Returned rows and a partition's present ones are written to new files, and the
partition is switched to them. So a stop neither loses nor repeats rows, and
partitions without returned rows keep their files. No other job may write to the
table while a delete or an undo is unfinished.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import match_columns, removal_matches, removals_by_partition
from strata.operators.partitions import distinct_tuples, match_on, q, renamed, select_tuples, semi_join_tuples
from strata.operators.profile import row_checksum
from strata.plans.delete import delete_by_keys, is_rewriting
from strata.plans.switch import replace_partitions
from strata.runs import Run, read_text_file, write_text_file
from strata.sources.tables import partition_columns, table_partitions

#: Column of the kept rows that lists, as text, the key sets removing the row.
REMOVED_BY = "__removed_by"


def keep_removed_rows(spark: SparkSession, table: str, key_sets: DataFrame, keys: list[str], partitions: list[str],
                      batch_col: str, path: str) -> None:
    """Write every row of the table that a delete removes, each copy, with the key sets that remove it.

    The removed keys are found first, and the table's rows meet them in groups of partitions, without a shuffle.
    """
    present = semi_join_tuples(table_partitions(spark, table), distinct_tuples(key_sets, partitions), partitions)
    named = select_tuples(spark.table(table), present.collect(), partitions)
    cols = match_columns(keys, partitions)
    sets = (removal_matches(named, key_sets, keys, partitions, batch_col).groupBy(*[q(c) for c in cols])
            .agg(F.collect_set(F.col(q(batch_col)).cast("string")).alias(REMOVED_BY))).persist()
    for i, (part, removed, hint) in enumerate(removals_by_partition(sets, partitions) or [([], sets, None)]):
        right, names = renamed(removed, [*cols, REMOVED_BY], "s")
        right = right.hint(hint) if hint else right
        rows = select_tuples(spark.table(table), part, partitions)
        rows.join(right, match_on(cols, names[:-1], [c in keys for c in cols])) \
            .select(*[q(c) for c in rows.columns], F.col(names[-1]).alias(REMOVED_BY)) \
            .write.mode("append" if i else "overwrite").parquet(path)
    sets.unpersist()


def delete_keeping_removed(spark: SparkSession, table: str, key_sets: DataFrame, keys: list[str], run: Run,
                           job: str = "delete", batch_col: str = "batch_id", **options) -> DataFrame:
    """Delete as ``delete_by_keys`` does, with its ``options``, once per run and job; the removed rows are kept."""
    ledger = run.path("removed", f"{job}.json")
    asked = {"table": table, "key_sets": [str(x) for x in row_checksum(key_sets)]}
    done = json.loads(read_text_file(spark, ledger) or "null")
    if done is None:
        if not is_rewriting(spark, run, job):  # once it is, the table lacks some of the rows, and all are kept
            keep_removed_rows(spark, table, key_sets, keys, partition_columns(spark, table), batch_col,
                              run.made(run.path("removed", job)))
        delete_by_keys(spark, table, key_sets, keys, batch_col=batch_col, run=run, job=job, **options)
        write_text_file(spark, ledger, json.dumps(asked | {"undone": []}))
    elif {k: done[k] for k in asked} != asked:
        raise ValueError(f"{job} of this run deleted other key sets from {done['table']}; use another job name")
    return spark.table(table)


def undo_key_set(spark: SparkSession, table: str, batch, run: Run, job: str = "delete") -> DataFrame:
    """Take key set ``batch`` of a finished ``delete_keeping_removed`` back; again, or without such a set, nothing
    changes."""
    ledger = run.path("removed", f"{job}.json")
    done = json.loads(read_text_file(spark, ledger) or "null")
    if done is None or done["table"] != table:
        raise ValueError(f"{job} of this run finished no delete from {table} that kept its rows")
    if str(batch) in done["undone"]:
        return spark.table(table)
    undone = [*done["undone"], str(batch)]
    removed, parts = spark.read.parquet(run.path("removed", job)), partition_columns(spark, table)
    others = F.array_except(REMOVED_BY, F.array(*[F.lit(b) for b in undone]))
    back = removed.where(F.array_contains(REMOVED_BY, str(batch)) & (F.size(others) == 0)).drop(REMOVED_BY)
    tuples = [tuple(r) for r in distinct_tuples(back, parts).collect()]  # at most the table's partitions
    if tuples:
        rows = select_tuples(spark.table(table), tuples, parts).unionByName(back)
        replace_partitions(spark, table, rows, tuples, run, f"undo_{job}_{quote(str(batch), safe='')}")
    write_text_file(spark, ledger, json.dumps(done | {"undone": undone}))
    return spark.table(table)
