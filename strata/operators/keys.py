"""Key matching: anti joins and the delete rule of a copy-on-write delete.

The delete rule: a table row goes when, for some key set b, its partition tuple
equals the tuple of some row of b (nulls comparing equal) and its key equals the
key of some row of b, not necessarily the same row (a null key equals nothing).

Evaluated without forming key x partition pairs: the table's distinct
(key, partition) tuples are joined to the key sets on the key, which yields the
candidate batches of each tuple, and then semi-joined to the batches' partition
tuples. Both are equi-joins, so they shuffle on their keys (or broadcast a
small side under AQE) and never emit all pairs within a batch. Batches stay
apart through the batch column in the join key: one pass applies every batch
without pooling one batch's keys with another's partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.partitions import match_on, q, renamed, select_tuples, semi_join_tuples

# The most removed keys that are broadcast at a time.
BROADCAST_KEYS = 500_000


def check_columns(df: DataFrame, needed: list[str], what: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {', '.join(missing)}")


def anti_join_keys(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``keys_df``; null keys match nothing."""
    check_columns(keys_df, keys, "key set")
    k = keys_df.select(*[q(c) for c in keys]).where(
        reduce(and_, [F.col(q(c)).isNotNull() for c in keys])
    ).distinct()
    return semi_join_tuples(df, k, keys, how="left_anti", strict=keys)


def match_columns(keys: list[str], partitions: list[str]) -> list[str]:
    return list(keys) + [p for p in partitions if p not in keys]


def removal_matches(table: DataFrame, key_sets: DataFrame, keys: list[str], partitions: list[str],
                    batch_col: str = "batch_id") -> DataFrame:
    """Distinct (key, partition, batch) tuples of ``table`` that batch removes.

    Columns: the key columns, the partition columns that are not key columns,
    and ``batch_col``. Repeated table rows collapse here; callers join back.
    """
    check_columns(key_sets, [batch_col, *keys, *partitions], "key set")
    cols = match_columns(keys, partitions)
    kb = (key_sets.select(q(batch_col), *[q(c) for c in keys])
          .where(reduce(and_, [F.col(q(c)).isNotNull() for c in keys])).distinct())
    pb = key_sets.select(q(batch_col), *[q(c) for c in partitions]).distinct()
    tk = table.select(*[q(c) for c in cols]).distinct()
    kb, kb_names = renamed(kb, [batch_col, *keys], "k")
    cand = tk.join(kb, match_on(keys, kb_names[1:], [True] * len(keys)))
    cand = cand.select(*[q(c) for c in cols], F.col(kb_names[0]).alias(batch_col))
    return semi_join_tuples(cand, pb, [batch_col, *partitions], strict=[batch_col])


def first_removing_batch(matches: DataFrame, keys: list[str], partitions: list[str],
                         batch_col: str = "batch_id") -> DataFrame:
    """Per (key, partition) tuple, the least batch that removes it."""
    cols = match_columns(keys, partitions)
    return matches.groupBy(*[q(c) for c in cols]).agg(F.min(q(batch_col)).alias("first_batch"))


def removed_rows(table: DataFrame, firsts: DataFrame, keys: list[str], partitions: list[str]) -> DataFrame:
    """Every table row the delete removes (each copy), with ``first_batch`` appended."""
    cols = match_columns(keys, partitions)
    right, names = renamed(firsts, [*cols, "first_batch"], "f")
    on = match_on(cols, names[:-1], [c in keys for c in cols])
    return table.join(right, on, "inner").select(*[q(c) for c in table.columns],
                                                 F.col(names[-1]).alias("first_batch"))


def surviving_rows(table: DataFrame, matches: DataFrame, keys: list[str], partitions: list[str],
                   hint: str | None = None) -> DataFrame:
    """Rows of ``table`` the delete keeps: an anti join on key and partition tuple."""
    cols = match_columns(keys, partitions)
    m = matches.select(*[q(c) for c in cols]).distinct()
    return semi_join_tuples(table, m, cols, how="left_anti", strict=keys, hint=hint)


def removals_by_partition(removed: DataFrame, partitions: list[str]) -> list[tuple[list[list], DataFrame, str | None]]:
    """Deal removed keys out by partition: per part its partition tuples, its keys and the hint to join them with.

    A part has at most BROADCAST_KEYS keys and is broadcast, so the table's rows, read part by part, are not
    shuffled however many keys there are. Partitions that lose more keys than that form one last part, whose join
    Spark chooses; so do all of them where the session has turned broadcasts off.
    """
    off = removed.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    most = 0 if off else BROADCAST_KEYS
    parts, large, size = [], [], 0
    counts = removed.groupBy(*[q(p) for p in partitions]).count().collect()  # at most the table's partitions
    for *key, n in sorted(counts, key=lambda r: r[-1]):
        if n > most:
            large.append(key)
            continue
        if not parts or size + n > most:
            parts.append([])
            size = 0
        parts[-1].append(key)
        size += n
    hinted = [(part, "broadcast") for part in parts] + ([(large, None)] if large else [])
    return [(part, removed if len(hinted) == 1 else select_tuples(removed, part, partitions), hint)
            for part, hint in hinted]


def leftover_keys(requests: DataFrame, stores: dict[str, DataFrame], key: str, requested_at: str) -> DataFrame:
    """Requested keys that still have rows in a store: (key, store, n_rows, first_requested_at).

    Rows are counted per key before they meet the requests, so a key with very
    many rows shuffles as few rows as any other. Null keys request nothing.
    """
    asked = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(requested_at).alias("first_requested_at"))
    held = [df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("store", F.lit(name))
            for name, df in stores.items()]
    return reduce(DataFrame.unionByName, held).join(asked, key).select(key, "store", "n_rows", "first_requested_at")
