"""Select partitions of a table by a set of partition tuples, nulls comparing equal.

Reports and filters use a null-safe semi join. Where a partitioned table is to
be rewritten, its partition list is at hand from the catalog, and the wanted
tuples also become one list of values per column, which prunes the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Quote a column name for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def renamed(df: DataFrame, cols: list[str], tag: str) -> tuple[DataFrame, list[str]]:
    """``df`` reduced to ``cols`` under private names, so a join against a frame of the
    same lineage can never confuse the two sides."""
    names = [f"__{tag}_{i}" for i in range(len(cols))]
    return df.select(*[F.col(q(c)).alias(n) for c, n in zip(cols, names)]), names


def match_on(left_cols: list[str], right_cols: list[str], strict: list[bool] | None = None) -> Column:
    """Join condition pairing the columns; strict pairs use equality (null matches
    nothing), the others null-safe equality."""
    strict = strict or [False] * len(left_cols)
    conds = [
        (F.col(q(a)) == F.col(q(b))) if s else F.col(q(a)).eqNullSafe(F.col(q(b)))
        for a, b, s in zip(left_cols, right_cols, strict)
    ]
    return reduce(and_, conds)


def semi_join_tuples(df: DataFrame, tuples: DataFrame, cols: list[str], how: str = "left_semi",
                     strict: list[str] = (), hint: str | None = None) -> DataFrame:
    """Semi or anti join of ``df`` with ``tuples`` on ``cols``; ``strict`` columns by equality."""
    right, names = renamed(tuples, cols, "r")
    if hint:
        right = right.hint(hint)
    return df.join(right, match_on(cols, names, [c in strict for c in cols]), how)


def distinct_tuples(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct tuples of ``cols``; null is a value of its own."""
    return df.select(*[q(c) for c in cols]).distinct()


def present_tuples(table: DataFrame, named: DataFrame, cols: list[str]) -> DataFrame:
    """Tuples of ``named`` that occur in ``table``, nulls comparing equal."""
    return semi_join_tuples(distinct_tuples(table, cols), distinct_tuples(named, cols), cols)


def select_tuples(table: DataFrame, rows, cols: list[str]) -> DataFrame:
    """Rows of ``table`` whose partition tuple is one of ``rows`` (a list from the catalog or a manifest).

    One plan for any number of tuples: values per column prune partitions, and a
    semi join pairs them. The list is broadcast, so no row of the table is shuffled.
    """
    types = [table.schema[c].dataType for c in cols]
    texts = [tuple(None if v is None else str(v) for v in r) for r in rows]
    tuples = table.sparkSession.createDataFrame(texts, ", ".join(f"{q(c)} string" for c in cols))
    tuples = tuples.select(*[F.col(q(c)).cast(t).alias(c) for c, t in zip(cols, types)])
    pre = [F.lit(bool(texts))]
    for i, (c, t) in enumerate(zip(cols, types)):
        listed = F.col(q(c)).isin([F.lit(v).cast(t) for v in sorted({r[i] for r in texts if r[i] is not None})])
        pre.append(listed | F.col(q(c)).isNull() if any(r[i] is None for r in texts) else listed)
    return semi_join_tuples(table.where(reduce(and_, pre)), tuples, cols, hint="broadcast")


def partition_filter(table: DataFrame, named: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``table`` lying in a partition tuple that ``named`` carries, nulls equal."""
    return semi_join_tuples(table, distinct_tuples(named, cols), cols)


def affected_partitions(key_sets: DataFrame, partitions: list[str], batch_col: str | None = "batch_id") -> DataFrame:
    """Distinct partition tuples per key set with the number of key rows naming each."""
    group = ([batch_col] if batch_col else []) + partitions
    return key_sets.groupBy(*[q(c) for c in group]).agg(F.count(F.lit(1)).alias("n_key_rows"))
