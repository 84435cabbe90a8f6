"""Resolve one table schema from several sources and project sources into it.

Sources are extracts with overlapping but different columns. Names are matched
without case and lower-cased; the table takes the columns in first-seen order,
widening integer types to the widest and float to double where sources
disagree. Any other disagreement is a conflict that must stop a load before the
old table is touched.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.types import common_type, sql_name, storable


class SchemaConflict(ValueError):
    """Sources cannot be stacked into one table."""


@dataclass
class ResolvedColumn:
    name: str
    raw_names: list[str | None]  # per source, the stored name or None when absent
    types: list[T.DataType | None]
    data_type: T.DataType | None
    is_partition: bool = False
    problems: list[str] = field(default_factory=list)

    @property
    def n_sources(self) -> int:
        return sum(1 for r in self.raw_names if r is not None)

    @property
    def ok(self) -> bool:
        return self.data_type is not None and not self.problems


def normalize_partitions(partitions) -> list[tuple[str, T.DataType | None]]:
    """Accept ``[("a", IntegerType()), ...]``, ``["a", ...]`` or ``"a int, b int"``."""
    if partitions is None:
        return []
    if isinstance(partitions, str):
        schema = T._parse_datatype_string(partitions)
        return [(f.name.lower(), f.dataType) for f in schema.fields]
    out = []
    for p in partitions:
        if isinstance(p, str):
            out.append((p.lower(), None))
        else:
            out.append((p[0].lower(), p[1]))
    return out


def resolve_columns(schemas: list[T.StructType], partitions=None) -> list[ResolvedColumn]:
    """Resolve the union of the sources' columns, in first-seen order.

    Problems are recorded on the column rather than raised, so that a precheck
    can report every one of them; ``plan_table`` raises on the first.
    """
    parts = dict(normalize_partitions(partitions))
    cols: dict[str, ResolvedColumn] = {}
    n = len(schemas)
    for i, schema in enumerate(schemas):
        seen: dict[str, str] = {}
        for f in schema.fields:
            key = f.name.lower()
            col = cols.get(key)
            if col is None:
                col = cols[key] = ResolvedColumn(key, [None] * n, [None] * n, None, key in parts)
            if key in seen:
                col.problems.append(f"source {i} has both {seen[key]!r} and {f.name!r}")
                continue
            seen[key] = f.name
            col.raw_names[i] = f.name
            col.types[i] = f.dataType
    for col in cols.values():
        present = [t for t in col.types if t is not None]
        col.data_type = common_type(present)
        if col.data_type is None:
            col.problems.append("conflicting types " + ", ".join(sorted({sql_name(t) for t in present})))
        elif not storable(col.data_type):
            col.problems.append(f"type {sql_name(col.data_type)} cannot be stored")
            col.data_type = None
        if col.is_partition:
            declared = parts[col.name]
            if col.n_sources < n:
                col.problems.append("partition column missing from a source")
            if declared is not None and any(t is not None and t != declared for t in col.types):
                col.problems.append(f"partition column is not {sql_name(declared)}")
    for name, declared in parts.items():
        if name not in cols:
            cols[name] = ResolvedColumn(name, [None] * n, [None] * n, declared, True,
                                        ["partition column missing from every source"])
    return list(cols.values())


def plan_table(schemas: list[T.StructType], partitions=None, partitions_last: bool = True) -> T.StructType:
    """The table schema for stacking these sources; raises SchemaConflict on any problem."""
    resolved = resolve_columns(schemas, partitions)
    bad = [f"{c.name}: {'; '.join(c.problems) or 'unresolved type'}" for c in resolved if not c.ok]
    if bad:
        raise SchemaConflict("cannot stack sources: " + " | ".join(bad))
    order = [c for c in resolved if not (partitions_last and c.is_partition)]
    if partitions_last:
        names = [p for p, _ in normalize_partitions(partitions)]
        order += [next(c for c in resolved if c.name == p) for p in names]
    return T.StructType([T.StructField(c.name, c.data_type, True) for c in order])


def precheck_frame(spark: SparkSession, schemas: list[T.StructType], partitions=None) -> DataFrame:
    """One row per lower-cased column: how many sources have it, its resolved type, whether it is ok."""
    rows = [
        (c.name, c.n_sources, sql_name(c.data_type) if c.data_type is not None and not any(
            p.startswith("conflicting") for p in c.problems) else None, c.is_partition, c.ok)
        for c in resolve_columns(schemas, partitions)
    ]
    return spark.createDataFrame(
        rows, "column_name string, n_sources int, resolved_type string, is_partition boolean, ok boolean"
    )


def align_null_fill(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` into ``schema``'s column order and types.

    Columns match without case. A column the source lacks becomes a typed null;
    a present column is cast to the table type, which must be the same or a
    widening (checked, never a silent narrowing). Columns absent from the table
    are dropped. The projection is one ``select`` and stays inside codegen.
    """
    by_lower: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        if f.name.lower() in by_lower:
            raise SchemaConflict(f"source has two columns named {f.name.lower()!r} without case")
        by_lower[f.name.lower()] = f
    exprs = []
    for target in schema.fields:
        src = by_lower.get(target.name.lower())
        if src is None:
            exprs.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        if src.dataType != target.dataType and common_type([src.dataType, target.dataType]) != target.dataType:
            raise SchemaConflict(
                f"column {src.name!r} is {sql_name(src.dataType)}, table has {sql_name(target.dataType)}"
            )
        c = F.col(f"`{src.name}`")
        if src.dataType != target.dataType:
            c = c.cast(target.dataType)
        exprs.append(c.alias(target.name))
    return df.select(*exprs)


def stack(frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    """UNION ALL of the frames aligned to ``schema``; repeats are kept."""
    return reduce(DataFrame.unionAll, [align_null_fill(f, schema) for f in frames])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name over the superset of their columns, first-seen order."""
    schema = plan_table([f.schema for f in frames], None, partitions_last=False)
    return stack(frames, schema)


def stack_for_table(frames: list[DataFrame], partitions=None) -> DataFrame:
    """Stack frames for a partitioned table: first-seen order with partition columns last."""
    schema = plan_table([f.schema for f in frames], partitions, partitions_last=True)
    return stack(frames, schema)


def schema_listing(spark: SparkSession, named: list[tuple[str, T.StructType]], partitions=()) -> DataFrame:
    """One row per stored column of each named source: position, names, SQL type, partition flag."""
    parts = {p for p, _ in normalize_partitions(list(partitions))}
    rows = [
        (source, i + 1, f.name, f.name.lower(), sql_name(f.dataType), f.name.lower() in parts)
        for source, schema in named
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows,
        "source string, position int, raw_name string, column_name string, data_type string, is_partition boolean",
    )


def schema_drift(spark: SparkSession, named: list[tuple[str, T.StructType]], table: T.StructType) -> DataFrame:
    """How the columns of new extracts differ from a table's, to look at before a reload.

    One row per column of each named extract: ``added`` if the table lacks it,
    ``same`` if a load would store it in the table's type, else ``retyped``. A
    table column that no extract has gives one row without a source, ``dropped``.
    """
    old = {f.name.lower(): f.dataType for f in table.fields}
    rows, found = [], set()
    for source, schema in named:
        for f in schema.fields:
            name, was = f.name.lower(), old.get(f.name.lower())
            fits = was is not None and (f.dataType == was or common_type([f.dataType, was]) == was)
            rows.append((source, name, sql_name(f.dataType), None if was is None else sql_name(was),
                         "added" if was is None else "same" if fits else "retyped"))
            found.add(name)
    rows += [(None, name, None, sql_name(was), "dropped") for name, was in old.items() if name not in found]
    return spark.createDataFrame(
        rows, "source string, column_name string, new_type string, table_type string, drift string")
