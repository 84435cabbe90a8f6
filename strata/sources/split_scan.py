"""Parallel extraction of a whole source table in ranges of its first key.

Bounds come from one MIN/MAX query, in the key's own type. With ``n`` splits of
an integer key the width is ``floor((hi - lo) / n)`` (at least 1); split ``i``
covers ``[lo + i*w, lo + (i+1)*w)`` and the last split ends at ``hi`` inclusive.
When reading, the first and the last split are open, so no row outside the bounds
is lost. Decimal, date and timestamp keys are split alike. Ranges of equal width
hold very different numbers of rows where keys crowd together; balanced splits
take their bounds from the key's quantiles instead. Databases order text each in
their own way, so a text key is split by the remainder of its hash: rows are
counted per remainder, and the remainders are dealt to splits of similar size.
Rows whose key is null form one more split when asked. Against a database each split is its own
JDBC partition, a range query the database answers from its key index. A table
Spark reads itself is scanned once, with each row's split computed from its
key: separate range scans would read unsorted files once per split.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.partitions import q


def literal(value) -> str:
    """A bound as SQL that Spark and databases read alike."""
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value}'"
    return f"DATE '{value}'" if isinstance(value, dt.date) else str(value)


# Parts a text key's hashes are counted in before they are dealt to splits.
REMAINDERS = 256


def remainder(col: str) -> str:
    """SQL for the remainder of a text key's hash, which Spark and MySQL compute alike."""
    return f"MOD(CRC32({col}), {REMAINDERS})"


@dataclass(frozen=True)
class Split:
    split_no: int
    lower: object = None
    upper: object = None
    first: bool = False
    last: bool = False
    remainders: tuple[int, ...] = ()

    def predicate(self, col: str) -> str:
        """SQL predicate selecting this split's rows (also sent to a database)."""
        if self.remainders:
            return f"{remainder(col)} IN ({', '.join(map(str, self.remainders))})"
        if not self.first and self.lower is None:
            return f"{col} IS NULL"
        ends = ([] if self.first else [f"{col} >= {literal(self.lower)}"]) + (
            [] if self.last else [f"{col} < {literal(self.upper)}"])
        return " AND ".join(ends) or f"{col} IS NOT NULL"


def split_ranges(lo, hi, n: int = 4) -> list[Split]:
    """The ``n`` key ranges between ``lo`` and ``hi``; one for text."""
    if isinstance(lo, (str, bytes, bytearray, bool)):
        return [Split(0, lo, hi, first=True, last=True)]
    if isinstance(lo, float) and not math.isfinite(hi - lo):
        return [Split(0, lo, hi, first=True, last=True)]
    w = max((hi - lo) // n, 1) if isinstance(lo, int) else (hi - lo) / n
    return [Split(i, lo + i * w, hi if i == n - 1 else lo + (i + 1) * w, first=i == 0, last=i == n - 1)
            for i in range(n)]


def hashed_splits(counts: dict[int, int], n: int) -> list[Split]:
    """Deal the remainders to ``n`` splits, the fullest first, each to the split with the fewest rows so far."""
    sizes, dealt = [0] * n, [[] for _ in range(n)]
    for r in sorted(range(REMAINDERS), key=lambda r: (-counts.get(r, 0), r)):
        i = min(range(n), key=lambda i: (sizes[i], len(dealt[i])))
        sizes[i] += counts.get(r, 0)
        dealt[i].append(r)
    return [Split(i, remainders=tuple(sorted(rs))) for i, rs in enumerate(dealt) if rs]


def quantile_splits(bounds: list) -> list[Split]:
    """Ranges that begin at the given keys, the first and the last one open. A key met twice bounds one range."""
    cuts = sorted({b for b in bounds if b is not None and not (isinstance(b, float) and not math.isfinite(b))})
    ends = [None, *cuts, None]
    return [Split(i, ends[i], ends[i + 1], first=i == 0, last=i == len(cuts)) for i in range(len(cuts) + 1)]


class TableSource:
    """A source table available as a DataFrame (a catalog table or a Parquet path)."""

    def __init__(self, df: DataFrame, name: str = "source"):
        self.df = df
        self.name = name
        self.spark = df.sparkSession

    def bounds(self, col: str) -> tuple[int | None, int | None]:
        r = self.df.agg(F.min(q(col)), F.max(q(col))).first()
        return r[0], r[1]

    def quantiles(self, col: str, n: int) -> list:
        """The keys at which the second to the last of ``n`` parts of similar size begin."""
        return self.df.agg(F.percentile_approx(q(col), [i / n for i in range(1, n)], 10000)).first()[0] or []

    def remainder_counts(self, col: str) -> dict[int, int]:
        """Rows per remainder of the key's hash."""
        return {r[0]: r[1] for r in self.df.where(F.col(q(col)).isNotNull())
                .groupBy(F.expr(remainder(q(col)))).count().collect()}

    def read(self, splits: list[Split], col: str, tag: str | None = None) -> DataFrame:
        """Rows of all ``splits`` in one scan; ``tag`` names a column holding each row's split."""
        if not splits:
            return self.df.limit(0)
        conds = [(F.expr(s.predicate(q(col))), s.split_no) for s in splits]
        df = self.df.where(reduce(lambda a, b: a | b, [c for c, _ in conds]))
        if tag:
            split = F.when(conds[0][0], F.lit(conds[0][1]))
            for c, n in conds[1:]:
                split = split.when(c, F.lit(n))
            df = df.withColumn(tag, split)
        return df

    def count(self) -> int:
        return self.df.count()


class JdbcSource:
    """A table in a relational database reached over JDBC (MySQL in production)."""

    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.name = table
        self.properties = dict(properties or {})

    def _query(self, sql: str) -> DataFrame:
        return (self.spark.read.format("jdbc").option("url", self.url).option("query", sql)
                .options(**self.properties).load())

    def bounds(self, col: str) -> tuple[int | None, int | None]:
        r = self._query(f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {self.name}").first()
        return r[0], r[1]

    def quantiles(self, col: str, n: int) -> list:
        """The keys at which the second to the last of ``n`` parts of similar size begin."""
        parts = f"SELECT {col} AS k, NTILE({n}) OVER (ORDER BY {col}) AS part FROM {self.name} WHERE {col} IS NOT NULL"
        rows = self._query(f"SELECT part, MIN(k) AS lo FROM ({parts}) parts WHERE part > 1 GROUP BY part").collect()
        return [r[1] for r in rows]

    def remainder_counts(self, col: str) -> dict[int, int]:
        """Rows per remainder of the key's hash."""
        return {int(r[0]): int(r[1]) for r in self._query(
            f"SELECT {remainder(col)} AS part, COUNT(*) AS n FROM {self.name} WHERE {col} IS NOT NULL "
            f"GROUP BY {remainder(col)}").collect()}

    def read(self, splits: list[Split], col: str, tag: str | None = None) -> DataFrame:
        """One JDBC partition per split, read in parallel by the executors."""
        props = {"preferTimestampNTZ": "true", **self.properties}
        if not tag:
            return self.spark.read.jdbc(self.url, self.name, predicates=[s.predicate(col) for s in splits],
                                        properties=props)
        parts = [
            self.spark.read.jdbc(self.url, self.name, predicates=[s.predicate(col)], properties=props)
            .withColumn(tag, F.lit(s.split_no))
            for s in splits
        ]
        return reduce(DataFrame.unionAll, parts)

    def count(self) -> int:
        return int(self._query(f"SELECT COUNT(*) AS n FROM {self.name}").first()[0])


def plan_splits(source, col: str, n: int = 4, null_split: bool = True, balanced: bool = False) -> list[Split]:
    """Splits that hold every row once; ``balanced`` ones have similar sizes, as those of a text key always do.

    All rows of one key lie in one split, so a split exceeds its share by at most
    about the rows of the most frequent key.
    """
    lo, hi = source.bounds(col)
    if lo is None:
        splits = []
    elif isinstance(lo, str):
        splits = hashed_splits(source.remainder_counts(col), n) if n > 1 else split_ranges(lo, hi, n)
    elif balanced and n > 1 and not isinstance(lo, (bytes, bytearray, bool)):
        splits = quantile_splits(source.quantiles(col, n))
    else:
        splits = split_ranges(lo, hi, n)
    if null_split:
        splits.append(Split(len(splits), None, None))
    return splits


def split_scan(source, col: str, n: int = 4, null_split: bool = True) -> DataFrame:
    """Read the whole source in ``n`` key ranges, plus the null keys when asked."""
    return source.read(plan_splits(source, col, n, null_split), col)


def split_sizes(df: DataFrame, splits: list[Split], col: str) -> DataFrame:
    """Per split that holds rows: part_no, n_rows and n_keys, its distinct keys with null as one."""
    keys = TableSource(df.select(q(col))).read(splits, col, tag="part_no").groupBy("part_no", q(col)).count()
    return keys.groupBy("part_no").agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))


def split_range_report(source, col: str, n: int = 4) -> DataFrame:
    """One row per key range: split_no, lower_bound, upper_bound, n_rows (0 when empty)."""
    spark = source.spark
    lo, hi = source.bounds(col)
    if lo is not None and not isinstance(lo, int):
        raise ValueError(f"{col} is not an integer key, whose ranges this reports")
    if lo is None:
        return spark.createDataFrame([], "split_no int, lower_bound bigint, upper_bound bigint, n_rows bigint")
    splits = split_ranges(lo, hi, n)
    counts = source.read(splits, col, tag="split_no").groupBy("split_no").agg(F.count(F.lit(1)).alias("n_rows"))
    frame = spark.createDataFrame([(s.split_no, s.lower, s.upper) for s in splits],
                                  "split_no int, lower_bound bigint, upper_bound bigint")
    return (F.broadcast(frame).join(counts, "split_no", "left")
            .select("split_no", "lower_bound", "upper_bound",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
