"""Export-side checks that read the staged directory and the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.queries.common import read_table


def overlap(staged: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys present in both, with their row counts on each side.

    Each side is counted per key first (combined map-side), so a hot key
    shuffles one row per task, then the counts are joined.
    """
    a = staged.groupBy(key).agg(F.count(F.lit(1)).alias("n_outbound"))
    b = target.groupBy(key).agg(F.count(F.lit(1)).alias("n_mirror"))
    return a.join(b, key)


def export_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged user_ids already present in the export target, which an append would repeat."""
    return overlap(read_table(spark, data_dir, "outbound_users"), read_table(spark, data_dir, "mirror_users"),
                   "user_id")


EXPORT_OVERLAP_CHECK_SQL = """
SELECT o.user_id, o.n AS n_outbound, m.n AS n_mirror
FROM (SELECT user_id, count(*) AS n FROM outbound_users GROUP BY user_id) o
JOIN (SELECT user_id, count(*) AS n FROM mirror_users GROUP BY user_id) m USING (user_id)
"""
