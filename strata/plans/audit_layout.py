"""Store the audit table so that finding one job's messages reads little else.

Rows are sorted by job and written in short pages. Parquet keeps the smallest
and largest job name of each page and the list of names of each block, so a
plain filter by job skips all pages without it: ``lookup`` needs no change, and
any other reader gains too. A job that wrote a third of the log is spread over
several tasks and files, since the sort is by job and message number.

Rows appended later are found at once. Each append adds a file that lookups have
to open, so store the table anew when many have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.audit import AUDIT_COLUMNS
from strata.runs import clear_leftovers
from strata.sources.tables import split_name, table_exists

#: A job's rows share at most their first and last page of a file with other jobs.
PAGE_ROWS = 500
#: Rows of a block, a whole number of pages.
BLOCK_ROWS = 200 * PAGE_ROWS
LAYOUT = {"parquet.page.row.count.limit": str(PAGE_ROWS), "parquet.block.row.count.limit": str(BLOCK_ROWS)}


def _by_job(rows: DataFrame) -> DataFrame:
    return (rows.select(*AUDIT_COLUMNS).repartitionByRange("job_name", "seq")
            .sortWithinPartitions("job_name", "seq"))


def store_by_job(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write audit rows to a new table in this layout, which the table keeps for later appends.

    The table appears once all rows are written, so after a stop the same call starts over.
    """
    if table_exists(spark, table):
        raise ValueError(f"{table} exists already")
    database, name = split_name(table)
    if database:
        clear_leftovers(spark, database, name)
    _by_job(rows).write.format("parquet").options(**LAYOUT).saveAsTable(table)
    return spark.table(table)


def append_by_job(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append audit rows, sorted like the stored ones."""
    _by_job(rows).write.insertInto(table)


def lookup_costs(audit: DataFrame) -> DataFrame:
    """Per job_name: n_msgs, its rows, and n_read, the rows of all pages that a lookup by this job cannot skip.

    ``audit`` is a table stored by ``store_by_job``. Where very long messages fill a
    block before its rows do, n_read may be off by a page per block.
    """
    page = F.floor(F.col("_metadata.row_index") / PAGE_ROWS)
    held = (audit.groupBy("job_name", F.col("_metadata.file_path").alias("file"), page.alias("page"))
            .agg(F.count(F.lit(1)).alias("n")))
    pages = held.groupBy("file", "page").agg(F.sum("n").alias("page_rows"))
    return held.join(pages, ["file", "page"]).groupBy("job_name").agg(
        F.sum("n").alias("n_msgs"), F.sum("page_rows").alias("n_read"))
