"""Single runs of each job, told apart in the audit table.

Whether a row starts a run depends on the rows before it, and one job may write
a third of the log. So no step orders a whole job in one task: rows in (job, seq)
order are cut into stretches of bounded length, each stretch is worked out by
itself, and what it hands on to the next is chained over one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import dense_positions

BANNER, FINISHED = "JOB FAILED", "Job finished"


def _previous(rows: DataFrame, **values: Column) -> DataFrame:
    """rows with each named value taken from the job's previous row, null for its first."""
    own, chain = (Window.partitionBy("job_name", "stretch").orderBy("seq"), Window.partitionBy("job_name").orderBy("stretch"))
    last = rows.groupBy("job_name", "stretch").agg(*[F.max_by(v, "seq").alias(n) for n, v in values.items()])
    handed = last.select("job_name", "stretch", *[F.lag(n).over(chain).alias(f"__{n}") for n in values])
    inside = rows.select("*", (F.row_number().over(own) == 1).alias("__first"),
                         *[F.lag(v).over(own).alias(n) for n, v in values.items()])
    return inside.join(handed, ["job_name", "stretch"]).withColumns(
        {n: F.when(F.col("__first"), F.col(f"__{n}")).otherwise(F.col(n)) for n in values}).drop(
        "__first", *[f"__{n}" for n in values])


def run_history(log: DataFrame, stretch: int = 100_000) -> DataFrame:
    """One row per run: job_name, run_no, first_seq, last_seq, n_msgs, outcome, started_at, ended_at.

    A failure is a banner, the row after it and the stack frames that follow. A
    run ends with the message `Job finished` or with a failure. Its outcome is
    failed if it holds a banner, finished if it ends with that message, else
    open. `stretch` bounds the rows that one task puts in order.
    """
    rows = dense_positions(log.select("job_name", "seq", "msg", "level", "logged_at"), ["job_name", "seq"], "pos")
    rows = rows.withColumn("stretch", F.floor(F.col("pos") / stretch)).withColumn(
        "banner", (F.col("msg") == BANNER) & F.col("level").isin("ERROR", "FATAL"))
    rows = _previous(rows, before=F.col("msg"), after_banner=F.col("banner"))

    # In a failure: told by the row itself, or left open (null) by a stack frame, which goes with the row before it.
    told = (F.when(F.col("banner") | F.coalesce("after_banner", F.lit(False)), True)
            .when(F.col("before").isNull() | ~F.startswith("msg", F.lit("at ")), False))
    own, chain = (Window.partitionBy("job_name", "stretch").orderBy("seq"), Window.partitionBy("job_name").orderBy("stretch"))
    rows = rows.withColumn("told", told)
    ends = rows.groupBy("job_name", "stretch").agg(F.expr("max_by(told, seq) FILTER (WHERE told IS NOT NULL)").alias("told"))
    handed = ends.select("job_name", "stretch", F.last("told", ignorenulls=True).over(
        chain.rowsBetween(Window.unboundedPreceding, -1)).alias("handed"))
    rows = rows.join(handed, ["job_name", "stretch"]).withColumn(
        "failing", F.coalesce(F.last("told", ignorenulls=True).over(own), "handed")).drop("handed", "told")

    rows = _previous(rows, after_failing=F.col("failing"))
    starts = (F.col("before").isNull() | (F.col("before") == FINISHED)
              | (F.col("after_failing") & (F.col("banner") | ~F.col("failing"))))
    rows = rows.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("long"))
    earlier = rows.groupBy("job_name", "stretch").agg(F.sum("starts").alias("n")).select(
        "job_name", "stretch", F.coalesce(F.sum("n").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    rows = rows.join(earlier, ["job_name", "stretch"]).withColumn("run_no", F.sum("starts").over(own) + F.col("earlier"))
    return rows.groupBy("job_name", "run_no").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_msgs"),
        F.when(F.max("banner"), "failed").when(F.max_by("msg", "seq") == FINISHED, "finished").otherwise("open").alias("outcome"),
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"))
