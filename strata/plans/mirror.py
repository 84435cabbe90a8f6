"""Refresh and mirror: the users refresh chain, followed by an export of the accounts a database lacks.

Two stages follow the four of the refresh. The fifth stages the rows that came
from the accounts extract, outlived the deletes and whose key the target does
not hold. The sixth appends them to the target and validates the transfer.

The rows to export are fixed by the fifth stage: once it is done, a rerun takes
them from their directory and never from a target that may hold some of them by
then. If a stop lost the joint table itself (a session catalog ends with its
process), the refresh starts over and what the target still lacks is staged anew.
Either way each account arrives once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.partitions import q
from strata.plans.audit import AuditLog
from strata.plans.export import export_dir
from strata.plans.refresh import ImportSpec, StageProgress, users_refresh
from strata.runs import Run

ORIGIN = "extract_name"


def _noop(step: str) -> None:
    return None


def rows_to_mirror(joint: DataFrame, target: DataFrame, extract: str, key: str, columns: list[str]) -> DataFrame:
    """The joint rows of one extract whose key the target lacks, in the target's column order.

    A null key equals nothing, so such rows are always staged. The target's
    columns beyond ``columns`` must be one, which takes the time of staging.
    """
    held = target.select(F.col(q(key)).alias("__held")).distinct()
    return (joint.where(F.col(ORIGIN) == extract).join(held, F.col(q(key)) == F.col("__held"), "left_anti")
            .select(*[q(c) for c in columns], F.localtimestamp().alias("exported_at")))


def refresh_and_mirror(spark: SparkSession, extracts: list[ImportSpec], key_sets: ImportSpec, target, run: Run,
                       columns: list[str], accounts: str = "user_accounts", key: str = "user_id",
                       root: str = "users_refresh_and_mirror",
                       on_step: Callable[[str], None] = _noop) -> DataFrame:
    """Run (or resume, under the same run name) all six stages; returns the export's report.

    ``accounts`` names the extract whose rows are exported and ``columns`` those
    of its columns that the target takes, in the target's order.
    """
    table = users_refresh(spark, extracts, key_sets, run, root=root, on_step=on_step, origin_column=ORIGIN)
    audit, progress = AuditLog(spark, run.table("job_log")), StageProgress(run, root)
    staged = run.path("staging", "to_mirror")
    try:
        if not progress.finished("stage_accounts"):
            audit.write(root, "Stage 5 started with 1 job", root=root)
            rows = rows_to_mirror(spark.table(table), target.read(), accounts, key, columns)
            rows.write.mode("overwrite").option("compression", "zstd").parquet(run.made(staged))
            audit.write("stage_accounts", f"Staged the accounts that {target.name} lacks in {staged}", root=root)
            progress.mark("stage_accounts")
        on_step("stage:stage_accounts")
        audit.write(root, "Stage 6 started with 1 job", root=root)
        report = export_dir(spark, [staged], target, run=run, consume=True, audit=audit, job="export_accounts",
                            root=root, on_step=on_step)
        if not report.first()["valid"]:
            raise RuntimeError(f"{target.name} did not grow by the number of staged accounts")
        on_step("stage:export")
        audit.write(root, f"Root job {root} finished with its export", root=root)
        return report
    except Exception as exc:
        audit.exception(root, exc, root)
        raise
    finally:
        audit.flush()
