"""A root job: stages of jobs run in ascending order, each stage after the last one finished.

The users refresh chain has four stages: import the extracts, load them into the
joint table, import the key sets, delete. Progress is kept in the run's folder
(one marker per finished stage), so rerunning a stopped chain under the same
run name, in the same or another process, starts from the stage that did not
finish. A stage whose output is gone though no later stage has used it up counts
as unfinished. A stage marks itself done before it removes the inputs it
consumed, and a rerun removes what a stop left of them. A failed stage stops all later stages; its error is in the
audit table and is raised to the caller.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.partitions import q
from strata.plans.audit import AuditLog, export_text
from strata.plans.delete import delete_by_keys
from strata.plans.imports import import_snapshot
from strata.plans.load import load_from_dirs
from strata.runs import Run, path_exists, read_text_file, write_text_file
from strata.sources.tables import table_exists


def _noop(step: str) -> None:
    return None


@dataclass
class ImportSpec:
    """One extract to import: its source, split column and text date columns."""

    name: str
    source: object
    split_col: str = "user_id"
    zero_date_columns: list[str] = field(default_factory=list)


class StageProgress:
    """Finished stages of a run, kept as a small JSON file in the run's folder."""

    def __init__(self, run: Run, root: str):
        self.run = run
        self.path = run.path(f"_{root}_stages.json")
        self.done: list[str] = json.loads(read_text_file(run.spark, self.path) or "[]")

    def finished(self, stage: str) -> bool:
        return stage in self.done

    def reopen(self, stage: str) -> None:
        """Treat a stage, and so all after it, as not finished."""
        if stage in self.done:
            self.done = self.done[: self.done.index(stage)]

    def mark(self, stage: str) -> None:
        self.done.append(stage)
        write_text_file(self.run.spark, self.path, json.dumps(self.done))


def run_together(jobs: list[Callable[[], object]]) -> None:
    """Run one stage's jobs at the same time (Spark runs their jobs concurrently).

    Every job finishes, failed or not; then the first failure is raised, which
    stops the later stages.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(job) for job in jobs]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def partition_totals(table: DataFrame, partitions: list[str]) -> DataFrame:
    """Per partition: rows, rows with an email, rows with a score, credit limit in whole cents."""
    return table.groupBy(*[q(p) for p in partitions]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("user_email").alias("n_email"),
        F.count("user_score").alias("n_score"),
        F.sum((F.col("credit_limit") * 100).cast("bigint")).alias("credit_cents"),
    )


def users_refresh(spark: SparkSession, extracts: list[ImportSpec], key_sets: ImportSpec, run: Run,
                  partitions: str = "user_age int, user_marital_status int", keys=("user_id", "user_age"),
                  root: str = "nightly_users_refresh", table_name: str = "joint_users",
                  on_step: Callable[[str], None] = _noop, origin_column: str | None = None) -> str:
    """Run (or resume) the users refresh chain; returns the joint table's name.

    ``origin_column`` names a column of the joint table that tells each row's extract.
    """
    audit = AuditLog(spark, run.table("job_log"))
    progress = StageProgress(run, root)
    table = run.table(table_name)
    part_names = [p.strip().split()[0] for p in partitions.split(",")]
    staged = {spec.name: run.path("staging", spec.name) for spec in [*extracts, key_sets]}
    there = lambda specs: all(path_exists(spark, staged[s.name]) for s in specs)
    if progress.finished("load") and not table_exists(spark, table) or \
            not progress.finished("load") and not there(extracts):
        progress.reopen("import")
    if not progress.finished("delete") and not there([key_sets]):
        progress.reopen("import_keys")
    try:
        audit.write(root, f"Root job {root} started in run {run.name}", root=root)
        audit.flush()
        if not progress.finished("import"):
            audit.write(root, f"Stage 1 started with {len(extracts)} jobs", root=root)

            def importer(spec: ImportSpec) -> Callable[[], None]:
                def job() -> None:
                    import_snapshot(spark, spec.source, staged[spec.name], spec.split_col, 4,
                                    spec.zero_date_columns, run, audit, job=f"import_{spec.name}", root=root)
                    on_step(f"import:{spec.name}")
                return job

            run_together([importer(spec) for spec in extracts])
            progress.mark("import")
        on_step("stage:import")
        if not progress.finished("load"):
            audit.write(root, "Stage 2 started with 1 job", root=root)
            load_from_dirs(spark, [staged[s.name] for s in extracts], table, partitions, run=run, audit=audit,
                           job="load_joint_users", root=root, origin_column=origin_column)
            progress.mark("load")
        for spec in extracts:
            if path_exists(spark, staged[spec.name]):
                run.remove(staged[spec.name])
        on_step("stage:load")
        if not progress.finished("import_keys"):
            audit.write(root, "Stage 3 started with 1 job", root=root)
            import_snapshot(spark, key_sets.source, staged[key_sets.name], key_sets.split_col, 4, [], run, audit,
                            job=f"import_{key_sets.name}", root=root)
            progress.mark("import_keys")
        on_step("stage:import_keys")
        if not progress.finished("delete"):
            audit.write(root, "Stage 4 started with 1 job", root=root)
            delete_by_keys(spark, table, spark.read.parquet(staged[key_sets.name]), list(keys), part_names,
                           run=run, audit=audit, job="delete_from_joint_users", root=root,
                           preview_order=["user_id"], on_step=on_step)
            progress.mark("delete")
        if path_exists(spark, staged[key_sets.name]):
            run.remove(staged[key_sets.name])
        on_step("stage:delete")
        audit.write(root, f"Root job {root} finished", root=root)
    except Exception as exc:
        audit.exception(root, exc, root)
        raise
    finally:
        audit.flush()
        logs = spark.table(audit.table)
        export_text(logs, "job_name", run.path("logs", "jobs"))
        export_text(logs, "root_job", run.path("logs", "roots"))
    return table
