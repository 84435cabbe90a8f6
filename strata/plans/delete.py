"""Delete: a copy-on-write delete by key sets, limited to the partitions they name.

Rule: a row goes when, for some key set, its partition tuple equals the tuple
of some key-set row (nulls equal) and its key equals the key of some key-set
row, not necessarily the same one (a null key equals nothing). All key sets are
evaluated in one pass with the set number in the join key, so no set's keys
pair with another's partitions; the result equals applying them one after
another, in any order.

Steps, each safe to rerun:

1. Check the key sets' columns; the table is untouched on failure.
2. Find the partitions that lose rows, reading only key and partition columns
   of the partitions the key sets name (pruned scan).
3. Stage the survivors of those partitions outside the table, with a manifest
   of which partitions they replace and which become empty. Many removed keys
   are met in groups of partitions, so that the table's rows are not shuffled.
4. Overwrite exactly those partitions from the stage (dynamic overwrite: all
   other partitions keep their files), then drop the emptied partitions with
   their files.

The manifest names the table, the key sets and the phase. A stop before the
first overwrite left the table untouched, so a rerun stages anew and keeps rows
appended since. A stop after it is finished from the staged survivors, so none
is lost even if the stop fell in the middle of an overwrite; a rerun with another
table or other key sets is then refused. Survivors are removed after the commit.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import (check_columns, first_removing_batch, match_columns, removal_matches,
                                   removals_by_partition, removed_rows, surviving_rows)
from strata.operators.ordering import sorted_preview
from strata.operators.partitions import (distinct_tuples, match_on, partition_filter, q, renamed, select_tuples,
                                         semi_join_tuples)
from strata.operators.profile import row_checksum
from strata.plans.audit import AuditLog
from strata.runs import Run, read_text_file, session_with, write_text_file
from strata.sources.tables import drop_partitions, overwrite_partitions, partition_columns, table_partitions

log = logging.getLogger("strata.delete")

# Bytes of a block of staged survivors. A task that writes partitions sorts all rows it has read, and a block takes
# many times its size in memory. Tasks read about two blocks, so that they sort them without spilling.
STAGED_BLOCK = 16 * 1024 * 1024


def _check_managed(spark: SparkSession, table: str) -> None:
    """Dropping a partition of an external table leaves its files behind, and the deleted
    rows would return with the next append; only tables the catalog manages are accepted."""
    kind = spark.catalog.getTable(table.replace("`", "")).tableType
    if kind != "MANAGED":
        raise ValueError(f"{table} is {kind.lower()}; deletes rewrite managed tables only")


def _preview(spark: SparkSession, table: str, order: list[str], when: str, job: str) -> None:
    """Show the first 20 rows by ``order`` on the console, as the job's before/after check."""
    log.info("%s: first rows %s the delete, by %s", job, when, ", ".join(order))
    sorted_preview(spark.table(table), order, 20).show(20, truncate=False)


def _noop(step: str) -> None:
    return None


def delete_by_keys(spark: SparkSession, table: str, key_sets: DataFrame, keys: list[str],
                   partitions: list[str] | None = None, batch_col: str = "batch_id", run: Run | None = None,
                   audit: AuditLog | None = None, job: str = "delete", root: str | None = None,
                   preview_order: list[str] | None = None,
                   on_step: Callable[[str], None] = _noop,
                   partitions_per_commit: int | None = None) -> DataFrame:
    """Run the Delete job on catalog table ``table``; returns the table read back.

    ``key_sets`` holds the key columns, the partition columns and ``batch_col``
    (a constant column works for a single key set). ``on_step`` is called after
    each committed step (``staged``, ``rewritten:<i>`` per group of rewritten
    partitions, ``rewritten``, ``dropped``) for progress reporting.
    ``partitions_per_commit`` rewrites the partitions in groups of that size,
    one overwrite each, instead of all in one.
    """
    run = run or Run(spark)
    partitions = partitions or partition_columns(spark, table)
    state = run.path("delete", job)
    manifest_path = f"{state}/_manifest.json"
    stage = f"{state}/survivors"
    try:
        check_columns(key_sets, [batch_col, *keys, *partitions], "key set")
        _check_managed(spark, table)
        if preview_order:
            _preview(spark, table, preview_order, "before", job)
        manifest = json.loads(read_text_file(spark, manifest_path) or "{}")
        identity = {"table": table.replace("`", ""), "keys": keys, "key_sets": [str(x) for x in row_checksum(key_sets)]}
        if manifest.get("phase") == "rewriting" and {k: manifest[k] for k in identity} != identity:
            raise ValueError(f"{manifest_path} is the unfinished delete of {manifest['table']} by other key sets; "
                             "finish that one first")
        if manifest.get("phase") != "rewriting":
            manifest = identity | _stage(spark, table, key_sets, keys, partitions, batch_col, stage, run)
            write_text_file(spark, manifest_path, json.dumps(manifest, default=str))
            if audit:
                audit.write(job, f"Staged survivors of {len(manifest['touched'])} partitions, "
                                 f"{len(manifest['emptied'])} to empty", root=root)
        elif audit:
            audit.write(job, "Resuming from staged survivors", root=root)
        on_step("staged")
        if manifest["touched"]:
            manifest["phase"] = "rewriting"
            write_text_file(spark, manifest_path, json.dumps(manifest, default=str))
            kept = manifest["kept"]
            size = partitions_per_commit or max(len(kept), 1)
            gathered = manifest.get("gathered", False)
            small = {"spark.sql.files.maxPartitionBytes": str(2 * STAGED_BLOCK)}
            reader = session_with(spark, small) if gathered else spark
            staged = reader.read.schema(spark.table(table).schema).parquet(stage)
            for i in range(0, len(kept), size):
                group = kept[i:i + size]
                rows = staged if len(group) == len(kept) else select_tuples(staged, group, partitions)
                overwrite_partitions(spark, table, rows, gathered)
                on_step(f"rewritten:{i // size}")
            on_step("rewritten")
            drop_partitions(spark, table, manifest["emptied"], partitions)
            on_step("dropped")
        manifest["phase"] = "committed"
        write_text_file(spark, manifest_path, json.dumps(manifest, default=str))
        if manifest["touched"]:
            run.remove(stage)
        if audit:
            audit.write(job, f"Rewrote {len(manifest['kept'])} partitions, dropped {len(manifest['emptied'])}",
                        root=root)
        if preview_order:
            _preview(spark, table, preview_order, "after", job)
        return spark.table(table)
    except Exception as exc:
        if audit:
            audit.exception(job, exc, root)
        raise
    finally:
        if audit:
            audit.flush()


def is_rewriting(spark: SparkSession, run: Run, job: str) -> bool:
    """Whether this job of the run stopped after it began to overwrite partitions."""
    return json.loads(read_text_file(spark, run.path("delete", job, "_manifest.json")) or "{}").get("phase") == "rewriting"


def _stage(spark, table, key_sets, keys, partitions, batch_col, stage, run) -> dict:
    tbl = spark.table(table)
    # Named partitions that exist, from the catalog (no scan), then a pruned scan of them.
    present = semi_join_tuples(table_partitions(spark, table), distinct_tuples(key_sets, partitions), partitions)
    named = select_tuples(tbl, present.collect(), partitions)
    matches = removal_matches(named, key_sets, keys, partitions, batch_col).persist()
    parts = removals_by_partition(matches, partitions)
    touched = [key for part, _, _ in parts for key in part]
    kept, gathered = [], False
    if touched:
        for i, (part, removed, hint) in enumerate(parts):
            survivors = surviving_rows(select_tuples(tbl, part, partitions), removed, keys, partitions, hint)
            survivors.write.mode("append" if i else "overwrite").option("compression", "zstd") \
                .option("parquet.block.size", STAGED_BLOCK).parquet(run.made(stage))
        staged = spark.read.schema(tbl.schema).parquet(stage)
        files = staged.groupBy(*[q(p) for p in partitions]).agg(F.countDistinct("_metadata.file_path")).collect()
        kept = [list(r)[:-1] for r in files]
        # A table's files hold one partition each. Survivors that were not shuffled lie like them, and each
        # partition's are in few staged files; else the overwrite has to bring them together.
        gathered = sum(r[-1] for r in files) <= 2 * (len(kept) + len(staged.inputFiles()))
    matches.unpersist()
    kept_set = {tuple(r) for r in kept}
    emptied = [r for r in touched if tuple(r) not in kept_set]
    return {"touched": touched, "kept": kept, "emptied": emptied, "gathered": gathered, "phase": "staged"}


# Reports that evaluate the rule without changing anything. They take the table as a DataFrame.

def dry_run(table: DataFrame, key_sets: DataFrame, keys: list[str], partitions: list[str],
            batch_col: str = "batch_id") -> DataFrame:
    """Every row the delete would remove (each copy), plus ``first_batch``: the least key set
    that alone removes it."""
    named = partition_filter(table, key_sets, partitions)
    firsts = first_removing_batch(removal_matches(named, key_sets, keys, partitions, batch_col), keys, partitions,
                                  batch_col)
    return removed_rows(named, firsts, keys, partitions)


def _counted(table: DataFrame, key_sets: DataFrame, keys: list[str], partitions: list[str],
             batch_col: str) -> DataFrame:
    """Per (key, partition) tuple of the named partitions: its table rows, and the first batch removing it if any.

    Rows are counted per tuple before the joins, so repeated rows and hot keys
    are combined map-side, and the table is aggregated once.
    """
    cols = match_columns(keys, partitions)
    counts = partition_filter(table, key_sets, partitions).groupBy(*[q(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("n"))
    firsts = first_removing_batch(removal_matches(counts, key_sets, keys, partitions, batch_col), keys, partitions,
                                  batch_col)
    right, names = renamed(firsts, [*cols, "first_batch"], "f")
    return counts.join(right, match_on(cols, names[:-1], [c in keys for c in cols]), "left").select(
        *[q(c) for c in cols], "n", F.col(names[-1]).alias("first_batch"))


def impact_report(table: DataFrame, key_sets: DataFrame, keys: list[str], partitions: list[str],
                  batch_col: str = "batch_id") -> DataFrame:
    """Per named partition tuple present in the table: rows before, deleted, after, emptied."""
    rows = F.sum("n").cast("bigint")
    deleted = F.coalesce(F.sum(F.when(F.col("first_batch").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint")
    return _counted(table, key_sets, keys, partitions, batch_col).groupBy(*[q(p) for p in partitions]).agg(
        rows.alias("rows_before"), deleted.alias("rows_deleted"), (rows - deleted).alias("rows_after"),
        (rows == deleted).alias("emptied"))


def sequential_report(table: DataFrame, key_sets: DataFrame, keys: list[str], partitions: list[str],
                      batch_col: str = "batch_id") -> DataFrame:
    """Key sets applied in ascending order: rows each newly removes and rows left after it."""
    from pyspark.sql.window import Window

    total = table.count()
    per_batch = (_counted(table, key_sets, keys, partitions, batch_col).where("first_batch IS NOT NULL")
                 .groupBy(F.col("first_batch").alias(batch_col)).agg(F.sum("n").alias("removed")))
    batches = key_sets.select(q(batch_col)).distinct()
    rows = batches.join(per_batch, batch_col, "left").select(
        q(batch_col), F.coalesce("removed", F.lit(0)).cast("bigint").alias("rows_deleted"))
    # One row per key set: the running total is a window over a handful of rows.
    w = Window.orderBy(q(batch_col)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(q(batch_col), "rows_deleted",
                       (F.lit(total) - F.sum("rows_deleted").over(w)).cast("bigint").alias("rows_left"))
