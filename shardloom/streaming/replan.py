"""Keep every run's training plan current as checkpoints stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardloom.sources.tables import CHECKPOINTS
from shardloom.sources.versioned import VersionedTable
from shardloom.streaming.common import run_available


def replan_stream(stream: DataFrame, view, plan_path: str, seen_path: str, checkpoint: str) -> VersionedTable:
    """Re-plan the runs each checkpoint batch touches; returns the plan table.

    ``view`` is a ``TrainingView`` over the run, stage and store tables;
    its checkpoints are replaced by the rows seen so far. The first batch
    plans every run. The plan commit precedes the commit of the seen rows,
    so a batch replayed after a failure recomputes the same plan.
    """
    from shardloom.jobs.training import PLAN_SCHEMA, plan_rows

    spark = stream.sparkSession
    seen = VersionedTable(spark, seen_path, CHECKPOINTS)
    plan = VersionedTable(spark, plan_path, PLAN_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if seen.last_batch is not None and batch_id <= seen.last_batch:
            return
        rows = seen.read().unionByName(batch.select(*CHECKPOINTS.fieldNames())).distinct()
        if plan.last_batch is None or batch_id > plan.last_batch:
            view.checkpoints = rows
            fresh = plan_rows(view).select(*PLAN_SCHEMA.fieldNames())
            if plan.version == 0:
                plan.commit(fresh, batch=batch_id)
            else:
                touched = batch.select("run_id").distinct()
                kept = plan.read().join(touched, "run_id", "left_anti")
                plan.commit(kept.unionByName(fresh.join(touched, "run_id", "left_semi")), batch=batch_id)
        seen.commit(rows, batch=batch_id)

    run_available(stream, handle, checkpoint, output_mode="append")
    return plan
