"""What a run really trained on, read from all checkpoints that it saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.functions import stage_key


def saved_from(checkpoints: DataFrame) -> DataFrame:
    """``run_id, saved_at, step, base``: each save, and the step whose checkpoint the training before it began from.

    Training goes on from the save before. Where the step didn't rise the run had
    returned to an older checkpoint, the last below that step.
    """
    saves = checkpoints.select("run_id", "saved_at", "step").distinct()
    order = Window.partitionBy("run_id").orderBy("saved_at", "step")
    saves = saves.withColumn("_last", F.lag("step").over(order))
    older = saves.select("run_id", F.col("saved_at").alias("_at"), F.col("step").alias("_older"))
    back = saves.where("step <= _last").select("run_id", "saved_at", "step").join(older, "run_id").where(
        "_at < saved_at and _older < step").groupBy("run_id", "saved_at", "step").agg(F.max("_older").alias("_back"))
    base = F.when(F.col("step") > F.col("_last"), F.col("_last")).otherwise(F.coalesce("_back", F.lit(0)))
    return saves.join(back, ["run_id", "saved_at", "step"], "left").select("run_id", "saved_at", "step", base.cast("long").alias("base"))


def uneven_ranges(stages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Ranges of positions in a stage's sample order that weren't trained on exactly once.

    ``run_id, stage_name, first_position, last_position, times_trained``: 0 for samples
    that were skipped, 2 or more for those repeated. ``stages`` has ``run_id, stage_name,
    stage_key, start_step, steps, G``. The samples behind a checkpoint are the last that
    its stage had consumed, ``G`` for each step since the checkpoint before. Nothing is
    said of samples after the largest consumed count. Saves without a usable count are
    passed over, so what was trained before them counts as skipped.
    """
    key = ["run_id", "stage_key"]
    consumed = checkpoints.select("run_id", "saved_at", "step", stage_key(F.col("stage_name")).alias("stage_key"),
                                  "consumed_train_samples").groupBy(*key, "saved_at", "step").agg(
        F.max("consumed_train_samples").alias("_end")).where("_end >= 0")
    low, high = F.greatest("base", F.col("start_step") - 1), F.least("step", F.col("start_step") + F.col("steps") - 1)
    trained = consumed.join(saved_from(checkpoints), ["run_id", "saved_at", "step"]).join(
        stages.select(*key, "start_step", "steps", "G"), key).select(
        *key, "_end", F.greatest(F.col("_end") - F.col("G") * F.greatest(high - low, F.lit(0)), F.lit(0)).alias("_start"))
    # How many ranges begin less how many end at a position tells how the count changes there.
    changes = trained.select(*key, F.inline(F.array(
        F.struct(F.col("_start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("change")))))
    changes = changes.groupBy(*key, "at").agg(F.sum("change").alias("change")).where("change != 0 or at = 0")
    order = Window.partitionBy(*key).orderBy("at")
    ranges = changes.select(*key, "at", F.lead("at").over(order).alias("_next"), F.sum("change").over(order).alias("times_trained"))
    return ranges.where("_next is not null and times_trained != 1").join(stages.select(*key, "stage_name"), key).select(
        "run_id", "stage_name", F.col("at").alias("first_position"), (F.col("_next") - 1).alias("last_position"), "times_trained")
