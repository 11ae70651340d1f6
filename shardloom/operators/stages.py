"""Runs, data stages and progress: validate them, size each stage and turn
sample orders into a per-rank, per-micro-batch schedule.

Every table here has one row per run, stage or checkpoint and stays small;
the only large tables are sample positions, produced by joining a stage
table with a sample order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.functions import stage_key, trimmed
from shardloom.operators.offsets import spread
from shardloom.operators.samples import GROUP, sample_order
from shardloom.session import write_scratch_table


def global_batch() -> F.Column:
    return (F.col("dp").cast("long") * F.col("micro_batch_size") * F.col("batch_accumulation_per_replica")).cast("long")


def plannable_runs(runs: DataFrame) -> DataFrame:
    """Runs whose shape allows a schedule (positive dp, batch sizes and length)."""
    return runs.where(
        (F.col("dp") >= 1) & (F.col("micro_batch_size") >= 1) & (F.col("batch_accumulation_per_replica") >= 1)
        & (F.col("sequence_length") >= 1) & (F.col("train_steps") >= 0)
    )


def run_config_problems(runs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Runs no loader could serve: ``run_id, config_name, reason`` (first reason)."""
    joined = runs.join(lengths, "store_id", "left")

    def bad_id(c):
        return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) >= F.col("vocab_size"))

    reason = (
        F.when((F.col("dp") < 1) | (F.col("micro_batch_size") < 1) | (F.col("batch_accumulation_per_replica") < 1),
               F.lit("bad_parallelism"))
        .when(F.col("sequence_length") < 1, F.lit("bad_length"))
        .when(F.col("train_steps") < 0, F.lit("bad_steps"))
        .when(bad_id("pad_token_id") | bad_id("bos_token_id") | bad_id("eos_token_id"), F.lit("bad_special_ids"))
        .when(F.col("T").isNull(), F.lit("unknown_store"))
        .when(F.col("T") < F.col("sequence_length").cast("long") + 1, F.lit("short_store"))
    )
    return joined.select("run_id", "config_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def stage_problems(runs: DataFrame, stages: DataFrame, known_stores: DataFrame) -> DataFrame:
    """Stage rows that make planning ambiguous: ``run_id, stage_name, start_training_step, reason``.

    First reason of: unknown_run, duplicate_stage (same trimmed,
    case-folded name twice in a run), bad_start (before step 1, after the
    run's last step, or shared with another stage), unknown_store (an
    override store with no rows at all).
    """
    s = stages.withColumn("_key", stage_key(F.col("stage_name")))
    by_name = Window.partitionBy("run_id", "_key")
    by_start = Window.partitionBy("run_id", "start_training_step")
    s = s.withColumn("_same_name", F.count(F.lit(1)).over(by_name)).withColumn(
        "_same_start", F.count(F.lit(1)).over(by_start))
    s = s.join(runs.select("run_id", "train_steps"), "run_id", "left").join(
        known_stores.select(F.col("store_id").alias("_known")).distinct(),
        F.col("store_id") == F.col("_known"), "left")
    reason = (
        F.when(F.col("train_steps").isNull(), F.lit("unknown_run"))
        .when(F.col("_same_name") > 1, F.lit("duplicate_stage"))
        .when((F.col("start_training_step") < 1) | (F.col("start_training_step") > F.col("train_steps"))
              | (F.col("_same_start") > 1), F.lit("bad_start"))
        .when(F.col("store_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_store"))
    )
    return s.select("run_id", "stage_name", "start_training_step", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def stage_table(runs: DataFrame, stages: DataFrame, problems: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Stages of runs without stage problems, with everything planning needs.

    ``run_id, stage_name (trimmed), stage_key, start_step, seed, store_id
    (override, else the run's), steps, dp, micro_batch_size,
    batch_accumulation_per_replica, G, sequence_length, train_steps`` and,
    with ``counts``, ``N``. A stage runs until the next stage's start; the
    last one until train_steps.
    """
    bad = problems.select("run_id").distinct()
    ok = stages.join(bad, "run_id", "left_anti")
    r = runs.select(
        "run_id", F.col("store_id").alias("_run_store"), "dp", "micro_batch_size",
        "batch_accumulation_per_replica", "sequence_length", "train_steps")
    s = ok.join(r, "run_id")
    w = Window.partitionBy("run_id").orderBy("start_training_step")
    nxt = F.lead("start_training_step", 1).over(w)
    out = s.select(
        "run_id",
        trimmed(F.col("stage_name")).alias("stage_name"),
        stage_key(F.col("stage_name")).alias("stage_key"),
        F.col("start_training_step").alias("start_step"),
        "seed",
        F.coalesce(F.col("store_id"), F.col("_run_store")).alias("store_id"),
        (F.coalesce(nxt, F.col("train_steps") + 1) - F.col("start_training_step")).alias("steps"),
        "dp", "micro_batch_size", "batch_accumulation_per_replica", global_batch().alias("G"),
        "sequence_length", "train_steps",
    )
    if counts is not None:
        out = out.join(counts.select("store_id", "sequence_length", "N"), ["store_id", "sequence_length"], "left")
        out = out.withColumn("N", F.coalesce(F.col("N"), F.lit(0)).cast("long"))
    return out


def latest_progress(stages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Each stage's resume state from the run's latest checkpoint.

    Adds ``checkpoint_step`` (the run's largest step), ``consumed``,
    ``remaining_steps`` and ``status`` (fresh, not_started, ok, missing,
    corrupt) to the stage table. Repeated checkpoint rows count once.
    """
    last = checkpoints.groupBy("run_id").agg(F.max("step").alias("checkpoint_step"))
    at = checkpoints.select(
        "run_id", "step", stage_key(F.col("stage_name")).alias("stage_key"), "consumed_train_samples"
    ).groupBy("run_id", "step", "stage_key").agg(
        F.max(F.when(F.col("consumed_train_samples") >= 0, F.col("consumed_train_samples"))).alias("_good"),
        F.lit(True).alias("_present"),
    )
    s = stages.join(last, "run_id", "left")
    s = s.join(at.withColumnRenamed("step", "checkpoint_step"), ["run_id", "checkpoint_step", "stage_key"], "left")
    ck = F.col("checkpoint_step")
    status = (
        F.when(ck.isNull(), F.lit("fresh"))
        .when(F.col("start_step") > ck, F.lit("not_started"))
        .when(F.col("_present").isNull(), F.lit("missing"))
        .when(F.col("_good").isNull(), F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )
    done = F.least(F.greatest(ck - F.col("start_step") + 1, F.lit(0)), F.col("steps"))
    return s.select(
        *stages.columns, ck.alias("checkpoint_step"),
        F.when(status.isin("fresh", "not_started"), F.lit(0).cast("long"))
        .when(status == "ok", F.col("_good")).alias("consumed"),
        F.when(ck.isNull(), F.col("steps")).otherwise(F.col("steps") - done).cast("long").alias("remaining_steps"),
        status.alias("status"),
    )


def fresh_progress(stages: DataFrame) -> DataFrame:
    """Stage table as if nothing had been consumed: consumed 0, all steps remaining."""
    return stages.select("*", F.lit(None).cast("long").alias("checkpoint_step"), F.lit(0).cast("long").alias("consumed"),
                         F.col("steps").cast("long").alias("remaining_steps"), F.lit("fresh").alias("status"))


def runs_with_errors(progress: DataFrame) -> DataFrame:
    return progress.where(F.col("status").isin("missing", "corrupt")).select("run_id").distinct()


def serve_bounds(progress: DataFrame, skip_consumed: bool = True) -> DataFrame:
    """Per stage: ``M = min(G*R + c, N)`` positions and the first one served.

    Runs with a missing or corrupt stage, or a shape that allows no schedule, are
    left out entirely.
    """
    ok = plannable_runs(progress).join(runs_with_errors(progress), "run_id", "left_anti")
    c = F.coalesce(F.col("consumed"), F.lit(0))
    m = F.least(F.col("G") * F.col("remaining_steps") + c, F.col("N"))
    return ok.select("*", m.cast("long").alias("M"),
                     (c if skip_consumed else F.lit(0)).cast("long").alias("first_position"))


def stage_positions(bounds: DataFrame, order: str = "exact") -> DataFrame:
    """Join stages to their sample order: one row per stage position p < M.

    Keeps the stage columns and adds ``position`` and ``sample_id``. Each
    (store, L, seed) order is computed once, up to the largest M of its
    stages. The stages, a small table, go to the orders, which stay where
    they are.
    """
    need = write_scratch_table(bounds.where(F.col("M") > 0), "stage-bounds")  # small, and read twice
    groups = need.groupBy(*GROUP).agg(F.max("N").alias("N"), F.max("M").alias("limit"))
    return sample_order(groups, order).join(F.broadcast(need), GROUP).where(F.col("position") < F.col("M"))


def repeated_positions(runs: DataFrame, order: str = "exact", passes: int = 1 << 16) -> DataFrame:
    """The positions 0 to M - 1 of each run, whose order starts again after N samples.

    ``run_id, position, sample_id, pass_no``. A sample of the order becomes its
    positions in up to ``passes`` passes at once, so only the order is moved.
    """
    need = write_scratch_table(runs.where((F.col("N") > 0) & (F.col("M") > 0)), "run-bounds")
    groups = need.groupBy(*GROUP).agg(F.max("N").alias("N"), F.max(F.least("M", "N")).alias("limit"))
    last = lambda slot: F.floor((F.col("M") - 1 - slot) / F.col("N"))
    blocks = need.select("run_id", *GROUP, "N", "M", F.explode(F.sequence(F.lit(0).cast("long"), last(F.lit(0)), F.lit(passes).cast("long"))).alias("_from"))
    rows = sample_order(groups, order).withColumnRenamed("position", "_slot").join(F.broadcast(blocks), GROUP).where(
        F.col("_slot") + F.col("_from") * F.col("N") < F.col("M"))
    numbers = F.sequence("_from", F.least(F.col("_from") + passes - 1, last(F.col("_slot"))))
    return spread(rows, "run_id", "_slot", "_from").select(
        "run_id", "N", "_slot", "sample_id", F.explode(numbers).alias("pass_no")).select(
        "run_id", (F.col("_slot") + F.col("pass_no") * F.col("N")).alias("position"), "sample_id", "pass_no")


def schedule(positions: DataFrame) -> DataFrame:
    """Rank, micro-batch, slot and step of each position; drops the remainders.

    rank = p mod dp, local = p div dp, kept while local < M div dp;
    micro_batch = local div mbs, slot = local mod mbs, kept while local <
    ((M div dp) div mbs) * mbs; step = start_step + micro_batch div acc.
    """
    p, dp, mbs = F.col("position"), F.col("dp").cast("long"), F.col("micro_batch_size").cast("long")
    local = F.floor(p / dp).cast("long")
    per_rank = F.floor(F.col("M") / dp).cast("long")
    full = F.floor(per_rank / mbs).cast("long") * mbs
    out = positions.select(
        "*", F.pmod(p, dp).cast("int").alias("rank"), local.alias("local"),
    ).where(F.col("local") < full)
    mb = F.floor(F.col("local") / mbs).cast("long")
    return out.select(
        "*", mb.alias("micro_batch"), F.pmod(F.col("local"), mbs).cast("int").alias("slot"),
        (F.col("start_step") + F.floor(mb / F.col("batch_accumulation_per_replica"))).cast("long").alias("step"),
    )
