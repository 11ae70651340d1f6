"""Training-data jobs: sample orders, caps, rank and micro-batch schedules,
data stages, resume state and the reports built on them.

Schedules are planned on sample ids; tokens are joined only where a job
outputs them (collation, materialized batches). The default order is the
exact legacy NumPy permutation with seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.functions import ids_md5, is_shard_file, stage_key
from shardloom.jobs.stores import StoreView
from shardloom.operators import stages as st
from shardloom.operators.audits import vocab_range_audit
from shardloom.operators.passes import full_run_places, with_samples
from shardloom.operators.samples import collated_samples, sample_counts, sample_order, sample_pieces
from shardloom.session import new_scratch_dir, write_quarantine, write_scratch_table
from shardloom.sources.tables import read_table

SEED = 42
ORDER = "exact"


class TrainingView(StoreView):
    """Runs, stages and checkpoints of a folder, with store lengths and sample counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.runs = read_table(spark, folder, "train_runs")
        self.stages = read_table(spark, folder, "data_stages")
        self.checkpoints = read_table(spark, folder, "checkpoints")

    def counts(self) -> DataFrame:
        """N for every (store, L) any run or stage override can read."""
        run_pairs = self.runs.select("store_id", "sequence_length")
        stage_pairs = self.stages.where(F.col("store_id").isNotNull()).join(
            self.runs.select("run_id", "sequence_length"), "run_id").select("store_id", "sequence_length")
        return sample_counts(run_pairs.union(stage_pairs).distinct(), self.lengths)

    def problems(self) -> DataFrame:
        stores = self.raw.where(is_shard_file(F.col("file_name"))).select("store_id")
        return st.stage_problems(self.runs, self.stages, stores)

    def stage_table(self) -> DataFrame:
        return st.stage_table(self.runs, self.stages, self.problems(), self.counts())

    def progress(self) -> DataFrame:
        return st.latest_progress(self.stage_table(), self.checkpoints)

    def run_bounds(self, seed: int = SEED, capped: bool = True) -> DataFrame:
        """Each run as one fresh stage on its own store: positions M = min(G*train_steps, N)."""
        runs = st.plannable_runs(self.runs).join(self.counts(), ["store_id", "sequence_length"], "left")
        g = st.global_batch()
        m = g * F.col("train_steps")
        n = F.coalesce(F.col("N"), F.lit(0)).cast("long")
        return runs.select(
            "run_id", F.lit("").alias("stage_key"), "store_id", "sequence_length",
            F.lit(seed).cast("long").alias("seed"), n.alias("N"),
            (F.least(m, n) if capped else m).cast("long").alias("M"),
            "dp", "micro_batch_size", "batch_accumulation_per_replica", g.alias("G"),
            F.lit(1).cast("long").alias("start_step"), F.lit(0).cast("long").alias("first_position"),
        )


def _store_orders(spark: SparkSession, folder: str, order: str) -> DataFrame:
    v = TrainingView(spark, folder)
    pairs = v.runs.select("store_id", "sequence_length").distinct()
    groups = sample_counts(pairs, v.lengths).select(
        "store_id", "sequence_length", F.lit(SEED).cast("long").alias("seed"), "N", F.col("N").alias("limit"))
    return sample_order(groups, order).select("store_id", "sequence_length", "position", "sample_id")


def shuffle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The exact seeded sample order of every (store, sequence length) the runs use."""
    return _store_orders(spark, folder, "exact")


def shuffle_samples_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The partition-independent hash order of every (store, sequence length) the runs use."""
    return _store_orders(spark, folder, "hash")


def _run_positions(v: TrainingView) -> DataFrame:
    return st.stage_positions(v.run_bounds(), ORDER)


def limit_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's shuffled order capped at G * train_steps, silently limited to N."""
    return _run_positions(TrainingView(spark, folder)).select("run_id", "position", "sample_id")


def cycle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """As many positions as a run asks for, repeating the order when N is too small."""
    return st.repeated_positions(TrainingView(spark, folder).run_bounds(capped=False), ORDER)


def rank_split(spark: SparkSession, folder: str) -> DataFrame:
    """Capped positions dealt round-robin to data-parallel ranks, remainder dropped."""
    pos = _run_positions(TrainingView(spark, folder))
    dp = F.col("dp").cast("long")
    local = F.floor(F.col("position") / dp).cast("long")
    return pos.where(local < F.floor(F.col("M") / dp)).select(
        "run_id", "position", "sample_id", F.pmod(F.col("position"), dp).cast("int").alias("rank"),
        local.alias("local"))


def _run_schedule(v: TrainingView) -> DataFrame:
    return st.schedule(_run_positions(v))


def micro_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each rank's samples in full micro-batches, with the step they belong to."""
    s = _run_schedule(TrainingView(spark, folder))
    return s.select("run_id", "rank", "step", "micro_batch", "slot", "sample_id")


def clm_collate(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs and next-token labels of every scheduled sample (digests, first and last ids)."""
    v = TrainingView(spark, folder)
    s = _run_schedule(v)
    wanted = s.select("store_id", "sequence_length", "sample_id").distinct()
    samples = collated_samples(sample_pieces(v.positions, v.counts()), wanted)
    joined = s.join(samples, ["store_id", "sequence_length", "sample_id"])
    return joined.select("run_id", "rank", "micro_batch", "slot", "step", "sample_id", "input_md5", "label_md5",
                         "first_input", "last_label")


def stage_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Stage rows that would make planning ambiguous, with the first reason, written to their own table."""
    return write_quarantine(TrainingView(spark, folder).problems(), "stages", quarantine)


def latest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed samples and remaining steps per stage from the latest checkpoint."""
    p = TrainingView(spark, folder).progress()
    return p.select("run_id", "stage_name", "checkpoint_step", "consumed", "remaining_steps", "status")


def _stage_rows(v: TrainingView, bounds: DataFrame) -> DataFrame:
    pos = st.stage_positions(bounds, ORDER).where(F.col("position") >= F.col("first_position"))
    return pos.withColumn("step", (F.col("start_step") + F.floor(F.col("position") / F.col("G"))).cast("long"))


def _fresh_stage_rows(v: TrainingView) -> DataFrame:
    return _stage_rows(v, st.serve_bounds(st.fresh_progress(v.stage_table())))


def stage_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each stage's own sample sequence from position zero, sized by its steps."""
    rows = _fresh_stage_rows(TrainingView(spark, folder))
    return rows.select("run_id", "stage_name", "position", "sample_id", "step")


def resume_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The positions each stage still has to serve after its consumed count."""
    v = TrainingView(spark, folder)
    rows = _stage_rows(v, st.serve_bounds(v.progress(), skip_consumed=True))
    return rows.select("run_id", "stage_name", "position", "sample_id", "step")


def consumption_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and tokens consumed per run, stage and store."""
    p = TrainingView(spark, folder).progress().where(F.col("status").isin("ok", "fresh", "not_started"))
    return p.select("run_id", "stage_name", "store_id", F.col("consumed").alias("consumed_samples"),
                    (F.col("consumed") * F.col("sequence_length")).cast("long").alias("consumed_tokens"))


PLAN_SCHEMA = T.StructType([
    T.StructField("stage_name", T.StringType()), T.StructField("step", T.LongType()),
    T.StructField("rank", T.IntegerType()), T.StructField("micro_batch", T.LongType()),
    T.StructField("slot", T.IntegerType()), T.StructField("position", T.LongType()),
    T.StructField("sample_id", T.LongType()), T.StructField("store_id", T.LongType()),
    T.StructField("sequence_length", T.IntegerType()), T.StructField("run_id", T.LongType()),
])


def plan_rows(v: TrainingView, order: str = ORDER) -> DataFrame:
    """The resumable plan: one row per position still to serve, with rank, micro-batch and step."""
    bounds = st.serve_bounds(v.progress(), skip_consumed=True)
    sched = st.schedule(st.stage_positions(bounds, order))
    return sched.where(F.col("position") >= F.col("first_position"))


def write_plan(plan: DataFrame, path: str) -> DataFrame:
    """Write the plan table partitioned by run and read it back."""
    plan.select(*[f.name for f in PLAN_SCHEMA.fields]).write.partitionBy("run_id").parquet(path)
    return plan.sparkSession.read.schema(PLAN_SCHEMA).parquet(path)


def plan_training_batches(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write which sample every rank trains on in each micro-batch and step.

    Rejected stage rows go to a quarantine table and their runs are not
    planned; runs with missing or corrupt progress are not planned either.
    """
    v = TrainingView(spark, folder)
    write_quarantine(v.problems(), "stages")
    path = output or new_scratch_dir(spark, "plan")
    plan = write_plan(plan_rows(v), path)
    return plan.select("run_id", "stage_name", "step", "rank", "micro_batch", "slot", "position", "sample_id")


def full_run_steps(v: TrainingView, first_step: int | None = None, last_step: int | None = None) -> DataFrame:
    """What runs are served from ``first_step`` to ``last_step`` if they start again from fresh, pass after pass."""
    places = with_samples(full_run_places(v.stage_table(), first_step, last_step))
    return st.schedule(places).select(
        "run_id", "stage_name", "position", "step", "rank", "micro_batch", "slot", "store_id", "pass_no", "sample_id")


def launch_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Which runs can train, what stops the others, and how many steps their stores cannot feed.

    Asked before a launch or a restart. ``problems`` names the checks that a run
    fails; the counts are null where such a problem leaves no schedule to count.
    """
    v = TrainingView(spark, folder)
    progress = write_scratch_table(v.progress(), "progress")
    left = F.greatest(F.col("N") - F.col("consumed"), F.lit(0))
    unfed = F.greatest(F.col("remaining_steps") - F.floor(left / F.greatest("G", F.lit(1))), F.lit(0))
    counted = progress.groupBy("run_id").agg(
        F.sum("remaining_steps").cast("long").alias("remaining_steps"), F.sum(unfed).cast("long").alias("unfed_steps"))
    found = {
        "config": st.run_config_problems(v.runs, v.lengths),
        "no_stage": v.runs.join(v.stages, "run_id", "left_anti"),
        "progress": st.runs_with_errors(progress),
        "stages": v.problems(),
        "vocabulary": vocab_range_audit(v.runs, v.chunks, v.manifests()).where("not ok"),
    }
    rows = None
    for problem, runs in found.items():
        named = runs.select("run_id", F.lit(problem).alias("problem"))
        rows = named if rows is None else rows.unionByName(named)
    lists = rows.groupBy("run_id").agg(F.array_sort(F.collect_set("problem")).alias("problems"))
    problems = F.coalesce("problems", F.array().cast("array<string>"))
    schedulable = F.size(F.array_remove(problems, "vocabulary")) == 0
    return v.runs.select("run_id").join(lists, "run_id", "left").join(counted, "run_id", "left").select(
        "run_id", (F.size(problems) == 0).alias("ready"), problems.alias("problems"),
        *(F.when(schedulable, F.col(c)).alias(c) for c in ("remaining_steps", "unfed_steps")))


def roll_back_runs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Return each run to the checkpoint before its latest and plan the rest without the data served since.

    For runs whose loss diverged: the model goes back, the sample order does not,
    so the data that came before the divergence is not served again. Runs with
    missing or corrupt progress go to a quarantine table.
    """
    v = TrainingView(spark, folder)
    progress = write_scratch_table(v.progress(), "progress")
    write_quarantine(progress.where(F.col("status").isin("missing", "corrupt")).select("run_id", "stage_name", "status"), "progress")
    steps = v.checkpoints.groupBy("run_id").agg(F.array_sort(F.collect_set("step")).alias("_steps"))
    back = F.coalesce(F.try_element_at("_steps", F.lit(-2)), F.lit(0))
    first = F.greatest(F.col("start_step"), back + 1)
    bounds = st.serve_bounds(progress.join(steps, "run_id").withColumn("_first", first).withColumn(
        "remaining_steps", F.greatest(F.col("start_step") + F.col("steps") - F.col("_first"), F.lit(0))).drop("_steps"))
    rows = st.stage_positions(bounds, ORDER).where(F.col("position") >= F.col("first_position")).select(
        "run_id", "stage_name", "position", "sample_id",
        (F.col("_first") + F.floor((F.col("position") - F.col("first_position")) / F.col("G"))).cast("long").alias("step"))
    path = output or new_scratch_dir(spark, "rolled-back")
    rows.repartitionByRange("run_id", "position").write.partitionBy("run_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def plan_full_runs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Plan every run to its last step on stores too small for one pass.

    Each pass over a store serves all its samples in a new order, so that no step
    goes unfed and no sample is served much more often than another.
    """
    plan = full_run_steps(TrainingView(spark, folder))
    path = output or new_scratch_dir(spark, "full-plan")
    plan.repartitionByRange("run_id", "position").write.partitionBy("run_id").parquet(path)
    return spark.read.schema(plan.schema).parquet(path).select(*plan.columns)


def write_batches(batches: DataFrame, path: str) -> None:
    """Write batches partitioned by run, rank and step.

    Run and rank are folders (one per data-parallel rank, so a trainer rank
    reads only its own); steps are range-partitioned and sorted inside a
    rank's files, so a reader streams them in step order and prunes by
    Parquet statistics. A folder per step would create steps x ranks tiny
    files per run.
    """
    ordered = batches.repartitionByRange("run_id", "rank", "step").sortWithinPartitions(
        "run_id", "rank", "step", "micro_batch", "slot")
    ordered.write.partitionBy("run_id", "rank").parquet(path)


def plan_training_batches_hash(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The resumable plan with the partition-independent hash order.

    Identical rules to ``plan_training_batches``; only the sample order
    differs. No step of it holds a whole permutation in one task, so it is
    the plan to use when a store holds billions of samples.
    """
    v = TrainingView(spark, folder)
    path = output or new_scratch_dir(spark, "plan-hash")
    plan = write_plan(plan_rows(v, "hash"), path)
    return plan.select("run_id", "stage_name", "step", "rank", "micro_batch", "slot", "position", "sample_id")


def rank_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Where each rank resumes: ``run_id, stage_name, rank, first_position, first_step, remaining_samples``.

    From the resumable plan: the first position and step each rank of each
    stage serves after the latest checkpoint, and how many samples it still
    has to serve. This is what a restarted trainer hands to every rank.
    """
    plan = plan_rows(TrainingView(spark, folder))
    return plan.groupBy("run_id", "stage_name", "rank").agg(
        F.min("position").alias("first_position"), F.min("step").alias("first_step"),
        F.count(F.lit(1)).cast("long").alias("remaining_samples"))


def materialize_batches(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fill the plan with tokens: inputs and labels per rank, micro-batch and step.

    The batches are written with ``write_batches``; the files hold the ids as
    ``input_ids`` and ``label_ids``. The returned rows show digests of them.
    """
    v = TrainingView(spark, folder)
    plan = write_plan(plan_rows(v), new_scratch_dir(spark, "plan"))
    wanted = plan.select("store_id", "sequence_length", "sample_id").distinct()
    samples = collated_samples(sample_pieces(v.positions, v.counts()), wanted)
    batches = plan.join(samples, ["store_id", "sequence_length", "sample_id"]).select(
        "run_id", "stage_name", "step", "rank", "micro_batch", "slot", "sample_id", "input_ids", "label_ids")
    path = output or new_scratch_dir(spark, "batches")
    write_batches(batches, path)
    out = spark.read.schema(batches.schema).parquet(path)
    return out.select("run_id", "stage_name", "step", "rank", "micro_batch", "slot", "sample_id",
                      ids_md5(F.col("input_ids")).alias("input_md5"), ids_md5(F.col("label_ids")).alias("label_md5"))


def step_one_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens each rank trains on at the first step of every run, from a fresh start."""
    v = TrainingView(spark, folder)
    table = v.stage_table()
    first = Window.partitionBy("run_id").orderBy("start_step")
    firsts = table.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")
    bounds = st.serve_bounds(st.fresh_progress(firsts))
    sched = st.schedule(st.stage_positions(bounds, ORDER)).where(F.col("step") == F.col("start_step"))
    wanted = sched.select("store_id", "sequence_length", "sample_id").distinct()
    samples = collated_samples(sample_pieces(v.positions, v.counts()), wanted)
    return sched.join(samples, ["store_id", "sequence_length", "sample_id"]).select(
        "run_id", "rank", "micro_batch", "slot", "position", "sample_id", "input_md5", "label_md5")


def dropped_samples_report(spark: SparkSession, folder: str) -> DataFrame:
    """Samples lost per stage to the capacity cap, the rank split and partial micro-batches."""
    t = st.plannable_runs(TrainingView(spark, folder).stage_table())
    req = (F.col("G") * F.col("steps")).cast("long")
    m = F.least(req, F.col("N"))
    dp, mbs = F.col("dp").cast("long"), F.col("micro_batch_size").cast("long")
    t = t.select("run_id", "stage_name", req.alias("requested"), m.alias("M"), dp.alias("dp"), mbs.alias("mbs"))
    rank_drop = F.pmod(F.col("M"), F.col("dp"))
    batch_drop = F.col("dp") * F.pmod(F.floor(F.col("M") / F.col("dp")), F.col("mbs"))
    return t.select(
        "run_id", "stage_name", "requested",
        (F.col("M") - rank_drop - batch_drop).cast("long").alias("served"),
        (F.col("requested") - F.col("M")).cast("long").alias("capped"),
        rank_drop.cast("long").alias("rank_drop"), batch_drop.cast("long").alias("batch_drop"),
    )


def rank_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every rank of every stage gets the same samples per step in the plan."""
    v = TrainingView(spark, folder)
    plan = plan_rows(v)
    per_step = plan.groupBy("run_id", "stage_name", "rank", "step").agg(
        F.count(F.lit(1)).alias("rows"), F.first("sequence_length").alias("L"))
    per_rank = per_step.groupBy("run_id", "stage_name", "rank").agg(
        F.sum("rows").cast("long").alias("samples"), F.count(F.lit(1)).cast("long").alias("steps"),
        (F.min("rows") == F.max("rows")).alias("_even"), F.first("L").alias("L"))
    stage = Window.partitionBy("run_id", "stage_name")
    even_ranks = F.min("samples").over(stage) == F.max("samples").over(stage)
    all_even = F.min(F.col("_even").cast("int")).over(stage) == 1
    return per_rank.select(
        "run_id", "stage_name", "rank", "samples", (F.col("samples") * F.col("L")).cast("long").alias("tokens"),
        "steps", (even_ranks & all_even).alias("balanced"))


def sample_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored sample is served to a run across its stages."""
    rows = _fresh_stage_rows(TrainingView(spark, folder))
    return rows.groupBy("run_id", "store_id", "sample_id").agg(
        F.count(F.lit(1)).cast("long").alias("times_served"),
        F.countDistinct("stage_key").cast("long").alias("stages"))


def epoch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the store each stage serves and how much an earlier stage already served."""
    v = TrainingView(spark, folder)
    rows = _fresh_stage_rows(v)
    served_by = Window.partitionBy("run_id", "store_id", "sample_id")
    rows = rows.withColumn("_first", F.min("start_step").over(served_by))
    per = rows.groupBy("run_id", "stage_name").agg(
        F.count(F.lit(1)).cast("long").alias("samples_served"),
        F.count(F.when(F.col("_first") < F.col("start_step"), 1)).cast("long").alias("repeated_in_run"))
    table = v.stage_table().select("run_id", "stage_name", F.col("N").alias("samples_available"))
    out = table.join(per, ["run_id", "stage_name"], "left")
    served = F.coalesce(F.col("samples_served"), F.lit(0)).cast("long")
    return out.select(
        "run_id", "stage_name", served.alias("samples_served"), "samples_available",
        F.when(F.col("samples_available") > 0, served / F.col("samples_available")).alias("coverage"),
        F.coalesce(F.col("repeated_in_run"), F.lit(0)).cast("long").alias("repeated_in_run"))


def stage_plan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each stage's step range, seed, store and samples needed against available."""
    t = TrainingView(spark, folder).stage_table()
    needed = (F.col("G") * F.col("steps")).cast("long")
    return t.select(
        "run_id", "stage_name", F.col("start_step"),
        (F.col("start_step") + F.col("steps") - 1).cast("long").alias("end_step"),
        F.col("steps").cast("long").alias("steps"), "seed", "store_id", needed.alias("samples_needed"),
        F.col("N").alias("samples_available"), F.least(needed, F.col("N")).alias("samples_planned"))


def checkpoint_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Checkpoint rows a restart must not rely on, with the first reason and their copies (written to their own table)."""
    v = TrainingView(spark, folder)
    rows = v.checkpoints.groupBy("run_id", "step", "stage_name", "consumed_train_samples", "saved_at").agg(
        F.count(F.lit(1)).cast("long").alias("copies"))
    rows = rows.withColumn("stage_key", stage_key(F.col("stage_name")))
    runs = v.runs.select("run_id", F.lit(True).alias("_run"))
    table = v.stage_table().select("run_id", "stage_key", "start_step", "steps", "G")
    j = rows.join(runs, "run_id", "left").join(table, ["run_id", "stage_key"], "left")
    c = F.col("consumed_train_samples")
    expected = F.col("G") * F.least(F.col("step") - F.col("start_step") + 1, F.col("steps"))
    reason = (
        F.when(F.col("_run").isNull(), F.lit("unknown_run"))
        .when(F.col("start_step").isNull(), F.lit("unknown_stage"))
        .when(c.isNull(), F.lit("null_count"))
        .when(c < 0, F.lit("negative_count"))
        .when(F.col("step") < F.col("start_step"), F.lit("not_started"))
        .when(c != expected, F.lit("inconsistent"))
    )
    bad = j.select("run_id", "step", "stage_name", "consumed_train_samples", reason.alias("reason"),
                   "copies").where(F.col("reason").isNotNull())
    return write_quarantine(bad, "checkpoints", quarantine)


def training_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Steps and tokens per second between consecutive checkpoints of each run."""
    v = TrainingView(spark, folder)
    steps = v.checkpoints.groupBy("run_id", "step").agg(F.max("saved_at").alias("t"))
    runs = v.runs.select("run_id", st.global_batch().alias("G"), F.col("sequence_length").cast("long").alias("L"))
    w = Window.partitionBy("run_id").orderBy("step")
    s = steps.join(runs, "run_id").select(
        "*", F.lag("step").over(w).alias("prev_step"), F.lag("t").over(w).alias("prev_t"))
    s = s.where(F.col("prev_step").isNotNull())
    elapsed = (F.unix_micros("t") - F.unix_micros("prev_t")) / F.lit(1e6)
    tokens = ((F.col("step") - F.col("prev_step")) * F.col("G") * F.col("L")).cast("long")
    return s.select("run_id", "step", "prev_step", elapsed.alias("elapsed_seconds"), tokens.alias("tokens"),
                    F.when(elapsed > 0, tokens / elapsed).alias("tokens_per_second"))


# Plain-SQL statements of the run, stage and progress results (tests compare the jobs with them).
_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

STAGE_VALIDATION_SQL = f"""
WITH s AS (
  SELECT d.run_id, d.stage_name, d.start_training_step, d.store_id, r.train_steps,
         count(*) OVER (PARTITION BY d.run_id, {_KEY.format(c='d.stage_name')}) AS same_name,
         count(*) OVER (PARTITION BY d.run_id, d.start_training_step) AS same_start
  FROM data_stages d LEFT JOIN train_runs r USING (run_id)
),
v AS (
  SELECT run_id, stage_name, start_training_step,
         CASE WHEN train_steps IS NULL THEN 'unknown_run'
              WHEN same_name > 1 THEN 'duplicate_stage'
              WHEN start_training_step < 1 OR start_training_step > train_steps OR same_start > 1 THEN 'bad_start'
              WHEN store_id IS NOT NULL AND store_id NOT IN (
                SELECT store_id FROM shard_chunks WHERE regexp_full_match(file_name, '[A-Za-z0-9_]+_[0-9]+\\.npy'))
                THEN 'unknown_store' END AS reason
  FROM s
)
SELECT * FROM v WHERE reason IS NOT NULL
"""

_LENGTHS = """
SELECT store_id, sum(n) AS T FROM (
  SELECT store_id, file_name, chunk_no, max(len(ids)) AS n FROM shard_chunks
  WHERE regexp_full_match(file_name, '[A-Za-z0-9_]+_[0-9]+\\.npy') GROUP BY ALL) GROUP BY store_id
"""

_STAGES = f"""
WITH problems AS ({STAGE_VALIDATION_SQL}),
lengths AS ({_LENGTHS}),
t AS (
  SELECT d.run_id, {_TRIM.format(c='d.stage_name')} AS stage_name, {_KEY.format(c='d.stage_name')} AS k,
         d.start_training_step AS start_step, d.seed, coalesce(d.store_id, r.store_id) AS store_id,
         coalesce(lead(d.start_training_step) OVER (PARTITION BY d.run_id ORDER BY d.start_training_step),
                  r.train_steps + 1) - d.start_training_step AS steps,
         r.dp, r.micro_batch_size AS mbs, r.batch_accumulation_per_replica AS acc,
         r.dp::BIGINT * r.micro_batch_size * r.batch_accumulation_per_replica AS g, r.sequence_length AS l
  FROM data_stages d JOIN train_runs r USING (run_id)
  WHERE d.run_id NOT IN (SELECT run_id FROM problems)
)
SELECT t.*, CASE WHEN t.l >= 0 THEN coalesce(lengths.T, 0) // (t.l + 1) ELSE 0 END AS n
FROM t LEFT JOIN lengths USING (store_id)
"""
_PLANNED_STAGES = f"SELECT * FROM ({_STAGES}) WHERE dp >= 1 AND mbs >= 1 AND acc >= 1 AND l >= 1"

STAGE_PLAN_SUMMARY_SQL = f"""
SELECT run_id, stage_name, start_step, start_step + steps - 1 AS end_step, steps, seed, store_id,
       g * steps AS samples_needed, n AS samples_available, least(g * steps, n) AS samples_planned
FROM ({_STAGES})
"""

DROPPED_SAMPLES_REPORT_SQL = f"""
WITH m AS (SELECT run_id, stage_name, g * steps AS requested, least(g * steps, n) AS m, dp, mbs FROM ({_PLANNED_STAGES}))
SELECT run_id, stage_name, requested, m - m % dp - dp * ((m // dp) % mbs) AS served, requested - m AS capped,
       m % dp AS rank_drop, dp * ((m // dp) % mbs) AS batch_drop
FROM m
"""

_PROGRESS = f"""
WITH t AS ({_STAGES}),
last AS (SELECT run_id, max(step) AS s FROM checkpoints GROUP BY run_id),
ckpt AS (
  SELECT run_id, step, {_KEY.format(c='stage_name')} AS k,
         max(CASE WHEN consumed_train_samples >= 0 THEN consumed_train_samples END) AS good
  FROM checkpoints GROUP BY ALL
)
SELECT t.run_id, t.stage_name, t.store_id, t.l, last.s AS checkpoint_step,
       CASE WHEN last.s IS NULL OR t.start_step > last.s THEN 0 WHEN ckpt.k IS NULL THEN NULL ELSE ckpt.good END AS consumed,
       CASE WHEN last.s IS NULL THEN t.steps
            ELSE t.steps - least(greatest(last.s - t.start_step + 1, 0), t.steps) END AS remaining_steps,
       CASE WHEN last.s IS NULL THEN 'fresh' WHEN t.start_step > last.s THEN 'not_started'
            WHEN ckpt.k IS NULL THEN 'missing' WHEN ckpt.good IS NULL THEN 'corrupt' ELSE 'ok' END AS status
FROM t LEFT JOIN last USING (run_id) LEFT JOIN ckpt ON ckpt.run_id = t.run_id AND ckpt.step = last.s AND ckpt.k = t.k
"""

LATEST_PROGRESS_SQL = f"""
SELECT run_id, stage_name, checkpoint_step, consumed, remaining_steps, status FROM ({_PROGRESS})
"""

CONSUMPTION_STATS_SQL = f"""
SELECT run_id, stage_name, store_id, consumed AS consumed_samples, consumed * l AS consumed_tokens
FROM ({_PROGRESS}) WHERE status IN ('ok', 'fresh', 'not_started')
"""

CHECKPOINT_VALIDATION_SQL = f"""
WITH t AS ({_STAGES}),
c AS (SELECT run_id, step, stage_name, consumed_train_samples, saved_at, count(*) AS copies FROM checkpoints GROUP BY ALL),
v AS (
  SELECT c.run_id, c.step, c.stage_name, c.consumed_train_samples,
         CASE WHEN r.run_id IS NULL THEN 'unknown_run'
              WHEN t.start_step IS NULL THEN 'unknown_stage'
              WHEN c.consumed_train_samples IS NULL THEN 'null_count'
              WHEN c.consumed_train_samples < 0 THEN 'negative_count'
              WHEN c.step < t.start_step THEN 'not_started'
              WHEN c.consumed_train_samples <> t.g * least(c.step - t.start_step + 1, t.steps) THEN 'inconsistent'
         END AS reason, c.copies
  FROM c LEFT JOIN train_runs r USING (run_id)
  LEFT JOIN t ON t.run_id = c.run_id AND t.k = {_KEY.format(c='c.stage_name')}
)
SELECT * FROM v WHERE reason IS NOT NULL
"""

TRAINING_THROUGHPUT_SQL = """
WITH s AS (SELECT run_id, step, max(saved_at) AS t FROM checkpoints GROUP BY ALL),
j AS (
  SELECT s.run_id, s.step, s.t, r.dp::BIGINT * r.micro_batch_size * r.batch_accumulation_per_replica AS g,
         r.sequence_length AS l,
         lag(s.step) OVER (PARTITION BY s.run_id ORDER BY s.step) AS prev_step,
         lag(s.t) OVER (PARTITION BY s.run_id ORDER BY s.step) AS prev_t
  FROM s JOIN train_runs r USING (run_id)
),
k AS (
  SELECT run_id, step, prev_step, (epoch_us(t) - epoch_us(prev_t)) / 1e6 AS elapsed_seconds,
         (step - prev_step) * g * l AS tokens
  FROM j WHERE prev_step IS NOT NULL
)
SELECT *, CASE WHEN elapsed_seconds > 0 THEN tokens / elapsed_seconds END AS tokens_per_second FROM k
"""

RUN_CONFIG_VALIDATION_SQL = f"""
WITH l AS ({_LENGTHS}),
v AS (
  SELECT r.run_id, r.config_name,
         CASE WHEN r.dp < 1 OR r.micro_batch_size < 1 OR r.batch_accumulation_per_replica < 1 THEN 'bad_parallelism'
              WHEN r.sequence_length < 1 THEN 'bad_length'
              WHEN r.train_steps < 0 THEN 'bad_steps'
              WHEN r.pad_token_id IS NULL OR r.pad_token_id < 0 OR r.pad_token_id >= r.vocab_size
                OR r.bos_token_id IS NULL OR r.bos_token_id < 0 OR r.bos_token_id >= r.vocab_size
                OR r.eos_token_id IS NULL OR r.eos_token_id < 0 OR r.eos_token_id >= r.vocab_size THEN 'bad_special_ids'
              WHEN l.T IS NULL THEN 'unknown_store'
              WHEN l.T < r.sequence_length + 1 THEN 'short_store' END AS reason
  FROM train_runs r LEFT JOIN l USING (store_id)
)
SELECT * FROM v WHERE reason IS NOT NULL
"""

SHUFFLE_SAMPLES_HASH_SQL = f"""
WITH g AS (
  SELECT DISTINCT r.store_id, r.sequence_length,
         CASE WHEN r.sequence_length >= 0 THEN coalesce(l.T, 0) // (r.sequence_length + 1) ELSE 0 END AS n
  FROM train_runs r LEFT JOIN ({_LENGTHS}) l USING (store_id)
)
SELECT store_id, sequence_length,
       row_number() OVER (PARTITION BY store_id, sequence_length
                          ORDER BY md5('42:' || sid::VARCHAR), sid) - 1 AS position,
       sid AS sample_id
FROM g, range(0, g.n::BIGINT) AS t(sid)
"""

PLAN_TRAINING_BATCHES_HASH_SQL = f"""
WITH p AS ({_PROGRESS.replace("SELECT t.run_id, t.stage_name, t.store_id, t.l,",
                              "SELECT t.run_id, t.stage_name, t.store_id, t.l, t.seed, t.n, t.g, t.dp, t.mbs, t.acc, t.start_step,")}),
ok AS (SELECT * FROM p WHERE run_id NOT IN (SELECT run_id FROM p WHERE status IN ('missing', 'corrupt'))
       AND dp >= 1 AND mbs >= 1 AND acc >= 1 AND l >= 1),
b AS (SELECT *, least(g * remaining_steps + coalesce(consumed, 0), n) AS m FROM ok),
groups AS (SELECT DISTINCT store_id, l, seed, n FROM b WHERE m > 0),
orders AS (
  SELECT store_id, l, seed,
         row_number() OVER (PARTITION BY store_id, l, seed
                            ORDER BY md5(seed::VARCHAR || ':' || sid::VARCHAR), sid) - 1 AS position,
         sid AS sample_id
  FROM groups, range(0, groups.n::BIGINT) AS t(sid)
),
pos AS (
  SELECT b.*, o.position, o.sample_id, o.position // b.dp AS local
  FROM b JOIN orders o ON o.store_id = b.store_id AND o.l = b.l AND o.seed = b.seed AND o.position < b.m
)
SELECT run_id, stage_name, start_step + (local // mbs) // acc AS step, (position % dp)::INTEGER AS rank,
       local // mbs AS micro_batch, (local % mbs)::INTEGER AS slot, position, sample_id
FROM pos
WHERE local < ((m // dp) // mbs) * mbs AND position >= coalesce(consumed, 0)
"""

# Positions and steps do not depend on the sample order, so the cursor follows from the hash-order plan.
RANK_CURSOR_SQL = f"""
SELECT run_id, stage_name, rank, min(position) AS first_position, min(step) AS first_step,
       count(*) AS remaining_samples
FROM ({PLAN_TRAINING_BATCHES_HASH_SQL}) GROUP BY run_id, stage_name, rank
"""
