"""Jobs that say what training was fed, to explain what its loss shows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardloom.functions import EOS_ID
from shardloom.jobs.training import ORDER, TrainingView
from shardloom.operators import stages as st
from shardloom.operators.replays import uneven_ranges
from shardloom.session import write_scratch_table

SAMPLE = ["store_id", "sequence_length", "sample_id"]
#: Stream positions whose chunks are profiled together.
SPAN = 1 << 21


def _profile_span(eos_id: int):
    """Sums over the part of each sample that a span of a store's stream holds, for every shape of run."""
    def run(chunks: pa.Table, tokens: pa.Table) -> pa.Table:
        ids = pc.list_flatten(chunks["ids"])
        sizes = pc.list_value_length(chunks["ids"]).to_numpy().astype(np.int64)
        place = np.arange(len(ids)) + np.repeat(chunks["cstart"].to_numpy() - np.cumsum(sizes) + sizes, sizes)
        place, ids = place[pc.is_valid(ids).to_numpy()], ids.drop_null().to_numpy()
        order = np.argsort(tokens["token_id"].to_numpy())
        loss = tokens["loss"].to_numpy()[order][np.searchsorted(tokens["token_id"].to_numpy()[order], ids)]
        out = []
        for shape in chunks["shapes"][0].as_py() if len(ids) else []:
            sample, offset = np.divmod(place, shape["sequence_length"] + 1)
            first = np.flatnonzero(np.r_[True, sample[1:] != sample[:-1]])
            total = lambda x: np.add.reduceat(x, first, dtype=x.dtype if x.dtype == np.float64 else np.int64)
            out.append(pa.table({
                "store_id": np.full(len(first), chunks["store_id"][0].as_py()),
                "sequence_length": np.full(len(first), shape["sequence_length"], np.int32),
                "vocab_size": np.full(len(first), shape["vocab_size"], np.int64), "sample_id": sample[first],
                "n_eos": total((offset > 0) & (ids == eos_id)), "out_of_vocab": total((ids < 0) | (ids >= shape["vocab_size"])),
                "loss": total(np.where(offset > 0, loss, 0.0))}))
        return pa.concat_tables(out) if out else PROFILE.empty_table()
    return run


PROFILE = pa.schema([("store_id", pa.int64()), ("sequence_length", pa.int32()), ("vocab_size", pa.int64()), ("sample_id", pa.int64()),
                     ("n_eos", pa.int64()), ("out_of_vocab", pa.int64()), ("loss", pa.float64())])


def sample_profiles(positions: DataFrame, lengths: DataFrame, shapes: DataFrame, eos_id: int = EOS_ID) -> DataFrame:
    """``n_eos, out_of_vocab, loss`` of each sample for every ``store_id, sequence_length, vocab_size`` of ``shapes``.

    Separators and loss are those of the labels; the loss is summed, for a model that
    knows only frequencies. The stream is cut into spans. Each gets the frequencies of
    the ids that it holds, so that no row is moved for a single id of a sample.
    """
    span = ["store_id", "_span"]
    lists = shapes.groupBy("store_id").agg(F.collect_set(F.struct("sequence_length", "vocab_size")).alias("shapes"))
    chunks = write_scratch_table(positions.where("n > 0").join(F.broadcast(lists), "store_id").select(
        "store_id", F.floor(F.col("cstart") / SPAN).alias("_span"), "cstart", "ids", "shapes").repartition(*span), "placed-chunks")
    counted = chunks.select(*span, F.explode("ids").alias("token_id")).where("token_id is not null").groupBy(
        *span, "token_id").agg(F.count("*").alias("_n"))
    n = F.sum("_n").over(Window.partitionBy("store_id", "token_id"))
    surprise = counted.withColumn("_all", n).join(F.broadcast(lengths), "store_id").select(
        F.col("store_id").alias("_store"), F.col("_span").alias("_part"), "token_id", (-F.log(F.col("_all") / F.col("T"))).alias("loss"))
    parts = chunks.groupBy(*span).cogroup(surprise.groupBy("_store", "_part")).applyInArrow(
        _profile_span(eos_id),
        "store_id long, sequence_length int, vocab_size long, sample_id long, n_eos long, out_of_vocab long, loss double")
    return parts.groupBy(*SAMPLE, "vocab_size").agg(*(F.sum(c).alias(c) for c in ("n_eos", "out_of_vocab", "loss")))


def profile_steps(spark: SparkSession, folder: str) -> DataFrame:
    """What every training step of each run is fed, so that a jump in the loss can be told from a jump in the data.

    ``baseline_loss`` is the mean loss a label would have for a model that knows only
    how frequent each id is in the store.
    """
    v = TrainingView(spark, folder)
    served = st.schedule(st.stage_positions(st.serve_bounds(st.fresh_progress(v.stage_table())), ORDER))
    vocabularies = v.runs.select("run_id", F.col("vocab_size").cast("long").alias("vocab_size"))
    plan = write_scratch_table(served.join(F.broadcast(vocabularies), "run_id").select(
        "run_id", "stage_name", "step", *SAMPLE, "vocab_size"), "fresh-plan")
    profiles = sample_profiles(v.positions, v.lengths, plan.select("store_id", "sequence_length", "vocab_size").distinct())
    first = F.min("step").over(Window.partitionBy("run_id", "store_id", "sample_id"))
    return plan.withColumn("_first", first).join(profiles, [*SAMPLE, "vocab_size"]).groupBy("run_id", "step", "stage_name").agg(
        F.count("*").alias("samples"), F.count_if(F.col("step") > F.col("_first")).alias("repeated_samples"),
        F.sum("n_eos").cast("long").alias("n_eos"), F.sum("out_of_vocab").cast("long").alias("out_of_vocab"),
        (F.sum("loss") / F.sum("sequence_length")).alias("baseline_loss"))


def replayed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of samples that each run trained on twice or skipped, over all its restarts and returns to older checkpoints."""
    v = TrainingView(spark, folder)
    return uneven_ranges(st.plannable_runs(v.stage_table()), v.checkpoints)
