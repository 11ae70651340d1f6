"""Stream monitors: shard chunks as they are written and training progress
as checkpoints are saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.functions import is_shard_file, stage_key
from shardloom.plans.tables import PROGRESS_SCHEMA
from shardloom.sources.versioned import KeyedLog
from shardloom.streaming.common import run_available

CHUNK_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()), T.StructField("rows", T.LongType()),
    T.StructField("n", T.LongType()),
])


def track_chunks(stream: DataFrame, table_path: str, checkpoint: str) -> KeyedLog:
    """Keep a catalog of (store, file, chunk) with raw row counts and ids per chunk.

    Retried writes repeat identical chunks; the catalog counts them in
    ``rows`` and keeps the chunk's size once.
    """
    agg = stream.groupBy("store_id", "file_name", "chunk_no").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.max(F.size("ids")).cast("long").alias("n"))
    table = KeyedLog(stream.sparkSession, table_path, CHUNK_SCHEMA, ["store_id", "file_name", "chunk_no"])
    run_available(agg, lambda b, i: table.upsert(b, i), checkpoint)
    return table


def chunk_report(catalog: DataFrame) -> DataFrame:
    """Per store: shard_files, chunks, tokens, repeated_rows, partial_files."""
    shard = is_shard_file(F.col("file_name"))
    return catalog.groupBy("store_id").agg(
        F.countDistinct(F.when(shard, F.col("file_name"))).cast("long").alias("shard_files"),
        F.count(F.when(shard, 1)).cast("long").alias("chunks"),
        F.coalesce(F.sum(F.when(shard, F.col("n"))), F.lit(0)).cast("long").alias("tokens"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.countDistinct(F.when(~shard, F.col("file_name"))).cast("long").alias("partial_files"),
    )


def best_progress(checkpoints: DataFrame) -> DataFrame:
    """Streaming reduction of checkpoint rows to the best row per run and stage."""
    ok = checkpoints.where(F.col("consumed_train_samples") >= 0).select(
        "run_id", stage_key(F.col("stage_name")).alias("stage_name"), "step", "consumed_train_samples", "saved_at")
    best = ok.groupBy("run_id", "stage_name").agg(
        F.max_by(F.struct("step", "consumed_train_samples", "saved_at"),
                 F.struct("step", "consumed_train_samples", "saved_at")).alias("_b"))
    return best.select("run_id", "stage_name", "_b.step", "_b.consumed_train_samples", "_b.saved_at")


def follow_progress(stream: DataFrame, table_path: str, checkpoint: str) -> KeyedLog:
    """Keep the progress table current from a checkpoint stream.

    The aggregation state holds the best row ever seen per key, so a late
    row with a smaller step never replaces a larger one.
    """
    table = KeyedLog(stream.sparkSession, table_path, PROGRESS_SCHEMA, ["run_id", "stage_name"])
    run_available(best_progress(stream), lambda b, i: table.upsert(b, i), checkpoint)
    return table


def consumption(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, stage_name, step, consumed_samples, consumed_tokens``."""
    j = progress.join(runs.select("run_id", "sequence_length"), "run_id", "left")
    return j.select("run_id", "stage_name", "step", F.col("consumed_train_samples").alias("consumed_samples"),
                    (F.col("consumed_train_samples") * F.col("sequence_length")).cast("long").alias("consumed_tokens"))
