"""Keyed merges into versioned tables: training progress and the store catalog.

A merge keeps, per key, the best row by a fixed ordering, so it is
idempotent (reloading rows changes nothing) and order-free (loads may come
in any order, late rows never move a key backwards). The reduction is a
``max_by`` aggregate, which combines a hot key on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.functions import stage_key
from shardloom.operators.audits import parse_manifest
from shardloom.sources.versioned import VersionedTable

PROGRESS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("stage_name", T.StringType()),
    T.StructField("step", T.LongType()), T.StructField("consumed_train_samples", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("valid", T.BooleanType()), T.StructField("tokenizer", T.StringType()),
    T.StructField("vocab_size", T.LongType()), T.StructField("eos_token_id", T.LongType()),
    T.StructField("total_tokens", T.LongType()), T.StructField("num_shards", T.LongType()),
    T.StructField("tokens_per_shard", T.LongType()), T.StructField("source", T.StringType()),
])


def keep_best(rows: DataFrame, keys: Sequence[str], rank_cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``rank_cols`` (compared in order)."""
    others = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*rank_cols)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def accepted_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Checkpoint rows a progress table accepts, keyed by trimmed lower-case stage name."""
    ok = checkpoints.where(F.col("consumed_train_samples") >= 0)
    return ok.select("run_id", stage_key(F.col("stage_name")).alias("stage_name"), "step",
                     "consumed_train_samples", "saved_at")


def merge_progress(current: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Progress after merging checkpoint rows: largest step, then larger count, then later save."""
    both = current.unionByName(accepted_checkpoints(checkpoints))
    return keep_best(both, ["run_id", "stage_name"], ["step", "consumed_train_samples", "saved_at"])


def upsert_progress(table: VersionedTable, checkpoints: DataFrame, load_id=None) -> bool:
    """Merge a load into the progress table; a load id already applied is skipped."""
    if load_id is not None and table.last_batch is not None and load_id <= table.last_batch:
        return False
    table.commit(merge_progress(table.read(), checkpoints), batch=load_id)
    return True


def parsed_manifest_rows(manifests: DataFrame) -> DataFrame:
    """``store_id, written_at`` and the parsed manifest columns of raw manifest rows."""
    return manifests.select("store_id", "written_at", *parse_manifest(F.col("metadata")))


def merge_catalog(current: DataFrame, manifests: DataFrame) -> DataFrame:
    """Catalog after merging manifest rows: the latest written_at per store wins."""
    both = current.unionByName(parsed_manifest_rows(manifests).select(*CATALOG_SCHEMA.fieldNames()))
    return keep_best(both, ["store_id"], ["written_at"]).select(*CATALOG_SCHEMA.fieldNames())


def upsert_catalog(table: VersionedTable, manifests: DataFrame, load_id=None) -> bool:
    if load_id is not None and table.last_batch is not None and load_id <= table.last_batch:
        return False
    table.commit(merge_catalog(table.read(), manifests), batch=load_id)
    return True
