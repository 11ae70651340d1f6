"""Incremental preparation: pack documents into shards as they arrive.

Documents enter the token stream in order of their first delivery
(arrival time, then doc_id); later deliveries are skipped and null text is
quarantined. A shard file is written as soon as it is full, until the
budget's ceil(target / S) shards exist; metadata.json is written when the
budget is met or the available input ends.

State lives in one folder: append-only sets of seen doc ids, quarantined
rows and written shard rows, the open tail of the stream (documents not yet
wholly inside written shards), and ``state.json`` naming the current
folders with the stream length and shard count. ``state.json`` is replaced
atomically as the last step of a batch, so a replayed batch starts from the
previous state and rewrites identical shard files.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.operators.offsets import global_offsets
from shardloom.operators.packing import cut_windows
from shardloom.plans.prepare import PrepareSettings, document_tokens, write_manifest
from shardloom.sources.files import create_fresh_dir, join, list_names, read_bytes, write_bytes_atomic
from shardloom.sources.npy import write_shards
from shardloom.streaming.common import run_available

STATE = "state.json"
OPEN_SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>"
SHARD_ROWS = T.StructType([
    T.StructField("shard_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("n_tokens", T.LongType()), T.StructField("first_doc_id", T.LongType()),
    T.StructField("last_doc_id", T.LongType()), T.StructField("ids_md5", T.StringType()),
])


class PackState:
    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")

    def load(self) -> dict:
        if STATE not in list_names(self.work):
            return {"batch": None, "base": 0, "emitted": 0, "done": False, "seen": [], "shards": [],
                    "quarantine": [], "open": None}
        return json.loads(read_bytes(join(self.work, STATE)))

    def save(self, state: dict) -> None:
        write_bytes_atomic(join(self.work, STATE), json.dumps(state).encode())

    def new_folder(self, kind: str) -> str:
        return f"{kind}-{uuid.uuid4().hex}"

    def read(self, folders, schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[join(self.work, f) for f in folders])


def _first_deliveries(rows: DataFrame) -> DataFrame:
    """Each doc_id's earliest row in the batch (rows equal in arrival and doc_id are copies)."""
    return rows.groupBy("doc_id").agg(
        F.min_by(F.struct("arrived_at", "text"), F.col("arrived_at")).alias("_r")
    ).select("doc_id", F.col("_r.arrived_at").alias("arrived_at"), F.col("_r.text").alias("text"))


def pack_stream(stream: DataFrame, output: str, work: str, checkpoint: str,
                settings: PrepareSettings = PrepareSettings(), subset: str = "hin_Deva",
                split: str = "train") -> DataFrame:
    """Run the incremental packer over the available input; returns the written shard rows."""
    spark = stream.sparkSession
    state = PackState(spark, work)
    s = settings.tokens_per_shard
    k_max = math.ceil(settings.target_tokens / s)
    if state.load()["batch"] is None and not list_names(output):
        create_fresh_dir(output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        st = state.load()
        if st["batch"] is not None and batch_id <= st["batch"]:
            return
        if st["done"]:
            st["batch"] = batch_id
            state.save(st)
            return
        rows = batch.where((F.col("subset") == subset) & (F.col("split") == split))
        seen = state.read(st["seen"], "doc_id long")
        first_folder = state.new_folder("firsts")
        _first_deliveries(rows).join(seen, "doc_id", "left_anti").write.parquet(join(work, first_folder))
        firsts = spark.read.parquet(join(work, first_folder))
        seen_folder = state.new_folder("seen")
        firsts.select("doc_id").write.parquet(join(work, seen_folder))
        quarantine_folder = state.new_folder("quarantine")
        firsts.where(F.col("text").isNull()).select("doc_id", "arrived_at").write.parquet(join(work, quarantine_folder))
        docs = firsts.where(F.col("text").isNotNull())
        toks = document_tokens(docs, settings)
        tok_folder = state.new_folder("tokens")
        toks.withColumn("_akey", F.unix_micros("arrived_at")).write.parquet(join(work, tok_folder))
        toks = spark.read.parquet(join(work, tok_folder))
        narrow = global_offsets(toks.select("_akey", "doc_id", "n_tokens"), "_akey", [("n_tokens", "start")],
                                order_cols=["_akey", "doc_id"])
        placed = toks.select("doc_id", "n_tokens", "ids").join(narrow.select("doc_id", "start"), "doc_id").select(
            "doc_id", (F.col("start") + F.lit(st["base"])).alias("start"), "n_tokens", "ids")
        open_rows = placed if st["open"] is None else state.read([st["open"]], OPEN_SCHEMA).unionByName(placed)
        added = toks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
        base = st["base"] + int(added)
        full = min(k_max, base // s)
        shard_folders = list(st["shards"])
        if full > st["emitted"]:
            cut = cut_windows(open_rows, s, window_col="shard_id", max_window=full - 1).where(
                F.col("shard_id") >= st["emitted"])
            pieces = cut.select("shard_id", "doc_id", "offset", F.col("piece").alias("ids"),
                                F.lit(s).cast("long").alias("shard_tokens"))
            written = write_shards(pieces, output, settings.prefix)
            ends = pieces.groupBy("shard_id").agg(F.min_by("doc_id", "offset").alias("first_doc_id"),
                                                   F.max_by("doc_id", "offset").alias("last_doc_id"))
            folder = state.new_folder("shards")
            written.join(ends, "shard_id").select(*SHARD_ROWS.fieldNames()).write.parquet(join(work, folder))
            shard_folders.append(folder)
        open_folder = state.new_folder("open")
        open_rows.where(F.col("start") + F.col("n_tokens") > F.lit(full * s)).write.parquet(join(work, open_folder))
        done = full >= k_max
        new_state = {"batch": batch_id, "base": base, "emitted": full, "done": done,
                     "seen": st["seen"] + [seen_folder], "shards": shard_folders,
                     "quarantine": st["quarantine"] + [quarantine_folder], "open": open_folder}
        if done:
            write_manifest(output, settings, full * s, full)
        state.save(new_state)

    run_available(stream, handle, checkpoint, output_mode="append")
    st = state.load()
    if not st["done"]:
        write_manifest(output, settings, st["emitted"] * s, st["emitted"])
    return state.read(st["shards"], SHARD_ROWS)
