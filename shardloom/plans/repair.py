"""Write shard files of many stores, each with its own shard size, and their manifests, all from tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.operators.packing import cut_windows
from shardloom.plans.prepare import PrepareSettings, write_manifest
from shardloom.session import write_scratch_table
from shardloom.sources.files import create_fresh_dir, join
from shardloom.sources.npy import write_shards

SETTING_COLUMNS = ["tokenizer", "vocab_size", "eos_token_id", "tokens_per_shard", "source"]


def write_stores(stream: DataFrame, stores: DataFrame, folder: str, prefix: str = "shard") -> DataFrame:
    """Cut each store's stream into shard files below ``folder/<store_id>`` and then write each metadata.json.

    ``stream`` has placed ids (``store_id, start, n, ids``) and ``stores`` one row for
    each store with ``store_id`` and the manifest's ``tokenizer, vocab_size,
    eos_token_id, tokens_per_shard, source``. Returns ``store_id, shard_id, file_name,
    n_tokens, n_bytes, ids_md5``. Neither ids nor rows of shards pass through the driver.
    """
    create_fresh_dir(folder)
    stream = write_scratch_table(stream, "store-stream")
    totals = stream.groupBy("store_id").agg(F.sum("n").alias("_total"))
    stores = write_scratch_table(stores.join(totals, "store_id"), "store-settings")
    size = F.col("tokens_per_shard")
    cut = cut_windows(stream.join(stores.select("store_id", "tokens_per_shard", "_total"), "store_id"), size,
                      len_col="n", window_col="shard_id")
    pieces = cut.select("store_id", "shard_id", "offset", F.col("piece").alias("ids"),
                        F.least(size, F.col("_total") - F.col("shard_id") * size).alias("shard_tokens"))
    written = write_scratch_table(write_shards(pieces, folder, prefix, store_col="store_id"), "written-shards")
    done = written.groupBy("store_id").agg(F.sum("n_tokens").alias("total_tokens"), F.count("*").alias("num_shards"))

    def manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                settings = replace(
                    PrepareSettings(), prefix=prefix, tokenizer=row["tokenizer"], vocab_size=row["vocab_size"],
                    eos_id=row["eos_token_id"], tokens_per_shard=row["tokens_per_shard"], source=row["source"])
                write_manifest(join(folder, str(row["store_id"])), settings, row["total_tokens"], row["num_shards"])
            yield batch.select(["store_id"])

    write_scratch_table(done.join(stores, "store_id").select("store_id", "total_tokens", "num_shards", *SETTING_COLUMNS)
                        .mapInArrow(manifests, "store_id long"), "written-manifests")
    return written
