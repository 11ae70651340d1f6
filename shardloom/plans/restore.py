"""Restructure stores: cut every store's stream into new fixed-size shards,
or concatenate stores into one, always writing the files and a fresh
manifest last."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.operators.offsets import global_offsets
from shardloom.operators.packing import cut_windows
from shardloom.plans.prepare import PrepareSettings, write_manifest
from shardloom.session import write_scratch_table
from shardloom.sources.files import create_fresh_dir, join
from shardloom.sources.npy import write_shards

NEW_SHARD_TOKENS = 1_048_576


def reshard(positions: DataFrame, lengths: DataFrame, manifests: DataFrame, folder: str,
            tokens_per_shard: int = NEW_SHARD_TOKENS, prefix: str = "shard") -> DataFrame:
    """Rewrite every store with shards of ``tokens_per_shard``; the last keeps the remainder.

    Store s goes to ``folder/<s>/`` with its own metadata.json (tokenizer,
    vocabulary and EOS from its current valid manifest when there is one).
    Returns ``store_id, shard_id, n_tokens, ids_md5``.
    """
    s = tokens_per_shard
    create_fresh_dir(folder)
    rows = positions.select("store_id", F.col("cstart").alias("start"), "n", "ids").join(lengths, "store_id")
    cut = cut_windows(rows, s, start_col="start", len_col="n", window_col="shard_id")
    pieces = cut.select(
        "store_id", "shard_id", "offset", F.col("piece").alias("ids"),
        F.least(F.lit(s), F.col("T") - F.col("shard_id") * F.lit(s)).alias("shard_tokens"))
    written = write_shards(pieces, folder, prefix, store_col="store_id").collect()
    meta = {r["store_id"]: r for r in manifests.where("valid").collect()}
    per_store: dict[int, list] = {}
    for r in written:
        per_store.setdefault(r["store_id"], []).append(r)
    for store_id, files in per_store.items():
        m = meta.get(store_id)
        settings = PrepareSettings(
            tokens_per_shard=s, prefix=prefix,
            tokenizer=(m["tokenizer"] if m else "unknown"),
            vocab_size=(m["vocab_size"] if m else 0),
            eos_id=(m["eos_token_id"] if m else 3),
            source=f"store {store_id} resharded",
        )
        write_manifest(join(folder, str(store_id)), settings, sum(f["n_tokens"] for f in files), len(files))
    spark = positions.sparkSession
    return spark.createDataFrame(
        [(r["store_id"], r["shard_id"], r["n_tokens"], r["ids_md5"]) for r in written],
        "store_id long, shard_id long, n_tokens long, ids_md5 string")


def merge(positions: DataFrame, lengths: DataFrame, folder: str, store_order: DataFrame | None = None,
          tokens_per_shard: int = NEW_SHARD_TOKENS, prefix: str = "shard") -> DataFrame:
    """Concatenate stores (ascending store_id unless ``store_order`` gives ``store_id, rank``) and cut by S2.

    Returns ``shard_id, n_tokens, first_store_id, last_store_id, ids_md5``.
    """
    s = tokens_per_shard
    create_fresh_dir(folder)
    order = store_order if store_order is not None else lengths.select(
        "store_id", F.col("store_id").alias("rank"))
    stores = lengths.join(order, "store_id")
    stores = write_scratch_table(stores.select("store_id", "rank", "T"), "store-order")
    bases = global_offsets(stores, "rank", [("T", "base")], order_cols=["rank", "store_id"]).select("store_id", "base")
    total = stores.agg(F.coalesce(F.sum("T"), F.lit(0))).first()[0]
    rows = positions.join(bases, "store_id").select(
        "store_id", (F.col("base") + F.col("cstart")).alias("start"), "n", "ids")
    cut = cut_windows(rows, s, start_col="start", len_col="n", window_col="shard_id")
    pieces = cut.select("store_id", "shard_id", "offset", F.col("piece").alias("ids"),
                        F.least(F.lit(s), F.lit(int(total)) - F.col("shard_id") * F.lit(s)).alias("shard_tokens"))
    written = write_shards(pieces, folder, prefix)
    ends = pieces.groupBy("shard_id").agg(
        F.min_by("store_id", "offset").alias("first_store_id"), F.max_by("store_id", "offset").alias("last_store_id"))
    rows_out = written.collect()
    write_manifest(folder, PrepareSettings(tokens_per_shard=s, prefix=prefix, tokenizer="merged",
                                           source="merged stores"), sum(r["n_tokens"] for r in rows_out), len(rows_out))
    spark = positions.sparkSession
    written_df = spark.createDataFrame(rows_out, "shard_id long, file_name string, n_tokens long, n_bytes long, ids_md5 string")
    return written_df.join(ends, "shard_id").select("shard_id", "n_tokens", "first_store_id", "last_store_id", "ids_md5")
