"""Shard stores that grow: each load adds the documents that the store lacks as new
shard files and leaves the older ones alone.

``metadata.json`` is written last. Besides the totals it names the tables that
record the store's documents and shards, one for each load. A load that fails
leaves a table that no manifest names and shard files past the manifest's count,
which the next load writes anew.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardloom.operators.offsets import quantile_buckets, running_totals
from shardloom.operators.packing import cut_windows
from shardloom.plans.prepare import MANIFEST, PrepareSettings, document_tokens
from shardloom.session import write_scratch_table
from shardloom.sources.files import create_fresh_dir, join, list_names, read_bytes, write_bytes_atomic
from shardloom.sources.npy import write_shards

GROWING = PrepareSettings(tokens_per_shard=1 << 20, prefix="shard")
DOCUMENTS = "doc_id long, crawl string, n_tokens long"
SHARDS = "shard_id long, crawl string, n_tokens long, first_doc_id long, last_doc_id long, ids_md5 string"


def _manifest(folder: str) -> dict:
    return json.loads(read_bytes(join(folder, MANIFEST))) if MANIFEST in list_names(folder) else {}


def _recorded(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    loads = _manifest(folder).get("loads", [])
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(join(folder, f"{table}/{load}") for load in loads))


def _write_manifest(folder: str, settings: PrepareSettings, tokens: int, shards: int, loads: list[str]) -> None:
    write_bytes_atomic(join(folder, MANIFEST), json.dumps({
        "tokenizer": settings.tokenizer, "vocab_size": settings.vocab_size, "eos_token_id": settings.eos_id,
        "total_tokens": tokens, "num_shards": shards, "tokens_per_shard": settings.tokens_per_shard,
        "source": settings.source, "loads": loads}, indent=2).encode())


def grown_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``shard_id, crawl, n_tokens, first_doc_id, last_doc_id, ids_md5`` of every shard of the store."""
    return _recorded(spark, folder, "shards", SHARDS)


def add_crawls(docs: DataFrame, folder: str, settings: PrepareSettings = GROWING) -> int:
    """Add the documents (``crawl, doc_id, text``) that the store below ``folder`` lacks; returns the number of new shards.

    A document of several crawls comes with the first by name. Crawls follow each
    other by name, each in shards of its own in doc_id order, whose last may be short.
    The store's tokens are neither read nor written again. A folder that holds files
    but no manifest is refused.
    """
    spark = docs.sparkSession
    if not _manifest(folder):
        create_fresh_dir(folder)
        _write_manifest(folder, settings, 0, 0, [])
    manifest = _manifest(folder)
    held = _recorded(spark, folder, "documents", DOCUMENTS)
    new = docs.join(held.select("doc_id"), "doc_id", "left_anti").groupBy("doc_id").agg(
        F.min(F.struct("crawl", "text")).alias("_first")).select("doc_id", "_first.*")
    tokens = write_scratch_table(
        document_tokens(new.select("doc_id", "text", "crawl"), settings).select("doc_id", "crawl", "ids", F.col("n_tokens").cast("long")),
        "crawl-tokens")
    size = settings.tokens_per_shard
    base = manifest["num_shards"]
    crawls = tokens.groupBy("crawl").agg(F.sum("n_tokens").alias("_total"))  # a row for each crawl of the load
    shards = F.ceil(F.col("_total") / size)
    before = Window.orderBy("crawl").rowsBetween(Window.unboundedPreceding, -1)
    crawls = write_scratch_table(crawls.withColumn("_first_shard", F.coalesce(F.sum(shards).over(before), F.lit(0)) + base), "crawl-shards")
    bucketed, _ = quantile_buckets(tokens.select("doc_id", "crawl", "n_tokens"), "doc_id")
    starts = running_totals(bucketed, [("n_tokens", "start")], ["doc_id"], ["crawl"], "_bucket").select("doc_id", "start")
    pieces = cut_windows(tokens.join(starts, "doc_id").join(crawls, "crawl"), size).select(
        (F.col("_first_shard") + F.col("window")).alias("shard_id"), "crawl", "doc_id", "offset", F.col("piece").alias("ids"),
        F.least(F.lit(size), F.col("_total") - F.col("window") * size).alias("shard_tokens"))
    written = write_scratch_table(write_shards(pieces, folder, settings.prefix), "written-shards")
    ends = pieces.groupBy("shard_id", "crawl").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    added = written.agg(F.count("*").alias("shards"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")).first()
    if not added["shards"]:
        return 0
    load = uuid.uuid4().hex
    tokens.select("doc_id", "crawl", "n_tokens").write.parquet(join(folder, f"documents/{load}"))
    written.join(ends, "shard_id").select("shard_id", "crawl", "n_tokens", "first_doc_id", "last_doc_id", "ids_md5").write.parquet(
        join(folder, f"shards/{load}"))
    _write_manifest(folder, settings, manifest["total_tokens"] + added["tokens"], base + added["shards"], [*manifest["loads"], load])
    return added["shards"]
