"""Jobs that go the whole way: from a corpus to the files of a shard store, and
from those files to what a trainer reads."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.jobs.stores import StoreView
from shardloom.jobs.training import write_batches
from shardloom.jobs.writers import clean_corpus
from shardloom.operators import stages as st
from shardloom.operators.samples import collated_samples, sample_counts, sample_pieces
from shardloom.operators.store import stored_documents
from shardloom.operators.tokenize import decode_subword
from shardloom.plans.prepare import PrepareSettings, prepare_store
from shardloom.session import new_scratch_dir, write_scratch_table
from shardloom.sources.npy_source import read_npy_store

#: The whole corpus in shards of 2^20 ids.
WHOLE_CORPUS = PrepareSettings(tokens_per_shard=1 << 20, target_tokens=1 << 60, keep_tail=True)


@dataclass(frozen=True)
class RunShape:
    """A training run of one stage; the defaults are a quick test run."""

    ranks: int = 8
    micro_batch_size: int = 1
    accumulation: int = 4
    sequence_length: int = 256
    steps: int = 200
    seed: int = 42


def serve_store(spark: SparkSession, store: str, run: RunShape = RunShape(), output: str | None = None,
                order: str = "exact") -> DataFrame:
    """Plan a run on the shard files below ``store`` and write its batches with their tokens.

    ``step, rank, micro_batch, slot, sample_id, input_ids, label_ids``, read back
    from the written batches. Fails if the store has no shard file.
    """
    view = StoreView(spark, store, read_npy_store(spark, store, store_id=0))
    pair = spark.createDataFrame([(0, run.sequence_length)], "store_id long, sequence_length int")
    counts = write_scratch_table(sample_counts(pair, view.lengths), "sample-counts")
    global_batch = run.ranks * run.micro_batch_size * run.accumulation
    stage = counts.select(
        F.lit(0).cast("long").alias("run_id"), F.lit("").alias("stage_key"), "store_id", "sequence_length", "N",
        F.lit(run.seed).cast("long").alias("seed"), F.least(F.lit(global_batch * run.steps), F.col("N")).cast("long").alias("M"),
        F.lit(run.ranks).alias("dp"), F.lit(run.micro_batch_size).alias("micro_batch_size"),
        F.lit(run.accumulation).alias("batch_accumulation_per_replica"), F.lit(1).cast("long").alias("start_step"))
    plan = write_scratch_table(st.schedule(st.stage_positions(stage, order)).select(
        "run_id", "step", "rank", "micro_batch", "slot", "store_id", "sequence_length", "sample_id"), "serving-plan")
    key = ["store_id", "sequence_length", "sample_id"]
    samples = collated_samples(sample_pieces(view.positions, counts), plan.select(*key))
    batches = plan.join(samples, key).select(
        "run_id", "step", "rank", "micro_batch", "slot", "sample_id",
        *(F.col(c).cast("array<long>").alias(c) for c in ("input_ids", "label_ids")))
    path = output or new_scratch_dir(spark, "batches")
    write_batches(batches, path)
    return spark.read.schema(batches.schema).parquet(path).drop("run_id")


def prepare_and_serve_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the whole corpus as a shard store, then plan and serve the quick test run from its files.

    The way that a new corpus takes before a long run is started on it.
    """
    store = output or new_scratch_dir(spark, "store")
    prepare_store(clean_corpus(spark, folder), store, WHOLE_CORPUS)
    return serve_store(spark, store).select("step", "rank", "micro_batch", "sample_id", "input_ids", "label_ids")


def prepare_subword_store(spark: SparkSession, folder: str, output: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as a shard store with a pretrained tokenizer, and read every document's text back from its files.

    ``tokenizer`` names a file whose tokens restore every text, by default the
    byte-level one below ``$TOKENIZER_DIR``. ``doc_id, start, n_tokens, text_md5``:
    the digest is that of the decoded text.
    """
    settings = WHOLE_CORPUS.with_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = output or new_scratch_dir(spark, "subword-store")
    store = prepare_store(clean_corpus(spark, folder), path, settings)
    if not store.manifest["num_shards"]:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, text_md5 string")
    positions = StoreView(spark, path, read_npy_store(spark, path, store_id=0)).positions
    stored = write_scratch_table(
        stored_documents(positions, store.stream.select("doc_id", "start", "n_tokens")), "stored-documents")
    texts = decode_subword(stored.select("doc_id", F.slice("ids", F.lit(1), F.size("ids") - 1).alias("ids")), settings.subword)
    return stored.select("doc_id", "start", "n_tokens").join(
        texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_md5")), "doc_id")
