"""Preparation: write a corpus's budgeted token shards and their manifest.

Order of effects: the output folder is created (refused if not empty), every
shard file is written completely or not at all by executor tasks, and
metadata.json is written last by the driver, so a store with a manifest is
a complete store.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.functions import EOS_ID, VOCAB_SIZE
from shardloom.operators import packing
from shardloom.operators.tokenize import SubwordTokenizer, tokenize_subword, tokenize_word_hash, with_eos
from shardloom.session import write_scratch_table
from shardloom.sources.files import create_fresh_dir, join, read_bytes, write_bytes_atomic
from shardloom.sources.npy import write_shards

MANIFEST = "metadata.json"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("tokenizer", T.StringType()), T.StructField("vocab_size", T.LongType()),
    T.StructField("eos_token_id", T.LongType()), T.StructField("total_tokens", T.LongType()),
    T.StructField("num_shards", T.LongType()), T.StructField("tokens_per_shard", T.LongType()),
    T.StructField("source", T.StringType()),
])
WRITTEN_SCHEMA = "shard_id long, file_name string, n_tokens long, n_bytes long, ids_md5 string"


@dataclass(frozen=True)
class PrepareSettings:
    """Parameters of a preparation run."""

    tokens_per_shard: int = packing.TOKENS_PER_SHARD
    target_tokens: int = packing.TARGET_TOKENS
    prefix: str = "hindi_shard"
    tokenizer: str = "word-hash-64014"
    vocab_size: int = VOCAB_SIZE
    eos_id: int = EOS_ID
    source: str = "web_docs hin_Deva/train"
    keep_tail: bool = False
    # Reproduce a writer that only tokenizes full batches of batch_size documents.
    drop_last_batch: bool = False
    batch_size: int = 1000
    # Reproduce a writer that flushes at most one shard per document.
    one_shard_per_doc: bool = False
    # A pretrained tokenizer instead of the word hash.
    subword: SubwordTokenizer | None = None

    def with_tokenizer(self, path: str) -> PrepareSettings:
        """These settings with a pretrained tokenizer file, which gives name, vocabulary size and EOS id."""
        subword = SubwordTokenizer.from_file(path)
        return replace(self, subword=subword, tokenizer=subword.name, vocab_size=subword.vocab_size, eos_id=subword.eos_id)


def document_tokens(docs: DataFrame, settings: PrepareSettings) -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens`` instead of the text, one EOS at the end of each."""
    tokens = tokenize_subword(docs, settings.subword) if settings.subword else tokenize_word_hash(docs)
    return with_eos(tokens, settings.eos_id)


def write_manifest(folder: str, settings: PrepareSettings, total_tokens: int, num_shards: int) -> dict:
    """Write metadata.json (the completion mark) and return its content."""
    manifest = {
        "tokenizer": settings.tokenizer,
        "vocab_size": int(settings.vocab_size),
        "eos_token_id": int(settings.eos_id),
        "total_tokens": int(total_tokens),
        "num_shards": int(num_shards),
        "tokens_per_shard": int(settings.tokens_per_shard),
        "source": settings.source,
    }
    write_bytes_atomic(join(folder, MANIFEST), json.dumps(manifest, indent=2).encode())
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """metadata.json of a written store as a one-row DataFrame."""
    manifest = json.loads(read_bytes(join(folder, MANIFEST)))
    return spark.createDataFrame([tuple(manifest.get(f.name) for f in MANIFEST_SCHEMA.fields)], MANIFEST_SCHEMA)


@dataclass
class PreparedStore:
    """What a preparation run wrote: shard rows, their documents, the manifest and the placed token stream."""

    folder: str
    written: DataFrame
    shard_docs: DataFrame
    manifest: dict
    stream: DataFrame


def write_store(stream: DataFrame, folder: str, settings: PrepareSettings) -> PreparedStore:
    """Cut a placed token stream into budgeted shards and write them with the manifest.

    ``stream`` has ``doc_id, ids, n_tokens, start``. The shard rows (one
    per written file, a short list) are collected on the driver only after
    all files exist; the manifest is written after that.
    """
    spark = stream.sparkSession
    s = settings.tokens_per_shard
    c = packing.stream_length(stream)
    k = packing.budget_shards(c, s, settings.target_tokens)
    if settings.one_shard_per_doc:
        ordinals = packing.stream_offsets(stream.select("doc_id", "n_tokens"), "doc_id", with_ordinal=True)
        placed = stream.select("doc_id", "n_tokens").join(ordinals, "doc_id")
        k = min(k, packing.single_flush_shard_count(placed, s).first()["reference_shards"])
    tail = 0
    if settings.keep_tail and k == c // s and c % s:
        tail = c - k * s
    create_fresh_dir(folder)
    n_files = k + (1 if tail else 0)
    pieces = packing.shard_pieces(stream, s, n_files)
    if tail:
        pieces = pieces.withColumn(
            "shard_tokens", F.when(F.col("shard_id") == k, F.lit(tail)).otherwise(F.col("shard_tokens")))
    rows = write_shards(pieces, folder, settings.prefix).collect() if n_files else []
    written = spark.createDataFrame(rows, WRITTEN_SCHEMA)
    total = sum(r["n_tokens"] for r in rows)
    manifest = write_manifest(folder, settings, total, len(rows))
    docs = pieces.groupBy("shard_id").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    return PreparedStore(folder, written, docs, manifest, stream)


def shard_report(store: PreparedStore) -> DataFrame:
    """One row per written shard: ``shard_id, file_name, n_tokens, first_doc_id, last_doc_id, ids_md5``."""
    return store.written.join(store.shard_docs, "shard_id").select(
        "shard_id", "file_name", "n_tokens", "first_doc_id", "last_doc_id", "ids_md5")


def prepare_store(corpus: DataFrame, folder: str, settings: PrepareSettings = PrepareSettings()) -> PreparedStore:
    """Whole preparation: tokenize, add EOS, place in doc_id order, write shards and manifest.

    ``corpus`` has ``doc_id, text`` with one row per document. Tokens are
    written to the scratch folder once and read by every later step.
    """
    docs = corpus.select("doc_id", "text")
    if settings.drop_last_batch:
        from shardloom.operators.corpus import doc_batches

        kept = doc_batches(docs.select("doc_id"), settings.batch_size, drop_last=True)
        docs = docs.join(kept.select("doc_id"), "doc_id", "left_semi")
    tokens = write_scratch_table(document_tokens(docs, settings), "prepare-tokens")
    stream = tokens.join(packing.stream_offsets(tokens, "doc_id"), "doc_id")
    return write_store(stream, folder, settings)


def prepare_store_in_waves(corpus: DataFrame, folder: str, settings: PrepareSettings = PrepareSettings(),
                           first_fraction: float = 1 / 64) -> tuple[PreparedStore, int]:
    """Preparation that stops tokenizing once the budget is reached.

    Documents are tokenized in successive doc_id ranges whose sizes double
    (quantile boundaries of doc_id, from a sketch), until the tokens seen
    reach ceil(target / S) * S or the corpus ends. Each range is tokenized
    exactly once and appended to the token table; the shards written are
    identical to ``prepare_store``'s. Returns the store and the number of
    waves run.
    """
    spark = corpus.sparkSession
    need = math.ceil(settings.target_tokens / settings.tokens_per_shard) * settings.tokens_per_shard
    keys = corpus.select("doc_id")
    fractions, f = [], first_fraction
    while f < 1:
        fractions.append(f)
        f *= 2
    cuts = sorted(set(keys.approxQuantile("doc_id", fractions, 0.001))) if fractions else []
    edges = [None, *cuts, None]
    from shardloom.session import new_scratch_dir

    table = new_scratch_dir(spark, "wave-tokens")
    seen, waves = 0, 0
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("doc_id") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("doc_id") < F.lit(hi))
        wave = document_tokens(corpus.where(cond).select("doc_id", "text"), settings)
        wave.write.mode("append").parquet(table)
        waves += 1
        seen = packing.stream_length(spark.read.parquet(table))
        if seen >= need:
            break
    tokens = spark.read.parquet(table)
    stream = tokens.join(packing.stream_offsets(tokens, "doc_id"), "doc_id")
    return write_store(stream, folder, settings), waves
