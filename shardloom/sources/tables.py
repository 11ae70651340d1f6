"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring it) keeps column types
stable across files and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("subset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("crawl", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("lang_score", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

SHARD_CHUNKS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
)

STORE_MANIFESTS = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

TRAIN_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("dp", T.IntegerType()),
        T.StructField("micro_batch_size", T.IntegerType()),
        T.StructField("batch_accumulation_per_replica", T.IntegerType()),
        T.StructField("sequence_length", T.IntegerType()),
        T.StructField("train_steps", T.LongType()),
        T.StructField("vocab_size", T.LongType()),
        T.StructField("pad_token_id", T.LongType()),
        T.StructField("bos_token_id", T.LongType()),
        T.StructField("eos_token_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DATA_STAGES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("start_training_step", T.LongType()),
        T.StructField("seed", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("num_loading_workers", T.IntegerType()),
    ]
)

CHECKPOINTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("consumed_train_samples", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

TOKEN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.IntegerType()),
    ]
)

SCHEMAS = {
    "web_docs": WEB_DOCS,
    "shard_chunks": SHARD_CHUNKS,
    "store_manifests": STORE_MANIFESTS,
    "train_runs": TRAIN_RUNS,
    "data_stages": DATA_STAGES,
    "checkpoints": CHECKPOINTS,
    "token_requests": TOKEN_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream with its declared schema.

    A table that is a folder of part files streams file by file; a table
    stored as one ``<name>.parquet`` file is picked out of ``folder`` with
    a glob filter.
    """
    from pyarrow import fs as pafs

    from shardloom.sources.files import filesystem

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(folder, name)
    fsys, local = filesystem(path)
    if fsys.get_file_info(local).type == pafs.FileType.Directory:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
