"""Jobs that write stores and tables: preparation, resharding, merging and
keyed upserts. Output goes below the session's scratch folder unless a path
is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.jobs import corpus as corpus_jobs
from shardloom.jobs.corpus import TOKENS_SQL
from shardloom.jobs.stores import MANIFEST_PARSE_SQL, STORE_LENGTHS_SQL, STORE_TOKENS_SQL, StoreView
from shardloom.plans import prepare, restore
from shardloom.plans.tables import CATALOG_SCHEMA, PROGRESS_SCHEMA, upsert_catalog, upsert_progress
from shardloom.session import new_scratch_dir, write_quarantine
from shardloom.sources.tables import read_table
from shardloom.sources.versioned import VersionedTable

SETTINGS = prepare.PrepareSettings()


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus, after writing its null-text rows to a quarantine table."""
    write_quarantine(corpus_jobs.null_text_rows(spark, folder), "null-text")
    return corpus_jobs.corpus(spark, folder)


def shard_write(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the budgeted shards as .npy files; one row per written file."""
    return prepare.prepare_store(clean_corpus(spark, folder), output or new_scratch_dir(spark, "store"),
                                 SETTINGS).written


def shard_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the store and return its metadata.json as one row."""
    out = output or new_scratch_dir(spark, "store")
    prepare.prepare_store(clean_corpus(spark, folder), out, SETTINGS)
    return prepare.read_manifest(spark, out)


def build_token_shards(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole preparation: corpus to budgeted shard files and manifest."""
    store = prepare.prepare_store(clean_corpus(spark, folder), output or new_scratch_dir(spark, "store"),
                                  SETTINGS)
    return prepare.shard_report(store)


def budget_waves(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Preparation that tokenizes doc_id ranges only until the budget is met."""
    store, _ = prepare.prepare_store_in_waves(clean_corpus(spark, folder),
                                              output or new_scratch_dir(spark, "store"), SETTINGS)
    return prepare.shard_report(store)


def reshard_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite every store with shards of 1,048,576 tokens and fresh manifests."""
    v = StoreView(spark, folder)
    return restore.reshard(v.positions, v.lengths, v.manifests(), output or new_scratch_dir(spark, "reshard"))


def merge_stores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Concatenate all stores in ascending store_id into one store of 1,048,576-token shards."""
    v = StoreView(spark, folder)
    return restore.merge(v.positions, v.lengths, output or new_scratch_dir(spark, "merged"))


def _loads_by_time(df: DataFrame, time_col: str):
    """The table as it arrived: rows up to the median time, then the later rows.

    The loads are applied newest first and the whole table is then loaded
    again, so the merge is exercised out of order and with a replay; every
    row takes part.
    """
    cut = df.select(F.unix_micros(time_col).alias("t")).approxQuantile("t", [0.5], 0.0)
    if not cut:
        return [df]
    t = F.unix_micros(time_col)
    return [df.where(t > F.lit(int(cut[0]))), df.where(t <= F.lit(int(cut[0]))), df]


def progress_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge checkpoint rows into a progress table: newer rows, older rows, then a full replay."""
    table = VersionedTable(spark, output or new_scratch_dir(spark, "progress"), PROGRESS_SCHEMA)
    for load in _loads_by_time(read_table(spark, folder, "checkpoints"), "saved_at"):
        upsert_progress(table, load)
    return table.read()


def store_catalog_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge manifest rows into a store catalog: newer rows, older rows, then a full replay."""
    table = VersionedTable(spark, output or new_scratch_dir(spark, "catalog"), CATALOG_SCHEMA)
    for load in _loads_by_time(read_table(spark, folder, "store_manifests"), "written_at"):
        upsert_catalog(table, load)
    return table.read()



def npy_store_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Round trip through .npy files: reshard every store, read the files back, digest each file.

    The stores of ``shard_chunks`` are rewritten as .npy shards (as
    ``reshard_store`` does), then read through the ``npyshards`` data source
    and digested per file in chunk order: ``store_id, file_name, n_tokens,
    ids_md5``. Equal digests to the writer's prove that files hold the ids.
    """
    from shardloom.operators.digest import ordered_digest
    from shardloom.sources.npy_source import read_npy_store

    out = output or new_scratch_dir(spark, "npy")
    reshard_store(spark, folder, out)
    chunks = read_npy_store(spark, out)
    digests = ordered_digest(chunks, ["store_id", "file_name"], ["chunk_no"])
    return digests.select("store_id", "file_name", "n_tokens", "ids_md5")


# Plain-SQL statements of the written results (tests compare the jobs with them).
_SHARDS_SQL = f"""
WITH toks AS ({TOKENS_SQL}),
k AS (SELECT least(20, count(*) // 100000000) AS k FROM toks)
SELECT pos // 100000000 AS shard_id, printf('hindi_shard_%05d.npy', pos // 100000000) AS file_name,
       count(*) AS n_tokens, arg_min(doc_id, pos) AS first_doc_id, arg_max(doc_id, pos) AS last_doc_id,
       md5(string_agg(id::VARCHAR, ',' ORDER BY pos)) AS ids_md5
FROM toks, k WHERE pos < k.k * 100000000 GROUP BY 1
"""

BUILD_TOKEN_SHARDS_SQL = _SHARDS_SQL
BUDGET_WAVES_SQL = _SHARDS_SQL

SHARD_WRITE_SQL = f"""
SELECT shard_id, file_name, n_tokens, 128 + 4 * n_tokens AS n_bytes, ids_md5 FROM ({_SHARDS_SQL})
"""

SHARD_MANIFEST_SQL = f"""
WITH k AS (SELECT least(20, count(*) // 100000000) AS k FROM ({TOKENS_SQL}))
SELECT 'word-hash-64014' AS tokenizer, 64014 AS vocab_size, 3 AS eos_token_id, k * 100000000 AS total_tokens,
       k AS num_shards, 100000000 AS tokens_per_shard, 'web_docs hin_Deva/train' AS source
FROM k
"""

RESHARD_STORE_SQL = f"""
SELECT store_id, pos // 1048576 AS shard_id, count(*) AS n_tokens,
       md5(string_agg(id::VARCHAR, ',' ORDER BY pos)) AS ids_md5
FROM ({STORE_TOKENS_SQL}) GROUP BY 1, 2
"""

MERGE_STORES_SQL = f"""
WITH t AS ({STORE_TOKENS_SQL}),
b AS (SELECT store_id, coalesce(sum(T) OVER (ORDER BY store_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS base FROM ({STORE_LENGTHS_SQL})),
m AS (SELECT t.store_id, b.base + t.pos AS mpos, t.id FROM t JOIN b USING (store_id))
SELECT mpos // 1048576 AS shard_id, count(*) AS n_tokens, arg_min(store_id, mpos) AS first_store_id,
       arg_max(store_id, mpos) AS last_store_id, md5(string_agg(id::VARCHAR, ',' ORDER BY mpos)) AS ids_md5
FROM m GROUP BY 1
"""

PROGRESS_UPSERT_SQL = """
SELECT run_id, stage_name, step, consumed_train_samples, saved_at FROM (
  SELECT run_id, lower(regexp_replace(stage_name, '^\\s+|\\s+$', '', 'g')) AS stage_name, step,
         consumed_train_samples, saved_at,
         row_number() OVER (PARTITION BY run_id, lower(regexp_replace(stage_name, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY step DESC, consumed_train_samples DESC, saved_at DESC) AS rn
  FROM checkpoints WHERE consumed_train_samples >= 0) WHERE rn = 1
"""

STORE_CATALOG_UPSERT_SQL = f"""
SELECT store_id, written_at, valid, tokenizer, vocab_size, eos_token_id, total_tokens, num_shards, tokens_per_shard,
       source FROM ({MANIFEST_PARSE_SQL})
"""
