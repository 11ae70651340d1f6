"""Streaming jobs over a folder's tables, run to the end of the available
input with their state and checkpoints below the scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardloom.jobs.training import TrainingView
from shardloom.plans.prepare import PrepareSettings
from shardloom.session import new_scratch_dir
from shardloom.sources.files import join
from shardloom.sources.tables import read_table, read_table_stream
from shardloom.streaming import ingest, monitors, pack, replan

SETTINGS = PrepareSettings()


def stream_corpus_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The document table built from the corpus feed read as a stream."""
    work = work or new_scratch_dir(spark, "ingest")
    table = ingest.ingest_corpus(read_table_stream(spark, folder, "web_docs"), join(work, "documents"),
                                 join(work, "checkpoint"))
    return table.read()


def stream_store_audit(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Files, chunks and tokens per store, tracked from the chunk stream."""
    work = work or new_scratch_dir(spark, "chunks")
    table = monitors.track_chunks(read_table_stream(spark, folder, "shard_chunks"), join(work, "chunks"),
                                  join(work, "checkpoint"))
    return monitors.chunk_report(table.read())


def stream_consumption(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Latest consumed samples and tokens per run and stage from the checkpoint stream."""
    work = work or new_scratch_dir(spark, "consumption")
    table = monitors.follow_progress(read_table_stream(spark, folder, "checkpoints"), join(work, "progress"),
                                     join(work, "checkpoint"))
    return monitors.consumption(table.read(), read_table(spark, folder, "train_runs"))


def stream_replan(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The training plan kept current while checkpoints stream in."""
    work = work or new_scratch_dir(spark, "replan")
    plan = replan.replan_stream(read_table_stream(spark, folder, "checkpoints"), TrainingView(spark, folder),
                                join(work, "plan"), join(work, "seen"), join(work, "checkpoint"))
    return plan.read().select("run_id", "stage_name", "step", "rank", "micro_batch", "slot", "position", "sample_id")


def stream_pack(spark: SparkSession, folder: str, work: str | None = None, output: str | None = None) -> DataFrame:
    """Shards packed incrementally from the corpus stream in arrival order."""
    work = work or new_scratch_dir(spark, "pack")
    return pack.pack_stream(read_table_stream(spark, folder, "web_docs"), output or join(work, "store"),
                            join(work, "state"), join(work, "checkpoint"), SETTINGS)


# Plain-SQL statements of the final stream results (tests compare the jobs with them).
STREAM_CORPUS_INGEST_SQL = """
SELECT doc_id, subset, split, host, text, first_arrived_at, deliveries FROM (
  SELECT doc_id, subset, split, host, text,
         min(arrived_at) OVER (PARTITION BY doc_id) AS first_arrived_at,
         count(*) OVER (PARTITION BY doc_id) AS deliveries,
         row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at) AS rn
  FROM web_docs) WHERE rn = 1
"""

STREAM_STORE_AUDIT_SQL = """
WITH c AS (
  SELECT store_id, file_name, chunk_no, count(*) AS rows, max(len(ids)) AS n,
         regexp_full_match(file_name, '[A-Za-z0-9_]+_[0-9]+\\.npy') AS shard
  FROM shard_chunks GROUP BY store_id, file_name, chunk_no
)
SELECT store_id,
       count(DISTINCT file_name) FILTER (WHERE shard) AS shard_files,
       count(*) FILTER (WHERE shard) AS chunks,
       coalesce(sum(n) FILTER (WHERE shard), 0) AS tokens,
       sum(rows) - count(*) AS repeated_rows,
       count(DISTINCT file_name) FILTER (WHERE NOT shard) AS partial_files
FROM c GROUP BY store_id
"""

STREAM_CONSUMPTION_SQL = """
WITH ok AS (
  SELECT run_id, lower(regexp_replace(stage_name, '^\\s+|\\s+$', '', 'g')) AS stage_name, step,
         consumed_train_samples, saved_at
  FROM checkpoints WHERE consumed_train_samples >= 0
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, stage_name
                               ORDER BY step DESC, consumed_train_samples DESC, saved_at DESC) AS rn
  FROM ok
)
SELECT b.run_id, b.stage_name, b.step, b.consumed_train_samples AS consumed_samples,
       b.consumed_train_samples * r.sequence_length AS consumed_tokens
FROM best b LEFT JOIN train_runs r USING (run_id) WHERE rn = 1
"""

STREAM_PACK_SQL = """
WITH rows AS (SELECT * FROM web_docs WHERE subset = 'hin_Deva' AND split = 'train'),
firsts AS (
  SELECT doc_id, arrived_at, text FROM (
    SELECT doc_id, arrived_at, text, row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at) AS rn FROM rows)
  WHERE rn = 1 AND text IS NOT NULL
),
toks AS (
  SELECT doc_id, arrived_at,
         list_append(list_transform(
           list_filter(regexp_split_to_array(text, '[ \\t\\r\\n]+'), lambda w: length(w) > 0),
           lambda w: (4 + (('0x' || substr(md5(w), 1, 8))::BIGINT % 64010))::INTEGER), 3) AS ids
  FROM firsts
),
placed AS (
  SELECT doc_id, ids, coalesce(sum(len(ids)) OVER (ORDER BY arrived_at, doc_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM toks
),
t AS (SELECT doc_id, start + i - 1 AS pos, ids[i] AS id FROM placed, range(1, len(ids) + 1) AS r(i)),
k AS (SELECT least(20, count(*) // 100000000) AS k FROM t)
SELECT pos // 100000000 AS shard_id, printf('hindi_shard_%05d.npy', pos // 100000000) AS file_name,
       count(*) AS n_tokens, arg_min(doc_id, pos) AS first_doc_id, arg_max(doc_id, pos) AS last_doc_id,
       md5(string_agg(id::VARCHAR, ',' ORDER BY pos)) AS ids_md5
FROM t, k WHERE pos < k.k * 100000000 GROUP BY 1
"""
