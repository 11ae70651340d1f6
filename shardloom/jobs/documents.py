"""Jobs on the documents inside shard stores: repair stores and trace what runs have trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.functions import EOS_ID, VOCAB_SIZE
from shardloom.jobs.stores import MANIFEST_PARSE_SQL, STORE_TOKENS_SQL, StoreView
from shardloom.jobs.training import ORDER, TrainingView
from shardloom.operators import audits
from shardloom.operators import stages as st
from shardloom.operators.stored_documents import document_parts, documents_in_samples, stored_spans, without_documents
from shardloom.plans.repair import write_stores
from shardloom.plans.restore import NEW_SHARD_TOKENS
from shardloom.session import new_scratch_dir, write_quarantine, write_scratch_table


def repair_stores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite every store without stray shards, partial files and documents with ids that a model cannot embed.

    The old stores stay as they are. Stray shards and the documents left out go to
    quarantine tables. Repairing a repaired store changes nothing.
    """
    v = StoreView(spark, folder)
    manifests = write_scratch_table(v.manifests().where("valid"), "valid-manifests")
    strays = audits.stray_shards(v.catalog, manifests)
    write_quarantine(strays, "stray-shards")
    starts = v.starts.join(strays.select("store_id", "file_name"), ["store_id", "file_name"], "left_anti")
    positions = write_scratch_table(v.chunks.drop("n").join(starts, ["store_id", "file_name", "chunk_no"]), "placed-chunks")
    parts = write_scratch_table(document_parts(positions, EOS_ID, VOCAB_SIZE), "numbered-parts")
    kept, gone = without_documents(positions, parts, parts.where("out_of_vocab").select("store_id", "doc_no").distinct())
    write_quarantine(gone, "stored-documents")
    size = F.when(F.col("tokens_per_shard") >= 1, F.col("tokens_per_shard"))
    stores = v.lengths.select("store_id").join(manifests, "store_id", "left").select(
        "store_id", F.coalesce("tokenizer", F.lit("unknown")).alias("tokenizer"),
        F.coalesce("vocab_size", F.lit(VOCAB_SIZE)).cast("long").alias("vocab_size"),
        F.coalesce("eos_token_id", F.lit(EOS_ID)).cast("long").alias("eos_token_id"),
        F.coalesce(size, F.lit(NEW_SHARD_TOKENS)).cast("long").alias("tokens_per_shard"),
        F.coalesce("source", F.concat(F.lit("store "), F.col("store_id"), F.lit(" repaired"))).alias("source"))
    return write_stores(kept, stores, output or new_scratch_dir(spark, "repaired")).select(
        "store_id", "shard_id", "n_tokens", "ids_md5")


def trained_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents each run has trained on, how much of them and since which step.

    Answers removal requests, and names the checkpoint to return to: the last one
    before ``first_step``. Runs with missing or corrupt progress go to a quarantine table.
    """
    v = TrainingView(spark, folder)
    progress = write_scratch_table(v.progress(), "progress")
    write_quarantine(progress.where(F.col("status").isin("missing", "corrupt")).select("run_id", "stage_name", "status"), "progress")
    served = F.least(F.col("consumed"), F.col("G") * F.col("steps"), F.col("N")).cast("long")
    samples = st.stage_positions(st.serve_bounds(progress).withColumn("M", served), ORDER).select(
        "run_id", "store_id", "sequence_length", "sample_id",
        (F.col("start_step") + F.floor(F.col("position") / F.col("G"))).cast("long").alias("step"))
    return documents_in_samples(stored_spans(document_parts(v.positions)), samples)


# Plain-SQL statement of the repaired stores (tests compare the job with it).
REPAIR_STORES_SQL = f"""
WITH m AS (SELECT * FROM ({MANIFEST_PARSE_SQL}) WHERE valid),
t AS (
  SELECT t.store_id, t.pos, t.id, CASE WHEN m.tokens_per_shard >= 1 THEN m.tokens_per_shard ELSE 1048576 END AS size
  FROM ({STORE_TOKENS_SQL}) t LEFT JOIN m USING (store_id)
  WHERE m.store_id IS NULL OR t.shard_index < m.num_shards
),
d AS (
  SELECT *, coalesce(sum((id = 3)::INT) OVER (PARTITION BY store_id ORDER BY pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS doc_no FROM t
),
good AS (SELECT store_id, doc_no FROM d GROUP BY ALL HAVING min(id) >= 0 AND max(id) <= 64013),
p AS (
  SELECT store_id, id, size, row_number() OVER (PARTITION BY store_id ORDER BY pos) - 1 AS pos
  FROM d JOIN good USING (store_id, doc_no)
)
SELECT store_id, pos // size AS shard_id, count(*) AS n_tokens, md5(string_agg(id::VARCHAR, ',' ORDER BY pos)) AS ids_md5
FROM p GROUP BY ALL
"""
