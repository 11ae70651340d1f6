"""Jobs for stores that grow while runs train on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.jobs.corpus import SPLIT, SUBSET, WORD_HASH_IDS_SQL, null_text_rows
from shardloom.jobs.training import ORDER, TrainingView
from shardloom.operators import audits
from shardloom.operators import stages as st
from shardloom.operators.corpus import crawl_documents
from shardloom.operators.offsets import running_totals
from shardloom.plans.grow import add_crawls, grown_shards
from shardloom.session import new_scratch_dir, write_quarantine, write_scratch_table
from shardloom.sources.tables import read_table


def grow_store_by_crawl(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Add each crawl's new documents to a shard store, without tokenizing or rewriting what the store holds.

    ``output`` may name a store that earlier loads have written; crawls that it holds
    already add nothing. Rows without text go to a quarantine table.
    """
    write_quarantine(null_text_rows(spark, folder), "null-text")
    store = output or new_scratch_dir(spark, "growing-store")
    add_crawls(crawl_documents(read_table(spark, folder, "web_docs"), SUBSET, SPLIT), store)
    return grown_shards(spark, store)


def resume_on_grown_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Plan the rest of each run on a store that has grown, without any sample that the run has trained on.

    A store's size when training began is that of its earliest valid manifest. The
    samples left are served in the order of the grown store. Runs with missing or
    corrupt progress go to a quarantine table.
    """
    v = TrainingView(spark, folder)
    progress = write_scratch_table(v.progress(), "progress")
    write_quarantine(progress.where(F.col("status").isin("missing", "corrupt")).select("run_id", "stage_name", "status"), "progress")
    versions = read_table(spark, folder, "store_manifests").select("store_id", "written_at", *audits.parse_manifest(F.col("metadata")))
    first = versions.where("valid").groupBy("store_id").agg(F.min_by("total_tokens", "written_at").alias("_tokens"))
    before = F.least("N", F.coalesce(F.floor(F.col("_tokens") / (F.col("sequence_length").cast("long") + 1)), "N"))
    bounds = write_scratch_table(st.serve_bounds(progress).join(first, "store_id", "left").withColumn("_before", before).withColumn(
        "_trained", F.least("consumed", "_before")).withColumn("_wanted", F.col("G") * F.col("remaining_steps")), "grown-bounds")
    stage = ["run_id", "stage_key"]
    trained = st.stage_positions(bounds.withColumn("N", F.col("_before")).withColumn("M", F.col("_trained")), ORDER)
    # Of the grown order no more is needed than what is left to serve, should all trained samples come first.
    order = st.stage_positions(bounds.withColumn("M", F.least(F.col("_wanted") + F.col("_trained"), F.col("N"))), ORDER)
    left = write_scratch_table(order.join(trained.select(*stage, "sample_id"), [*stage, "sample_id"], "left_anti").select(
        *stage, "stage_name", "sample_id", "start_step", "consumed", "G", "_wanted", F.col("position").alias("_at"),
        F.floor(F.col("position") / (1 << 16)).alias("_span")), "samples-left")
    plan = running_totals(left, [(F.lit(1), "position")], ["_at"], stage, "_span").where("position < _wanted").select(
        "run_id", "stage_name", "position", "sample_id",
        (F.col("start_step") + F.floor((F.col("consumed") + F.col("position")) / F.col("G"))).cast("long").alias("step"))
    path = output or new_scratch_dir(spark, "grown-plan")
    plan.repartitionByRange("run_id", "position").write.partitionBy("run_id").parquet(path)
    return spark.read.schema(plan.schema).parquet(path).select(*plan.columns)


# Plain-SQL statement of the grown store (tests compare the job with it).
GROW_STORE_BY_CRAWL_SQL = f"""
WITH d AS (
  SELECT doc_id, min(crawl) AS crawl, arg_min(text, (crawl, arrived_at, text)) AS text
  FROM (SELECT * REPLACE (coalesce(crawl, '') AS crawl) FROM web_docs)
  WHERE subset = '{SUBSET}' AND split = '{SPLIT}' AND text IS NOT NULL
  GROUP BY doc_id
),
w AS (SELECT doc_id, crawl, {WORD_HASH_IDS_SQL} AS ids FROM d),
s AS (
  SELECT doc_id, crawl, list_append(ids, 3) AS ids,
         coalesce(sum(len(ids) + 1) OVER (PARTITION BY crawl ORDER BY doc_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM w
),
t AS (SELECT crawl, doc_id, start + i - 1 AS pos, ids[i] AS id FROM s, range(1, len(ids) + 1) AS t(i)),
k AS (
  SELECT crawl, pos // 1048576 AS shard, count(*) AS n_tokens, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id,
         md5(string_agg(id::VARCHAR, ',' ORDER BY pos)) AS ids_md5
  FROM t GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY crawl, shard) - 1 AS shard_id, * EXCLUDE (shard) FROM k
"""
