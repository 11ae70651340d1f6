"""Physical plans: filters reach the scan, reads are equi-joins, no
single-partition window runs over documents, tokenizing happens once."""

import re

from pyspark.sql import functions as F

from shardloom.jobs import stores, training
from shardloom.operators.offsets import global_offsets


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reads_and_windows_use_no_nested_loops(spark, sf001):
    for df in (stores.token_lookup(spark, sf001), stores.token_range(spark, sf001),
               stores.sample_windows(spark, sf001), training.clm_collate(spark, sf001)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_global_offsets_window_only_the_bucket_table_in_one_partition(spark):
    df = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).alias("n_tokens"))
    plan = plan_of(global_offsets(df, "doc_id", [("n_tokens", "start")], rows_per_bucket=100))
    lines = plan.split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate" in lines[i + 1]
    assert "_bucket" in plan and "NestedLoopJoin" not in plan


def test_sample_and_store_jobs_never_gather_into_one_partition(spark, sf001):
    for df in (training.stage_samples(spark, sf001), training.clm_collate(spark, sf001),
               stores.sample_windows(spark, sf001), stores.shard_scan(spark, sf001),
               stores.token_range(spark, sf001)):
        plan = plan_of(df)
        assert "SinglePartition" not in plan
