import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shardloom.jobs import streams as jobs
from shardloom.jobs import training
from shardloom.jobs.training import TrainingView
from shardloom.plans.prepare import PrepareSettings
from shardloom.sources.files import join
from shardloom.sources.tables import read_table, read_table_stream
from shardloom.streaming import ingest, monitors, pack, replan
from tests import brute
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("name", ["stream_corpus_ingest", "stream_store_audit", "stream_consumption"])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(getattr(jobs, name)(spark, folder), folder, getattr(jobs, name.upper() + "_SQL"))


def _split_by_arrival(spark, folder, name, order_cols, parts, out):
    """Write table ``name`` as ``parts`` files in arrival order (the feed as it was delivered)."""
    df = read_table(spark, folder, name).toPandas().sort_values(order_cols, kind="stable").reset_index(drop=True)
    src = os.path.join(out, name + ".parquet")
    os.makedirs(src)
    size = -(-len(df) // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(src, f"part-{i:03d}.parquet")
        chunk = df.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, read_table(spark, folder, name).schema).coalesce(1).write.parquet(p + ".d")
        paths.append(p + ".d")
    return src, paths


def _stage(paths, src, upto):
    """Expose the first ``upto`` delivered files to the stream (files arrive one by one)."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(src, os.path.basename(p) + f)):
                os.link(os.path.join(p, f), os.path.join(src, os.path.basename(p) + f))


def test_ingest_survives_restart(spark, sf001, out_dir):
    staging = os.path.join(out_dir, "staging")
    os.makedirs(staging)
    src, paths = _split_by_arrival(spark, sf001, "web_docs", ["arrived_at", "doc_id"], 4, staging)
    feed = os.path.join(out_dir, "feed")
    live = os.path.join(feed, "web_docs.parquet")
    os.makedirs(live)
    table, ck = os.path.join(out_dir, "docs"), os.path.join(out_dir, "ck")
    for upto in (2, 4):
        _stage(paths, live, upto)
        stream = read_table_stream(spark, feed, "web_docs", max_files_per_trigger=1)
        result = ingest.ingest_corpus(stream, table, ck)
    assert result.segments >= 4
    assert_same(result.read(), sf001, jobs.STREAM_CORPUS_INGEST_SQL)


def test_keyed_log_compacts_and_skips_replays(spark, out_dir):
    from pyspark.sql import types as T
    from shardloom.sources.versioned import KeyedLog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = KeyedLog(spark, os.path.join(out_dir, "log"), schema, ["k"], max_segments=3)
    for b in range(6):
        log.upsert(spark.createDataFrame([(b % 2, b), (10 + b, b)], schema), b)
    assert not log.upsert(spark.createDataFrame([(0, 99)], schema), 5)
    assert log.segments <= 3
    got = {r.k: r.v for r in log.read().collect()}
    assert got == {0: 4, 1: 5, **{10 + b: b for b in range(6)}}


def _arrival_stream(folder, settings):
    """Sequential version: first deliveries in arrival order, EOS after each, cut into shards."""
    import hashlib
    w = brute.load(folder, "web_docs")
    w = w[(w.subset == "hin_Deva") & (w.split == "train")].sort_values(["arrived_at", "doc_id"], kind="stable")
    w = w.drop_duplicates("doc_id", keep="first")
    w = w[w.text.notna()]
    ids, owner = [], []
    for r in w.itertuples():
        words = [x for x in __import__("re").split("[ \t\r\n]+", r.text) if x]
        toks = [4 + int(hashlib.md5(x.encode()).hexdigest()[:8], 16) % 64010 for x in words] + [3]
        ids.extend(toks)
        owner.extend([r.doc_id] * len(toks))
    s = settings.tokens_per_shard
    k = min(-(-settings.target_tokens // s), len(ids) // s)
    return [(i, hashlib.md5(",".join(map(str, ids[i * s:(i + 1) * s])).encode()).hexdigest(), owner[i * s],
             owner[(i + 1) * s - 1]) for i in range(k)]


def test_pack_stream_survives_restart(spark, sf001, out_dir):
    settings = PrepareSettings(tokens_per_shard=7000, target_tokens=100000)
    staging = os.path.join(out_dir, "staging")
    os.makedirs(staging)
    src, paths = _split_by_arrival(spark, sf001, "web_docs", ["arrived_at", "doc_id"], 5, staging)
    feed = os.path.join(out_dir, "feed")
    live = os.path.join(feed, "web_docs.parquet")
    os.makedirs(live)
    store, state, ck = (os.path.join(out_dir, x) for x in ("store", "state", "ck"))
    for upto in (2, 5):
        _stage(paths, live, upto)
        stream = read_table_stream(spark, feed, "web_docs", max_files_per_trigger=1)
        rows = pack.pack_stream(stream, store, state, ck, settings)
    got = sorted((r.shard_id, r.ids_md5, r.first_doc_id, r.last_doc_id) for r in rows.collect())
    assert got == _arrival_stream(sf001, settings)
    assert len(got) == len([f for f in os.listdir(store) if f.endswith(".npy")])
    assert os.path.exists(os.path.join(store, "metadata.json"))


def test_replan_equals_batch_plan(spark, sf001, out_dir):
    staging = os.path.join(out_dir, "staging")
    os.makedirs(staging)
    src, paths = _split_by_arrival(spark, sf001, "checkpoints", ["saved_at", "run_id", "step"], 3, staging)
    feed = os.path.join(out_dir, "feed")
    live = os.path.join(feed, "checkpoints.parquet")
    os.makedirs(live)
    plan_path, seen, ck = (os.path.join(out_dir, x) for x in ("plan", "seen", "ck"))
    for upto in (1, 3):
        _stage(paths, live, upto)
        stream = read_table_stream(spark, feed, "checkpoints", max_files_per_trigger=1)
        plan = replan.replan_stream(stream, TrainingView(spark, sf001), plan_path, seen, ck)
    cols = ["run_id", "stage_name", "step", "rank", "micro_batch", "slot", "position", "sample_id"]
    got = sorted(tuple(r[c] for c in cols) for r in plan.read().collect())
    assert got == sorted(brute.plan(sf001))


@pytest.mark.parametrize("shard,budget", [(100000000, 20), (3000, 4)])
def test_pack_stream_matches_sql(spark, sf001, out_dir, shard, budget):
    settings = PrepareSettings(tokens_per_shard=shard, target_tokens=shard * budget)
    rows = pack.pack_stream(read_table_stream(spark, sf001, "web_docs"), os.path.join(out_dir, "store"),
                            os.path.join(out_dir, "state"), os.path.join(out_dir, "ck"), settings)
    sql = jobs.STREAM_PACK_SQL.replace("100000000", str(shard)).replace("least(20,", f"least({budget},")
    assert_same(rows, sf001, sql)
