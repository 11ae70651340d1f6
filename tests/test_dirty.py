"""Jobs on a copy of the sf0.01 tables with made-up dirty rows added.

Every added row below is invented for this test: unknown runs and stores,
duplicate and badly written stage names, bad starts, corrupt, repeated and
inconsistent checkpoints, unusable run settings, a store too short for any
sample and broken manifests.
"""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shardloom.jobs import stores as store_jobs
from shardloom.jobs import training as jobs
from tests import brute
from tests.sqlcheck import assert_same

T0 = pd.Timestamp("2024-05-01 10:00:00", tz="UTC")


SCHEMAS = {}


def _write(folder, name, df):
    schema = SCHEMAS[name].remove_metadata()
    table = pa.Table.from_pandas(df, schema=schema, preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us",
                   allow_truncated_timestamps=True)


@pytest.fixture(scope="module")
def dirty(sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("train_runs", "data_stages", "checkpoints", "shard_chunks", "store_manifests", "web_docs",
                 "token_requests"):
        SCHEMAS[name] = pq.read_schema(f"{sf001}/{name}.parquet")
    runs = pd.read_parquet(f"{sf001}/train_runs.parquet")
    base = runs.iloc[0].to_dict()
    extra_runs = []
    for run_id, change in [(600, {"dp": 0}), (601, {"sequence_length": 0}), (602, {"train_steps": -1}),
                           (603, {"eos_token_id": 9000}), (604, {"store_id": 4242}), (605, {"store_id": 77}),
                           (606, {"pad_token_id": None}), (607, {}), (608, {}), (609, {"sequence_length": -1})]:
        row = dict(base, run_id=run_id, config_name=f"made_up_{run_id}", created_at=T0, **change)
        extra_runs.append(row)
    runs = pd.concat([runs, pd.DataFrame(extra_runs)], ignore_index=True)
    runs["pad_token_id"] = runs["pad_token_id"].astype("Int64")
    _write(folder, "train_runs", runs)

    stages = pd.read_parquet(f"{sf001}/data_stages.parquet")
    extra = [
        (500, " Main ", 40, 7, None, 0),        # same name as 'main' after trim and case folding
        (999, "pretrain", 1, 42, None, 0),      # unknown run
        (607, "warmup", 0, 42, None, 0),        # starts before step 1
        (607, "decay", 500, 42, None, 0),       # starts after the last step
        (608, "PRETRAIN  ", 1, 5, None, 0),     # upper case and trailing spaces, valid
        (608, "anneal", 30, 5, 4242, 0),        # store override that does not exist
        (605, "pretrain", 1, 42, None, 0),      # store too short for a sample
        (604, "pretrain", 1, 42, None, 0),      # run store unknown
        (600, "pretrain", 1, 42, None, 0), (601, "pretrain", 1, 42, None, 0), (609, "pretrain", 1, 42, None, 0),  # no schedule
        (606, "pretrain", 1, 42, 80, 0),        # store override with a partial file only
    ]
    stages = pd.concat([stages, pd.DataFrame(extra, columns=stages.columns)], ignore_index=True)
    stages["store_id"] = stages["store_id"].astype("Int64")
    _write(folder, "data_stages", stages)

    ck = pd.read_parquet(f"{sf001}/checkpoints.parquet")
    extra = [
        (500, 72, "MAIN", 76, T0), (500, 80, "main", None, T0), (500, 80, "warmup", -5, T0),
        (511, 40, "pretrain", 999, T0), (511, 40, "pretrain", 999, T0), (511, 40, "other", 3, T0),
        (998, 5, "x", 1, T0), (522, 10, "pretrain", 320, T0 - pd.Timedelta(days=400)),
    ]
    ck = pd.concat([ck, pd.DataFrame(extra, columns=ck.columns)], ignore_index=True)
    ck["consumed_train_samples"] = ck["consumed_train_samples"].astype("Int64")
    _write(folder, "checkpoints", ck)

    chunks = pd.read_parquet(f"{sf001}/shard_chunks.parquet")
    short = pd.DataFrame([(77, "s_00000.npy", 0, "<u4", [5, 6, 7]), (80, "s_00000.npy.tmp", 0, "<u4", [5])], columns=chunks.columns)
    _write(folder, "shard_chunks", pd.concat([chunks, short], ignore_index=True))

    man = pd.read_parquet(f"{sf001}/store_manifests.parquet")
    extra = [
        (77, "/made/up/77", T0, '{"tokenizer": "t", "vocab_size": "64014", "eos_token_id": 3, '
                                '"total_tokens": 3, "num_shards": "1", "tokens_per_shard": 8, "x": [1]}'),
        (78, "/made/up/78", T0, '{"tokenizer": "t", "vocab_size": 640'),
        (79, "/made/up/79", T0, '{"tokenizer": "t", "vocab_size": 10}'),
        # A later manifest for store 1007 that records fewer shards than the folder holds.
        (1007, "/data/stores/1007/", T0, '{"tokenizer": "indic-spm-64k", "vocab_size": 64014, "eos_token_id": 3, '
                                         '"total_tokens": 81920, "num_shards": 10, "tokens_per_shard": 8192}'),
    ]
    _write(folder, "store_manifests", pd.concat([man, pd.DataFrame(extra, columns=man.columns)], ignore_index=True))

    for name in ("web_docs", "token_requests"):
        _write(folder, name, pd.read_parquet(f"{sf001}/{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["shuffle_samples_hash", "plan_training_batches_hash", "rank_cursor",
                                  "stage_validation", "stage_plan_summary", "dropped_samples_report",
                                  "latest_progress", "consumption_stats", "checkpoint_validation",
                                  "training_throughput", "run_config_validation"])
def test_dirty_reports_match_sql(spark, dirty, name):
    fn = getattr(jobs, name) if name != "run_config_validation" else store_jobs.run_config_validation
    assert_same(fn(spark, dirty), dirty, getattr(jobs, name.upper() + "_SQL"))


def test_dirty_validation_finds_every_case(spark, dirty):
    reasons = {(r.run_id, r.stage_name): r.reason for r in jobs.stage_validation(spark, dirty).collect()}
    assert reasons[(500, " Main ")] == reasons[(500, "main")] == "duplicate_stage"
    assert reasons[(999, "pretrain")] == "unknown_run"
    assert reasons[(607, "warmup")] == reasons[(607, "decay")] == "bad_start"
    assert reasons[(608, "anneal")] == "unknown_store"
    runs = {r.run_id: r.reason for r in store_jobs.run_config_validation(spark, dirty).collect()}
    assert runs == {600: "bad_parallelism", 601: "bad_length", 602: "bad_steps", 603: "bad_special_ids",
                    604: "unknown_store", 605: "short_store", 606: "bad_special_ids", 609: "bad_length"}


def test_dirty_plan_matches_sequential_planner(spark, dirty):
    cols = ["run_id", "stage_name", "step", "rank", "micro_batch", "slot", "position", "sample_id"]
    got = sorted(tuple(r[c] for c in cols) for r in jobs.plan_training_batches(spark, dirty).collect())
    want = [r for r in brute.plan(dirty) if r[0] not in (600, 601, 602)]
    assert got == sorted(want)


@pytest.mark.parametrize("name", ["dirty", "sf0.01", "sf0.1"])
def test_launch_readiness_names_what_stops_a_run(spark, dirty, data_dir, name):
    dirty = dirty if name == "dirty" else f"{data_dir}/{name}"
    got = {r["run_id"]: r for r in jobs.launch_readiness(spark, dirty).collect()}
    plans = brute.valid_stages(dirty)
    progress, streams, runs = brute.progress(dirty, plans), brute.store_streams(dirty), brute.load(dirty, "train_runs")
    listed = lambda name: {r["run_id"] for r in name.collect()}
    checks = {"config": listed(store_jobs.run_config_validation(spark, dirty)), "stages": listed(jobs.stage_validation(spark, dirty)),
              "no_stage": set(runs.run_id) - set(brute.load(dirty, "data_stages").run_id),
              "progress": {run for (run, _), p in progress.items() if p[2] in ("missing", "corrupt")},
              "vocabulary": listed(store_jobs.vocab_range_audit(spark, dirty).where("not ok"))}
    assert set(got) == set(runs.run_id)
    for run, r in got.items():
        problems = sorted(name for name, bad in checks.items() if run in bad)
        assert (r["problems"], r["ready"]) == (problems, not problems)
        if set(problems) - {"vocabulary"}:
            assert r["remaining_steps"] is None and r["unfed_steps"] is None
            continue
        row, stages = plans[run]
        g = int(row.dp) * int(row.micro_batch_size) * int(row.batch_accumulation_per_replica)
        left = [(progress[run, s["key"]][1], max(0, len(streams.get(s["store"], [])) // (int(row.sequence_length) + 1)
                                                 - progress[run, s["key"]][0]) // g) for s in stages]
        assert (r["remaining_steps"], r["unfed_steps"]) == (sum(a for a, _ in left), sum(max(0, a - b) for a, b in left))


@pytest.mark.parametrize("name,planned", [("dirty", False), ("sf0.01", True), ("sf0.1", True)])
def test_rolled_back_runs_skip_what_they_were_served(spark, dirty, data_dir, name, planned):
    dirty = dirty if name == "dirty" else f"{data_dir}/{name}"
    plans, checkpoints, streams = brute.valid_stages(dirty), brute.load(dirty, "checkpoints"), brute.store_streams(dirty)
    progress, want = brute.progress(dirty, plans), []
    for run, (row, stages) in plans.items():
        steps = sorted(set(checkpoints[checkpoints.run_id == run].step))
        shape = [int(row[c]) for c in ("dp", "micro_batch_size", "batch_accumulation_per_replica", "sequence_length")]
        if not steps or min(shape) < 1 or any(progress[run, s["key"]][2] in ("missing", "corrupt") for s in stages):
            continue
        back, g = ([0, *steps][-2]), shape[0] * shape[1] * shape[2]
        for s in stages:
            c, n = progress[run, s["key"]][0], len(streams.get(s["store"], [])) // (shape[3] + 1)
            first = max(s["start"], back + 1)
            order = np.random.RandomState(s["seed"]).permutation(n)
            want += [(run, s["name"], p, int(order[p]), first + (p - c) // g)
                     for p in range(c, min(c + g * max(0, s["start"] + s["steps"] - first), n))]
    got = jobs.roll_back_runs(spark, dirty).collect()
    assert sorted(map(tuple, got)) == sorted(want) and bool(want) == planned


def test_dirty_manifests(spark, dirty):
    m = {r.store_id: r for r in store_jobs.manifest_parse(spark, dirty).collect()}
    assert m[77].valid and m[77].vocab_size == 64014 and m[77].num_shards == 1
    assert not m[78].valid and m[78].tokenizer is None
    assert not m[79].valid
    audit = {r.store_id: r for r in store_jobs.store_audit(spark, dirty).collect()}
    assert audit[78].status == "missing" and audit[77].status == "present" and audit[77].counts_agree
    assert audit[1007].stray_shards == 2 and audit[1007].counts_agree is False
    strays = sorted((r.store_id, r.shard_index) for r in store_jobs.stray_shards(spark, dirty).collect())
    assert strays == [(1007, 10), (1007, 11)]


@pytest.mark.parametrize("name", ["manifest_parse", "stray_shards", "store_audit", "vocab_range_audit", "eos_audit",
                                  "shard_scan", "token_range", "token_lookup", "token_requests_validate",
                                  "run_capacity", "sample_windows"])
def test_dirty_store_reports_match_sql(spark, dirty, name):
    assert_same(getattr(store_jobs, name)(spark, dirty), dirty, getattr(store_jobs, name.upper() + "_SQL"))


def test_names_and_manifests_match_to_their_end(spark):
    from pyspark.sql import functions as F

    from shardloom.functions.names import is_shard_file
    from shardloom.operators.audits import parse_manifest

    names = spark.createDataFrame([("shard_00001.npy",), ("shard_00001.npy\n",)], "n string")
    assert [r[0] for r in names.select(is_shard_file(F.col("n"))).collect()] == [True, False]
    # Made-up manifests: a good one, one with text behind the object, one with a padded number, one with a large number.
    good = ('{"tokenizer": "t", "vocab_size": 5, "eos_token_id": 3, "total_tokens": "7", "num_shards": 1, '
            '"tokens_per_shard": 7}')
    texts = [good, good + " oops", good.replace('"7"', '" 7 "'), good.replace('"7"', "1000000000000000000")]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, m string").select("i", *parse_manifest(F.col("m"))).collect()
    assert [r["valid"] for r in sorted(rows)] == [True, False, False, True]


def test_planning_leaves_nothing_cached(spark, sf0001):
    from shardloom.jobs import training

    spark.catalog.clearCache()
    for _ in range(2):
        training.limit_samples(spark, sf0001).count()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0
