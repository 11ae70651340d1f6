import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardloom.jobs import training as jobs
from shardloom.operators import stages as st
from shardloom.operators.samples import exact_order, hash_order
from tests import brute


def _bounds(spark, rows):
    cols = ("run_id long, stage_key string, store_id long, sequence_length int, seed long, N long, M long, "
            "dp int, micro_batch_size int, batch_accumulation_per_replica int, G long, start_step long, "
            "first_position long")
    return spark.createDataFrame(rows, cols)


def _one(spark, dp, mbs, acc, m, first=0, start=1):
    return _bounds(spark, [(1, "a", 1, 2, 42, 8, m, dp, mbs, acc, dp * mbs * acc, start, first)])


def test_orders_match_numpy_and_md5(spark):
    g = spark.createDataFrame([(1, 2, 42, 8, 8), (2, 5, 9, 3000, 3000)],
                              "store_id long, sequence_length int, seed long, N long, limit long")
    exact = {(r.store_id, r.position): r.sample_id for r in exact_order(g).collect()}
    hashed = {(r.store_id, r.position): r.sample_id for r in hash_order(g).collect()}
    assert [exact[(1, p)] for p in range(8)] == [1, 5, 0, 7, 2, 4, 3, 6]
    assert [hashed[(1, p)] for p in range(8)] == [5, 6, 3, 7, 1, 2, 4, 0]
    assert [exact[(2, p)] for p in range(3000)] == list(np.random.RandomState(9).permutation(3000))
    want = sorted(range(3000), key=lambda i: (hashlib.md5(f"9:{i}".encode()).hexdigest(), i))
    assert [hashed[(2, p)] for p in range(3000)] == want


def test_hash_order_does_not_depend_on_partitioning(spark):
    g = spark.createDataFrame([(1, 2, 7, 5000, 5000)], "store_id long, sequence_length int, seed long, N long, limit long")
    a = {r.position: r.sample_id for r in hash_order(g).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.position: r.sample_id for r in hash_order(g.repartition(4)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and sorted(a.values()) == list(range(5000))


def _schedule(spark, bounds):
    rows = st.schedule(st.stage_positions(bounds)).where(F.col("position") >= F.col("first_position")).collect()
    by_rank = {}
    for r in sorted(rows, key=lambda r: (r.rank, r.micro_batch, r.slot)):
        by_rank.setdefault(r.rank, {}).setdefault(r.micro_batch, []).append(r.sample_id)
    return {k: list(v.values()) for k, v in by_rank.items()}


def test_worked_schedules(spark):
    got = st.stage_positions(_one(spark, 1, 4, 1, 4)).collect()
    assert [r.sample_id for r in sorted(got, key=lambda r: r.position)] == [1, 5, 0, 7]
    assert _schedule(spark, _one(spark, 2, 2, 1, 8)) == {0: [[1, 0], [2, 3]], 1: [[5, 7], [4, 6]]}
    assert _schedule(spark, _one(spark, 3, 2, 1, 8)) == {0: [[1, 7]], 1: [[5, 2]], 2: [[0, 4]]}
    resumed = st.stage_positions(_one(spark, 1, 4, 1, 8, first=4)).where("position >= first_position").collect()
    assert [r.sample_id for r in sorted(resumed, key=lambda r: r.position)] == [2, 4, 3, 6]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


PLAN_COLS = ["run_id", "stage_name", "step", "rank", "micro_batch", "slot", "position", "sample_id"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_plan_matches_sequential_planner(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    got = _rows(jobs.plan_training_batches(spark, folder), PLAN_COLS)
    assert got == sorted(brute.plan(folder))


def test_fresh_stage_samples_match_sequential_planner(spark, sf001):
    rows = _rows(jobs.stage_samples(spark, sf001), ["run_id", "stage_name", "position", "sample_id"])
    fresh = brute.plan(sf001, fresh=True)
    # Every scheduled fresh position is a stage sample with the same id.
    served = {(r[0], r[1], r[6]): r[7] for r in fresh}
    stage_rows = {(r[0], r[1], r[2]): r[3] for r in rows}
    assert all(stage_rows[k] == v for k, v in served.items())


def test_resume_is_suffix_of_fresh(spark, sf001):
    fresh = {(r.run_id, r.stage_name, r.position): r.sample_id for r in jobs.stage_samples(spark, sf001).collect()}
    for r in jobs.resume_samples(spark, sf001).collect():
        assert fresh.get((r.run_id, r.stage_name, r.position), r.sample_id) == r.sample_id


def test_progress_matches_sequential_rules(spark, sf001):
    plans = brute.valid_stages(sf001)
    want = brute.progress(sf001, plans)
    got = {(r.run_id, r.stage_name.lower()): (r.consumed, r.remaining_steps, r.status, r.checkpoint_step)
           for r in jobs.latest_progress(spark, sf001).collect()}
    assert got == want


def test_collated_labels_are_shifted_inputs(spark, sf001):
    streams = brute.store_streams(sf001)
    runs = brute.load(sf001, "train_runs").set_index("run_id")
    for r in jobs.clm_collate(spark, sf001).collect():
        run = runs.loc[r.run_id]
        w = int(run.sequence_length) + 1
        ids = streams[int(run.store_id)][r.sample_id * w:(r.sample_id + 1) * w]
        assert r.input_md5 == hashlib.md5(",".join(map(str, ids[:-1])).encode()).hexdigest()
        assert r.label_md5 == hashlib.md5(",".join(map(str, ids[1:])).encode()).hexdigest()
        assert (r.first_input, r.last_label) == (ids[0], ids[-1])


def test_written_batches_hold_the_planned_tokens(spark, sf001, out_dir):
    streams = brute.store_streams(sf001)
    runs = brute.load(sf001, "train_runs").set_index("run_id")
    path = f"{out_dir}/batches"
    digests = jobs.materialize_batches(spark, sf001, path)
    written = spark.read.parquet(path)
    assert written.count() == digests.count() > 0
    for r in written.orderBy(F.xxhash64("run_id", "rank", "step", "slot")).limit(2000).collect():
        run = runs.loc[r.run_id]
        w = int(run.sequence_length) + 1
        ids = list(streams[int(run.store_id)][r.sample_id * w:(r.sample_id + 1) * w])
        assert (r.input_ids, r.label_ids) == (ids[:-1], ids[1:])


def test_rank_balance_and_dropped_report_laws(spark, sf001):
    for r in jobs.dropped_samples_report(spark, sf001).collect():
        assert r.served + r.capped + r.rank_drop + r.batch_drop == r.requested
    assert all(r.balanced for r in jobs.rank_balance(spark, sf001).collect())


def test_cycle_repeats_order(spark, sf001):
    rows = jobs.cycle_samples(spark, sf001).collect()
    limited = {(r.run_id, r.position): r.sample_id for r in jobs.limit_samples(spark, sf001).collect()}
    n_by_run = {}
    for r in rows:
        n_by_run.setdefault(r.run_id, set()).add(r.pass_no)
        if (r.run_id, r.position) in limited:
            assert limited[(r.run_id, r.position)] == r.sample_id
    assert any(len(p) > 1 for p in n_by_run.values())


def test_hash_plan_follows_hash_order(spark, sf001):
    order = {(r.store_id, r.sequence_length, r.position): r.sample_id
             for r in jobs.shuffle_samples_hash(spark, sf001).collect()}
    runs = {r.run_id: (r.store_id, r.sequence_length) for r in brute.load(sf001, "train_runs").itertuples()}
    exact = jobs.plan_training_batches(spark, sf001).collect()
    hashed = jobs.plan_training_batches_hash(spark, sf001).collect()
    assert sorted((r.run_id, r.stage_name, r.position, r.rank, r.step) for r in exact) == sorted(
        (r.run_id, r.stage_name, r.position, r.rank, r.step) for r in hashed)
    for r in hashed:
        assert order[(*runs[r.run_id], r.position)] == r.sample_id


SQL_CHECKED = ["shuffle_samples_hash", "plan_training_batches_hash", "rank_cursor", "stage_validation", "stage_plan_summary", "dropped_samples_report", "latest_progress",
               "consumption_stats", "checkpoint_validation", "training_throughput", "run_config_validation"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_training_reports_match_sql(spark, data_dir, folder_name, name):
    from tests.sqlcheck import assert_same
    folder = f"{data_dir}/{folder_name}"
    mod = jobs if hasattr(jobs, name) else None
    fn = getattr(mod, name) if mod else getattr(__import__("shardloom.jobs.stores", fromlist=[name]), name)
    assert_same(fn(spark, folder), folder, getattr(jobs, name.upper() + "_SQL"))


def test_chain_order_equals_numpy_permutation(spark):
    g = spark.createDataFrame([(1, 2, 42, 8, 8), (2, 5, 9, 20011, 20011), (3, 5, 4294967295, 3001, 100),
                               (4, 5, 42, 1, 1)],
                              "store_id long, sequence_length int, seed long, N long, limit long")
    got = {}
    for r in exact_order(g, local_limit=0).collect():
        got.setdefault(r.store_id, {})[r.position] = r.sample_id
    assert [got[1][p] for p in range(8)] == [1, 5, 0, 7, 2, 4, 3, 6]
    assert [got[2][p] for p in range(20011)] == list(np.random.RandomState(9).permutation(20011))
    assert [got[3][p] for p in range(100)] == list(np.random.RandomState(4294967295).permutation(3001)[:100])
    assert len(got[3]) == 100 and got[4] == {0: 0}


def test_plan_with_distributed_permutation(spark, sf001, monkeypatch):
    from shardloom.operators import samples

    monkeypatch.setattr(samples, "LOCAL_PERMUTATION_LIMIT", 0)
    got = _rows(jobs.plan_training_batches(spark, sf001), PLAN_COLS)
    assert got == sorted(brute.plan(sf001))
