"""Orders in closed form: permutations, single steps, and runs served to their last step."""

import collections

import numpy as np
from pyspark.sql import functions as F

from shardloom.jobs import training
from shardloom.operators.passes import full_run_places, permute
from shardloom.operators.stages import fresh_progress, repeated_positions, serve_bounds


def test_every_order_is_a_permutation_and_can_be_undone():
    for n in (1, 2, 3, 5, 16, 17, 1000, 4097):
        place, size = np.arange(n), np.full(n, n)
        seen = [permute(place, size, np.full(n, key)) for key in (0, 1, -9, 2**62)]
        for key, order in zip((0, 1, -9, 2**62), seen):
            assert sorted(order.tolist()) == list(range(n))
            assert permute(order, size, np.full(n, key), inverse=True).tolist() == place.tolist()
        if n >= 16:
            assert len({tuple(o.tolist()) for o in seen}) == 4
    big = np.array([2**50 + 1] * 3)
    assert (permute(np.array([0, 5, 2**50]), big, np.zeros(3, np.int64)) < big).all()


def test_full_runs_serve_all_samples_equally_often(spark, sf0001):
    v = training.TrainingView(spark, sf0001)
    table = v.stage_table()
    rows = training.full_run_steps(v, last_step=40)
    plan = rows.collect()
    stages = {(r["run_id"], r["stage_name"]): r for r in table.collect()}
    unfed = {r["run_id"] for r in stages.values() if r["N"] == 0}
    counts = collections.Counter((r["run_id"], r["stage_name"]) for r in plan)
    assert counts == {k: r["G"] * min(r["steps"], 41 - r["start_step"]) for k, r in stages.items()
                      if r["run_id"] not in unfed and r["start_step"] <= 40}
    served, numbers = collections.defaultdict(collections.Counter), {}
    for r in plan:
        served[r["run_id"], r["store_id"], r["pass_no"]][r["sample_id"]] += 1
        stage = stages[r["run_id"], r["stage_name"]]
        assert r["step"] == stage["start_step"] + r["position"] // stage["G"] and 0 <= r["sample_id"] < stage["N"]
        numbers[r["run_id"], r["store_id"]] = stage["N"]
    for (run, store, number), samples in served.items():
        assert max(samples.values()) == 1
        if (run, store, number + 1) in served:
            assert len(samples) == numbers[run, store]


def test_full_runs_join_no_positions(spark):
    stage = spark.createDataFrame(
        [(1, "a", "a", 7, 1, 3, 1, 100000, 2, 1, 1, 2, 8, 100000)],
        "run_id long, stage_name string, stage_key string, store_id long, start_step long, N long, seed long, steps long,"
        "dp int, micro_batch_size int, batch_accumulation_per_replica int, G long, sequence_length int, train_steps long")
    places = full_run_places(stage)
    assert "Join" not in places._jdf.queryExecution().optimizedPlan().toString()
    assert places.count() == 200000


def test_runs_longer_than_their_store_start_the_order_again(spark):
    lengths = {1: (3, 20), 2: (5, 5), 3: (5, 4), 4: (1, 9), 5: (0, 9), 6: (3, 0)}
    runs = spark.createDataFrame([(r, n, 8, 42, n, m) for r, (n, m) in lengths.items()],
                                 "run_id long, store_id long, sequence_length int, seed long, N long, M long")
    want = {(r, p, int(np.random.RandomState(42).permutation(n)[p % n]), p // n) for r, (n, m) in lengths.items() if n for p in range(m)}
    for passes in (1, 2, 100):
        got = [tuple(r) for r in repeated_positions(runs, passes=passes).collect()]
        assert len(got) == len(want) and set(got) == want


def test_one_step_is_the_same_alone_and_in_the_whole_plan(spark, sf0001):
    v = training.TrainingView(spark, sf0001)
    whole = training.full_run_steps(v, last_step=30).where(F.col("step") == 17)
    alone = training.full_run_steps(v, 17, 17)
    assert sorted(whole.collect()) == sorted(alone.collect()) and alone.count() > 0


def test_ranks_and_slots_are_those_of_the_usual_plan(spark, sf0001):
    v = training.TrainingView(spark, sf0001)
    usual = training.st.schedule(training.st.stage_positions(serve_bounds(fresh_progress(v.stage_table())), "hash"))
    key = ["run_id", "stage_name", "position"]
    both = usual.select(*key, "step", "rank", "micro_batch", "slot").join(
        training.full_run_steps(v, last_step=20).select(*key, *(F.col(c).alias(f"_{c}") for c in ("step", "rank", "micro_batch", "slot"))), key)
    assert both.count() > 0 and both.where("step != _step or rank != _rank or micro_batch != _micro_batch or slot != _slot").count() == 0
