"""Jobs on the documents inside stores, and on stores that grow, against plain Python and SQL.

All ids and texts that the tests build themselves are made up.
"""

import collections
import json
import math

import brute
import numpy as np
import pytest
from sqlcheck import assert_same

from shardloom.jobs import documents, growing, profiles
from shardloom.operators.replays import uneven_ranges
from shardloom.operators.stored_documents import document_parts, stored_spans
from shardloom.plans import grow, prepare
from shardloom.sources.files import read_bytes


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def documents_of(ids):
    """(start, end) of each document of a stream."""
    ends = [i + 1 for i, x in enumerate(ids) if x == 3]
    if not ends or ends[-1] < len(ids):
        ends.append(len(ids))
    return list(zip([0, *ends], ends)) if ids else []


def trained(folder):
    """Each sample that a run has trained on: run, stage, store, length, sample, step."""
    streams, plans = brute.store_streams(folder), brute.valid_stages(folder)
    state = brute.progress(folder, plans)
    for run_id, (r, stages) in plans.items():
        g = int(r.dp * r.micro_batch_size * r.batch_accumulation_per_replica)
        if g < 1 or r.sequence_length < 1 or any(state[run_id, s["key"]][2] in ("missing", "corrupt") for s in stages):
            continue
        for s in stages:
            n = len(streams.get(s["store"], [])) // (int(r.sequence_length) + 1)
            order = np.random.RandomState(s["seed"]).permutation(n)[: g * s["steps"]]
            for p, sample in enumerate(order[: state[run_id, s["key"]][0]].tolist()):
                yield run_id, s["store"], int(r.sequence_length) + 1, sample, s["start"] + p // g


def test_documents_across_chunks(spark):
    streams = {1: [5, 3, 3, 6, 7, 8, 9, 3, 64014, 1], 2: [3], 3: [4, 4, 4, 4, 4, 4, 3]}
    rows = [(s, at, len(ids[at:at + 3]), ids[at:at + 3]) for s, ids in streams.items() for at in range(0, len(ids), 3)]
    positions = spark.createDataFrame([*rows, (4, 0, 0, [])], "store_id long, cstart long, n long, ids array<int>").repartition(3)
    got = {(r["store_id"], r["doc_no"], r["start"], r["n_tokens"], r["out_of_vocab"])
           for r in stored_spans(document_parts(positions, 3, 64014)).collect()}
    assert got == {(s, i, a, b - a, max(ids[a:b]) > 64013) for s, ids in streams.items() for i, (a, b) in enumerate(documents_of(ids))}


def test_repaired_stores(spark, folder, out_dir):
    assert_same(documents.repair_stores(spark, folder, out_dir), folder, documents.REPAIR_STORES_SQL)


def test_trained_documents(spark, folder):
    streams, want = brute.store_streams(folder), {}
    spans = {s: documents_of(ids) for s, ids in streams.items()}
    owner = {s: np.repeat(np.arange(len(x)), [b - a for a, b in x]) for s, x in spans.items()}
    for run, store, width, sample, step in trained(folder):
        for doc, n in collections.Counter(owner[store][sample * width:(sample + 1) * width].tolist()).items():
            tokens, first = want.get((run, store, doc), (0, step))
            want[run, store, doc] = tokens + n, min(first, step)
    got = documents.trained_documents(spark, folder).collect()
    assert {(r["run_id"], r["store_id"], r["doc_no"]): (r["tokens_trained"], r["first_step"]) for r in got} == want
    assert len(got) == len(want) > 0
    assert all(r["n_tokens"] == np.subtract(*spans[r["store_id"]][r["doc_no"]][::-1]) for r in got)


def test_step_profiles(spark, folder):
    streams, plans = brute.store_streams(folder), brute.valid_stages(folder)
    counts = {s: collections.Counter(ids) for s, ids in streams.items()}
    steps = collections.defaultdict(list)
    for run, stage, step, *_, sample in brute.plan(folder, fresh=True):
        store = next(s["store"] for s in plans[run][1] if s["name"] == stage)
        steps[run, step, stage].append((store, sample))
    got = {(r["run_id"], r["step"], r["stage_name"]): r for r in profiles.profile_steps(spark, folder).collect()}
    assert got.keys() == steps.keys()
    seen = collections.defaultdict(set)
    for (run, step, stage), served in sorted(steps.items()):
        r, width = got[run, step, stage], int(plans[run][0].sequence_length) + 1
        ids = [streams[store][j * width:(j + 1) * width] for store, j in served]
        losses = [-math.log(counts[store][x] / len(streams[store])) for (store, _), s in zip(served, ids) for x in s[1:]]
        assert r["samples"] == len(served)
        assert r["repeated_samples"] == sum(s in seen[run] for s in served)
        assert r["n_eos"] == sum(s[1:].count(3) for s in ids)
        assert r["out_of_vocab"] == sum(not 0 <= x < plans[run][0].vocab_size for s in ids for x in s)
        assert r["baseline_loss"] == pytest.approx(sum(losses) / len(losses))
        seen[run].update(served)


def test_samples_are_profiled_across_spans(spark, monkeypatch):
    monkeypatch.setattr(profiles, "SPAN", 5)
    stream = [7, 3, 9, 9, 3, -1, 8, 7, 7, 3, 12, 9, 9, 4]
    rows = [(1, at, len(stream[at:at + 4]), stream[at:at + 4]) for at in range(0, len(stream), 4)]
    positions = spark.createDataFrame([*rows, (2, 0, 1, [5])], "store_id long, cstart long, n long, ids array<int>")
    lengths = spark.createDataFrame([(1, len(stream)), (2, 1)], "store_id long, T long")
    shapes = spark.createDataFrame([(1, 2, 9), (1, 6, 9), (1, 6, 13)], "store_id long, sequence_length int, vocab_size long")
    got = {tuple(r)[:4]: r for r in profiles.sample_profiles(positions, lengths, shapes).select(
        *profiles.SAMPLE, "vocab_size", "n_eos", "out_of_vocab", "loss").collect()}
    for length, vocabulary in ((2, 9), (6, 9), (6, 13)):
        for j in range(len(stream) // (length + 1)):
            ids = stream[j * (length + 1):(j + 1) * (length + 1)]
            r = got[1, length, j, vocabulary]
            assert (r["n_eos"], r["out_of_vocab"]) == (ids[1:].count(3), sum(not 0 <= x < vocabulary for x in ids))
            assert r["loss"] == pytest.approx(-sum(math.log(stream.count(x) / len(stream)) for x in ids[1:]))
    assert {k[0] for k in got} == {1}


def test_grown_store_by_crawl(spark, folder):
    assert_same(growing.grow_store_by_crawl(spark, folder), folder, growing.GROW_STORE_BY_CRAWL_SQL)


def test_loads_leave_older_shards_alone(spark, out_dir):
    settings = prepare.PrepareSettings(tokens_per_shard=7, prefix="shard")
    rows = [("a", i, "w " * (i % 5)) for i in range(9)] + [("b", i, f"other {i}") for i in range(6, 14)] + [("c", 20, "")]
    docs = lambda crawls: spark.createDataFrame([r for r in rows if r[0] in crawls], "crawl string, doc_id long, text string")
    shards = lambda path: sorted(tuple(r) for r in grow.grown_shards(spark, path).collect())
    grow.add_crawls(docs("a"), f"{out_dir}/steps", settings)
    first = shards(f"{out_dir}/steps")
    before = {s[0]: read_bytes(f"{out_dir}/steps/shard_{s[0]:05d}.npy") for s in first}
    grow.add_crawls(docs("bc"), f"{out_dir}/steps", settings)
    assert shards(f"{out_dir}/steps")[: len(first)] == first
    assert all(read_bytes(f"{out_dir}/steps/shard_{i:05d}.npy") == data for i, data in before.items())
    assert grow.add_crawls(docs("abc"), f"{out_dir}/steps", settings) == 0
    grow.add_crawls(docs("abc"), f"{out_dir}/once", settings)
    assert shards(f"{out_dir}/once") == shards(f"{out_dir}/steps")
    manifest = json.loads(read_bytes(f"{out_dir}/steps/metadata.json"))
    assert manifest["num_shards"] == len(shards(f"{out_dir}/once"))
    assert manifest["total_tokens"] == sum(s[2] for s in shards(f"{out_dir}/once"))


def test_grown_stores_serve_no_trained_sample(spark, folder):
    got = collections.defaultdict(list)
    for r in growing.resume_on_grown_store(spark, folder).collect():
        got[r["run_id"], r["stage_name"]].append((r["position"], r["sample_id"], r["step"]))
    streams, plans = brute.store_streams(folder), brute.valid_stages(folder)
    state, want = brute.progress(folder, plans), {}
    totals = {}
    for m in brute.load(folder, "store_manifests").sort_values("written_at").itertuples():
        try:
            data = {k: str(v) for k, v in json.loads(m.metadata).items()}
            numbers = [int(data[k]) for k in ("vocab_size", "eos_token_id", "num_shards", "tokens_per_shard", "total_tokens")]
        except (ValueError, KeyError, AttributeError, TypeError):
            continue
        if "tokenizer" in data and min(numbers) >= 0:
            totals.setdefault(m.store_id, numbers[-1])
    for run_id, (r, stages) in plans.items():
        g, width = int(r.dp * r.micro_batch_size * r.batch_accumulation_per_replica), int(r.sequence_length) + 1
        if g < 1 or width < 2 or any(state[run_id, s["key"]][2] in ("missing", "corrupt") for s in stages):
            continue
        for s in stages:
            c, left = state[run_id, s["key"]][:2]
            n = len(streams.get(s["store"], [])) // width
            n0 = min(n, totals.get(s["store"], n * width) // width)
            used = set(np.random.RandomState(s["seed"]).permutation(n0)[:c].tolist())
            rest = [x for x in np.random.RandomState(s["seed"]).permutation(n).tolist() if x not in used][: g * left]
            if rest:
                want[run_id, s["name"]] = [(q, x, s["start"] + (c + q) // g) for q, x in enumerate(rest)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_uneven_ranges_against_a_log(spark):
    """Runs that save, return to older checkpoints and sometimes go on with later samples."""
    rng, stages, saves, want = np.random.default_rng(3), [], [], {}
    for run in range(12):
        g, first = int(rng.integers(1, 4)), int(rng.integers(4, 9))
        plan = {"warm": (1, first), "main": (first + 1, 40 - first)}
        stages += [(run, name.title(), name, start, steps, g) for name, (start, steps) in plan.items()]
        served, at, step, kept, time = {n: collections.Counter() for n in plan}, dict.fromkeys(plan, 0), 0, [], 0
        last = dict(at)
        for _ in range(9):
            for _ in range(int(rng.integers(1, 5))):
                if step < 40:
                    step += 1
                    name = "warm" if step <= first else "main"
                    served[name].update(range(at[name], at[name] + g))
                    at[name] += g
            time += 1
            if not kept or step != kept[-1][0]:
                kept.append((step, dict(at)))
                saves += [(run, step, f" {n.upper()}", at[n], time) for n in plan if plan[n][0] <= step] * 2
            last = {n: max(last[n], at[n]) for n in plan}
            if rng.random() < 0.3 and len(kept) > 1:
                del kept[-1]
                step, old = kept[-1]
                at = dict(old) if rng.random() < 0.5 else {n: max(at[n], old[n]) for n in plan}
                # The first save after a return is at a step that was passed before.
                passed = max(s[1] for s in saves if s[0] == run)
                if passed - step < 1:
                    break
                step += 1
                name = "warm" if step <= first else "main"
                at[name] += 3 * int(rng.integers(0, 2))  # some returns pass over samples
                served[name].update(range(at[name], at[name] + g))
                at[name] += g
                time += 1
                kept.append((step, dict(at)))
                saves += [(run, step, n, at[n], time) for n in plan if plan[n][0] <= step]
                last = {n: max(last[n], at[n]) for n in plan}
        want |= {(run, n.title(), p): served[n][p] for n in plan for p in range(last[n]) if served[n][p] != 1}
    checkpoints = spark.createDataFrame(saves, "run_id long, step long, stage_name string, consumed_train_samples long, _t int").selectExpr(
        "run_id", "step", "stage_name", "consumed_train_samples", "timestamp_seconds(_t) as saved_at")
    table = spark.createDataFrame(stages, "run_id long, stage_name string, stage_key string, start_step long, steps long, G long")
    got = {(r["run_id"], r["stage_name"], p): r["times_trained"] for r in uneven_ranges(table, checkpoints).collect()
           for p in range(r["first_position"], r["last_position"] + 1)}
    assert got == want
    assert {0, 2} <= set(want.values())
