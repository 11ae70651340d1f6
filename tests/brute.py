"""Sequential planner over the raw tables (pandas and NumPy, no Spark).

It follows the loader rules one stage and one position at a time, so it
shares no code or algorithm with the distributed jobs it checks.
"""

import re

import numpy as np
import pandas as pd

SHARD = re.compile(r"^[A-Za-z0-9_]+_([0-9]+)\.npy$")


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def store_streams(folder):
    ch = load(folder, "shard_chunks")
    out = {}
    for store, g in ch.groupby("store_id"):
        files = {}
        for row in g.itertuples():
            m = SHARD.match(row.file_name)
            if m:
                files.setdefault((int(m.group(1)), row.file_name), {})[row.chunk_no] = list(row.ids)
        ids = []
        for key in sorted(files):
            for c in sorted(files[key]):
                ids.extend(files[key][c])
        out[int(store)] = ids
    return out


def key(name):
    return name.strip().lower()


def valid_stages(folder):
    runs = load(folder, "train_runs").set_index("run_id")
    st = load(folder, "data_stages")
    chunks = load(folder, "shard_chunks")
    known = set(chunks[chunks.file_name.str.fullmatch(r"[A-Za-z0-9_]+_[0-9]+\.npy")].store_id)
    bad = set()
    for run_id, g in st.groupby("run_id"):
        if run_id not in runs.index:
            bad.add(run_id)
            continue
        names = [key(n) for n in g.stage_name]
        starts = list(g.start_training_step)
        steps = runs.loc[run_id, "train_steps"]
        if len(set(names)) < len(names) or len(set(starts)) < len(starts):
            bad.add(run_id)
        if any(s < 1 or s > steps for s in starts):
            bad.add(run_id)
        if any(pd.notna(s) and s not in known for s in g.store_id):
            bad.add(run_id)
    plans = {}
    for run_id, g in st.groupby("run_id"):
        if run_id in bad:
            continue
        r = runs.loc[run_id]
        g = g.sort_values("start_training_step")
        starts = list(g.start_training_step) + [r.train_steps + 1]
        rows = []
        for i, s in enumerate(g.itertuples()):
            store = int(s.store_id) if pd.notna(s.store_id) else int(r.store_id)
            rows.append(dict(name=s.stage_name.strip(), key=key(s.stage_name), start=int(s.start_training_step),
                             steps=int(starts[i + 1] - s.start_training_step), seed=int(s.seed), store=store))
        plans[int(run_id)] = (r, rows)
    return plans


def progress(folder, plans):
    ck = load(folder, "checkpoints")
    out = {}
    for run_id, (r, rows) in plans.items():
        c = ck[ck.run_id == run_id]
        s = int(c.step.max()) if len(c) else None
        for st in rows:
            if s is None:
                out[(run_id, st["key"])] = (0, st["steps"], "fresh", s)
                continue
            done = min(max(s - st["start"] + 1, 0), st["steps"])
            if st["start"] > s:
                out[(run_id, st["key"])] = (0, st["steps"] - done, "not_started", s)
                continue
            at = c[(c.step == s) & (c.stage_name.map(key) == st["key"])]
            good = [int(v) for v in at.consumed_train_samples if pd.notna(v) and v >= 0]
            if not len(at):
                out[(run_id, st["key"])] = (None, st["steps"] - done, "missing", s)
            elif not good:
                out[(run_id, st["key"])] = (None, st["steps"] - done, "corrupt", s)
            else:
                out[(run_id, st["key"])] = (max(good), st["steps"] - done, "ok", s)
    return out


def plan(folder, fresh=False):
    """Rows (run, stage, step, rank, micro_batch, slot, position, sample_id)."""
    streams = store_streams(folder)
    plans = valid_stages(folder)
    prog = progress(folder, plans)
    rows = []
    for run_id, (r, stages) in plans.items():
        if not fresh and any(prog[(run_id, s["key"])][2] in ("missing", "corrupt") for s in stages):
            continue
        dp, mbs, acc, L = int(r.dp), int(r.micro_batch_size), int(r.batch_accumulation_per_replica), int(r.sequence_length)
        g = dp * mbs * acc
        if min(dp, mbs, acc, L) < 1:
            continue
        for st in stages:
            c, rem = (0, st["steps"]) if fresh else prog[(run_id, st["key"])][:2]
            n = len(streams.get(st["store"], [])) // (L + 1)
            m = min(g * rem + c, n)
            perm = np.random.RandomState(st["seed"]).permutation(n) if n else []
            per_rank = m // dp
            full = (per_rank // mbs) * mbs
            for p in range(m):
                local = p // dp
                if local >= full or p < c:
                    continue
                mb = local // mbs
                rows.append((run_id, st["name"], st["start"] + mb // acc, p % dp, mb, local % mbs, p, int(perm[p])))
    return rows
