"""Fingerprints of stores: equal exactly for equal streams, and combined from parts."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from shardloom.jobs import stores
from shardloom.operators import fingerprint
from tests import brute


def of(ids):
    return "-".join([f"{len(ids):x}", *(f"{v:016x}" for v in fingerprint.evaluate(np.array(ids, dtype=np.int64)))])


def test_products_agree_with_whole_numbers():
    rng = random.Random(0)
    a, b = ([rng.choice([0, 1, fingerprint.PRIME - 1, rng.randrange(fingerprint.PRIME)]) for _ in range(4000)] for _ in "ab")
    got = fingerprint.multiply(np.array(a, np.uint64), np.array(b, np.uint64)).tolist()
    assert got == [x * y % fingerprint.PRIME for x, y in zip(a, b)]


def test_parts_give_the_whole_and_any_change_shows():
    ids = np.random.default_rng(1).integers(-3, 70000, 9000).tolist()
    for cut in (0, 1, 2048, 5000, 9000):
        assert fingerprint.combine(of(ids[:cut]), of(ids[cut:])) == of(ids)
    swapped = [ids[1], ids[0], *ids[2:]]
    for other in (ids[1:], ids[:-1], [0, *ids], [*ids, 0], [ids[0] + 1, *ids[1:]], swapped, []):
        assert of(other) != of(ids)


def test_stores_and_their_copies(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        streams = brute.store_streams(folder)
        got = {r["store_id"]: r for r in stores.store_fingerprints(spark, folder).collect()}
        assert {s: r["fingerprint"] for s, r in got.items()} == {s: of(ids) for s, ids in streams.items()}
        assert all(r["first_twin"] == min(o for o in streams if list(streams[o]) == list(streams[s])) for s, r in got.items())


def test_copies_with_other_shard_sizes_and_one_changed_id(spark):
    ids = list(range(50)) * 3
    cut = lambda store, size, ids: [(store, f"s_{k:05d}.npy", 0, "<u4", ids[at:at + size]) for k, at in enumerate(range(0, len(ids), size))]
    rows = cut(7, 20, ids) + cut(3, 64, ids) + cut(3, 64, ids)[:1] + cut(9, 20, [*ids[:-1], 1]) + [(4, "s_00000.npy", 0, "<u4", [])]
    chunks = spark.createDataFrame(rows, "store_id long, file_name string, chunk_no int, dtype string, ids array<int>").repartition(3)
    view = stores.StoreView(spark, "", chunks)
    found = fingerprint.stream_fingerprints(view.positions, view.lengths)
    assert {r["store_id"]: r["first_twin"] for r in fingerprint.with_first_twin(found).collect()} == {3: 3, 4: 4, 7: 3, 9: 9}
    recorded = found.withColumn("fingerprint", F.when(F.col("store_id") == 7, "lost").otherwise(F.col("fingerprint")))
    assert [r["store_id"] for r in fingerprint.changed_stores(found, recorded).collect()] == [7]
