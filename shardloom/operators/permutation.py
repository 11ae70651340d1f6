"""The legacy NumPy permutation of a large sample set, without holding it in one task.

``RandomState(seed).permutation(n)`` is a Fisher-Yates pass from the end:
for i = n-1 .. 1 it draws j_i uniform in [0, i] (32-bit MT19937 outputs
masked to the smallest all-ones mask >= i, rejecting values > i) and swaps
positions i and j_i. The draws are sequential by definition, but they need
only the generator state, so one task replays them with constant memory and
streams the (i, j_i) pairs out. The swaps are then resolved by Spark:

- the value that ends at position i is what position j_i held just before
  step i: the value left there by the next later step that targeted j_i,
  or j_i itself if no later step did;
- what step s left in a position is what position s held just before step
  s, which follows the same rule. Each step therefore points to a later
  step, and the value is the end of that chain.

The next step targeting the same position is a window over (group, j);
chain ends are found by pointer doubling, a few joins whose number grows
with the logarithm of the longest chain. Every intermediate table is
written to the scratch folder between rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.session import write_scratch_table

GROUP = ["store_id", "sequence_length", "seed"]
BATCH = 1 << 20


def legacy_targets(seed: int, n: int, block: int = 1 << 16):
    """Yield arrays of j_i for i = n-1 down to 1, as the legacy shuffle draws them."""
    state = np.random.RandomState(int(seed) & 0xFFFFFFFF).get_state(legacy=False)
    mt = np.random.MT19937()
    mt.state = {"bit_generator": "MT19937", "state": state["state"]}
    buf, pos = [], 0
    out = []
    for i in range(n - 1, 0, -1):
        mask = (1 << i.bit_length()) - 1
        wide = i > 0xFFFFFFFF
        while True:
            if pos + 2 > len(buf):
                buf, pos = buf[pos:] + mt.random_raw(block).tolist(), 0
            if wide:
                v = ((buf[pos] << 32) | buf[pos + 1]) & mask
                pos += 2
            else:
                v = buf[pos] & mask
                pos += 1
            if v <= i:
                break
        out.append(v)
        if len(out) == BATCH:
            yield np.asarray(out, dtype=np.int64)
            out = []
    if out:
        yield np.asarray(out, dtype=np.int64)


def swap_targets(groups: DataFrame) -> DataFrame:
    """``store_id, sequence_length, seed, i, j`` for every step, plus (0, 0) for position 0."""
    g = groups.where(F.col("N") > 0).select(*GROUP, "N").repartition(*GROUP)
    schema = pa.schema([("store_id", pa.int64()), ("sequence_length", pa.int32()), ("seed", pa.int64()),
                        ("i", pa.int64()), ("j", pa.int64())])

    def draw(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n = int(row["N"])
                top = n - 1
                for js in legacy_targets(row["seed"], n):
                    m = len(js)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(m, row["store_id"], dtype=np.int64)),
                         pa.array(np.full(m, row["sequence_length"], dtype=np.int32)),
                         pa.array(np.full(m, row["seed"], dtype=np.int64)),
                         pa.array(np.arange(top, top - m, -1, dtype=np.int64)), pa.array(js)],
                        schema=schema)
                    top -= m
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["store_id"]], type=pa.int64()), pa.array([row["sequence_length"]], type=pa.int32()),
                     pa.array([row["seed"]], type=pa.int64()), pa.array([0], type=pa.int64()),
                     pa.array([0], type=pa.int64())], schema=schema)

    return g.mapInArrow(draw, "store_id long, sequence_length int, seed long, i long, j long")


def chain_order(groups: DataFrame) -> DataFrame:
    """The exact legacy order of each group, resolved with joins: ``GROUP, position, sample_id``.

    ``groups`` holds ``store_id, sequence_length, seed, N, limit``; positions
    below ``limit`` are returned.
    """
    steps = write_scratch_table(swap_targets(groups), "swap-targets")
    later = Window.partitionBy(*GROUP, "j").orderBy("i")
    steps = steps.withColumn("m", F.lead("i").over(later))
    steps = write_scratch_table(steps, "swap-chains")
    first = steps.groupBy(*GROUP, "j").agg(F.min("i").alias("first")).withColumnRenamed("j", "s")
    nodes = steps.select(*GROUP, F.col("i").alias("s"), "j", "m").join(first, [*GROUP, "s"], "left")
    nxt = F.when(F.col("j") == F.col("s"), F.col("m")).otherwise(F.col("first"))
    ptr = write_scratch_table(nodes.select(*GROUP, "s", F.coalesce(nxt, F.col("s")).alias("ptr")), "swap-ptr")
    while True:
        hop = ptr.select(*GROUP, F.col("s").alias("ptr"), F.col("ptr").alias("ptr2"))
        jumped = ptr.join(hop, [*GROUP, "ptr"]).select(
            *GROUP, "s", F.col("ptr2").alias("ptr"), (F.col("ptr2") != F.col("ptr")).alias("moved"))
        jumped = write_scratch_table(jumped, "swap-ptr")
        done = jumped.where("moved").limit(1).count() == 0
        ptr = jumped.drop("moved")
        if done:
            break
    ends = ptr.select(*GROUP, F.col("s").alias("m"), F.col("ptr").alias("end"))
    wanted = steps.join(groups.select(*GROUP, "limit"), GROUP).where(F.col("i") < F.col("limit"))
    out = wanted.join(ends, [*GROUP, "m"], "left")
    return out.select(*GROUP, F.col("i").alias("position"),
                      F.coalesce(F.col("end"), F.col("j")).alias("sample_id"))
