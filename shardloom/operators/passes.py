"""Sample orders in closed form: which sample a position serves, without sorting.

A pass over N samples is a keyed Feistel permutation of the smallest square power
of two that holds them; numbers of N or more are permuted again until they fall
below it. Every position is computed on its own, so any single training step can
be listed without planning the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shardloom.operators.offsets import dense_positions
from shardloom.operators.stages import plannable_runs

ROUNDS = 6


def _spread(x: np.ndarray) -> np.ndarray:
    """Let every bit of 64-bit numbers depend on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(position: np.ndarray, n: np.ndarray, key: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Where the permutation of ``0..n-1`` under ``key`` takes each position, or, if ``inverse``, whence it came."""
    half = np.maximum((np.frexp((n - 1).astype(np.float64))[1] + 1) // 2, 1).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = [_spread(key.astype(np.int64).view(np.uint64) + np.uint64(r * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) for r in range(1, ROUNDS + 1)]
    out, left = position.astype(np.uint64), np.arange(len(position))
    while len(left):
        a, b = out[left] >> half[left], out[left] & low[left]
        for k in reversed(keys) if inverse else keys:
            a, b = (b ^ _spread(a + k[left]) & low[left], a) if inverse else (b, a ^ _spread(b + k[left]) & low[left])
        out[left] = a << half[left] | b
        left = left[out[left] >= n[left].astype(np.uint64)]
    return out.astype(np.int64)


def full_run_places(stages: DataFrame, first_step: int | None = None, last_step: int | None = None) -> DataFrame:
    """Every position of runs that are served to their last step, with ``served`` and the run's ``seed``.

    ``stages`` is the stage table with ``N``. Runs with an empty stage, or a shape
    that allows no schedule, are left out.
    Only steps from ``first_step`` to ``last_step`` are listed; the others take no work.
    """
    run = Window.partitionBy("run_id")
    earlier = Window.partitionBy("run_id", "store_id").orderBy("start_step").rowsBetween(Window.unboundedPreceding, -1)
    size = (F.col("G") * F.col("steps")).cast("long")
    low = F.greatest("start_step", F.lit(first_step or 1))
    high = F.least(F.col("start_step") + F.col("steps"), F.lit((1 << 62) if last_step is None else last_step + 1))
    table = plannable_runs(stages).select(
        "*", F.min("N").over(run).alias("_least"), F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("_earlier"),
        F.min_by("seed", "start_step").over(run).alias("_seed"), size.alias("M"),
        ((low - F.col("start_step")) * F.col("G")).alias("_skipped"), ((high - low) * F.col("G")).cast("long").alias("_places"),
    ).where("_least > 0").drop("seed")
    places = dense_positions(table, [c for c in table.columns if c != "_places"], "_places").withColumnRenamed("position", "_place")
    return places.drop("_places").select(
        "*", (F.col("_skipped") + F.col("_place")).cast("long").alias("position"), F.col("_seed").alias("seed"),
    ).withColumn("served", (F.col("_earlier") + F.col("position")).cast("long")).drop(
        "_least", "_earlier", "_seed", "_skipped", "_place")


def with_samples(places: DataFrame) -> DataFrame:
    """Add ``pass_no`` and ``sample_id`` to rows with ``served``, ``N`` and ``seed``.

    ``served`` numbers the samples that a run has taken from a store. Each pass
    of N of them serves every sample once, in an order of its own.
    """
    def fill(batches):
        for batch in batches:
            served, n, seed = (batch.column(c).to_numpy() for c in ("served", "N", "seed"))
            number = served // n
            key = _spread(_spread(seed.astype(np.int64).view(np.uint64)) + number.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(number), pa.array(permute(served % n, n, key))],
                names=[*batch.schema.names, "pass_no", "sample_id"])

    schema = StructType([*places.schema.fields]).add("pass_no", LongType()).add("sample_id", LongType())
    return places.where(F.col("N") > 0).mapInArrow(fill, schema)
