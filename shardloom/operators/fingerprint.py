"""Fingerprints of token streams that combine from those of their parts.

A stream is read as the coefficients of a polynomial modulo the prime 2^61 - 1,
evaluated at three fixed points. Shifting a part by the length of what follows
and adding gives the value of the whole, so chunks are summed in any order and
grouping, and a grown store needs only its new tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIME = (1 << 61) - 1
#: The points of evaluation; any large numbers do, but changing them changes every fingerprint.
POINTS = tuple(pow(7, 1000 + k, PRIME) for k in (1, 2, 3))
#: Ids that are evaluated together.
PIECE = 2048


def _reduce(x: np.ndarray) -> np.ndarray:
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(61))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo ``PRIME`` of numbers below it, from halves that fit 64 bits."""
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    middle = (a >> half) * (b & low) + (a & low) * (b >> half)
    # 2^61 is 1 here, so 2^64 is 8 and the middle's upper bits wrap around.
    return _reduce(_reduce((a >> half) * (b >> half) * np.uint64(8)) + _reduce((a & low) * (b & low))
                   + (middle >> np.uint64(29)) + ((middle & np.uint64((1 << 29) - 1)) << half))


def _powers(point: int) -> np.ndarray:
    """The powers of ``point`` from the highest of a piece to 1."""
    out = [1]
    for _ in range(PIECE - 1):
        out.append(out[-1] * point % PRIME)
    return np.array(out[::-1], dtype=np.uint64)


_POWERS = [_powers(p) for p in POINTS]


def evaluate(ids: np.ndarray, after: int = 0) -> list[int]:
    """The values of ``ids`` at the three points, with ``after`` more ids to follow."""
    # Ids start at 1 here, so that a leading 0 counts.
    values = (ids.astype(np.int64) % PRIME).astype(np.uint64) + np.uint64(1)
    out = [0] * len(POINTS)
    for at in range(0, len(values), PIECE):
        piece = values[at : at + PIECE]
        for k, point in enumerate(POINTS):
            terms = multiply(piece, _POWERS[k][PIECE - len(piece) :])
            total = int((terms >> np.uint64(32)).sum()) * (1 << 32) + int((terms & np.uint64(0xFFFFFFFF)).sum())
            out[k] = (out[k] * pow(point, len(piece), PRIME) + total) % PRIME
    return [v * pow(p, after, PRIME) % PRIME for v, p in zip(out, POINTS, strict=True)]


def combine(first: str, second: str) -> str:
    """The fingerprint of two streams one after the other, from theirs."""
    (n, *a), (m, *b) = ([int(x, 16) for x in f.split("-")] for f in (first, second))
    return "-".join([f"{n + m:x}", *(f"{(x * pow(p, m, PRIME) + y) % PRIME:016x}" for x, y, p in zip(a, b, POINTS, strict=True))])


def stream_fingerprints(positions: DataFrame, lengths: DataFrame) -> DataFrame:
    """``store_id, n_tokens, fingerprint`` of every store of ``lengths`` (``store_id, T``).

    ``positions`` has the chunks with their place ``cstart`` in the store's stream.
    Every chunk becomes three numbers before anything is shuffled by store.
    """
    def terms(batches):
        for batch in batches:
            after = np.array(batch.column("after").to_pylist(), dtype=object)
            ids = batch.column("ids")
            found = [evaluate(i.values.to_numpy(), int(a)) for i, a in zip(ids, after, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("store_id"), *(pa.array([f[k] for f in found], pa.int64()) for k in range(len(POINTS)))],
                names=["store_id", "v0", "v1", "v2"])

    placed = positions.where("n > 0").join(lengths, "store_id").select(
        "store_id", "ids", (F.col("T") - F.col("cstart") - F.col("n")).alias("after"))
    sums = placed.mapInArrow(terms, "store_id long, v0 long, v1 long, v2 long").groupBy("store_id").agg(*(
        F.sum(F.col(v).cast("decimal(38,0)")).alias(v) for v in ("v0", "v1", "v2")))
    value = lambda v: F.lower(F.lpad(F.hex(F.pmod(F.coalesce(F.col(v), F.lit(0)), F.lit(PRIME)).cast("long")), 16, "0"))
    return lengths.join(sums, "store_id", "left").select(
        "store_id", F.col("T").alias("n_tokens"),
        F.concat_ws("-", F.lower(F.hex("T")), *map(value, ("v0", "v1", "v2"))).alias("fingerprint"))


def with_first_twin(fingerprints: DataFrame) -> DataFrame:
    """Add ``first_twin``, the smallest store with the same stream."""
    return fingerprints.withColumn("first_twin", F.min("store_id").over(Window.partitionBy("fingerprint")))


def changed_stores(fingerprints: DataFrame, recorded: DataFrame) -> DataFrame:
    """Stores whose stream is not the one ``recorded`` (``store_id, fingerprint``), or that only one side has."""
    old = recorded.select("store_id", F.col("fingerprint").alias("recorded"))
    return fingerprints.select("store_id", "fingerprint").join(old, "store_id", "full").where(
        ~F.col("fingerprint").eqNullSafe(F.col("recorded")))
