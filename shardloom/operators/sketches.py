"""Bounded-memory estimates over corpora and stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_tokens(chunks: DataFrame, lengths: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``store_id, distinct_estimate, exact_tokens`` with HyperLogLog++.

    ``rsd`` 0.005 keeps the error of every store within 2% at four standard
    deviations; each store's sketch is a fixed 2^16 registers.
    """
    ids = chunks.select("store_id", F.explode("ids").alias("id"))
    est = ids.groupBy("store_id").agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_estimate"))
    return lengths.join(est, "store_id", "left").select(
        "store_id", F.coalesce(F.col("distinct_estimate"), F.lit(0.0)).alias("distinct_estimate"),
        F.col("T").alias("exact_tokens"),
    )


def length_quantiles(lengths: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                     accuracy: int = 10_000) -> DataFrame:
    """``quantile, n_tokens`` from one percentile sketch (rank error 1/accuracy)."""
    agg = lengths.agg(F.percentile_approx("n_tokens", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("n"))
    return agg.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("quantile"), F.col("p.n").cast("long").alias("n_tokens")
    )


def in_sample(key, fraction: float, seed: int):
    """Seeded Bernoulli membership from a hash of the key.

    Independent of partitioning and repeatable: the same key, seed and
    fraction always give the same answer.
    """
    h = F.pmod(F.xxhash64(F.lit(int(seed)), key), F.lit(1 << 52))
    return h < F.lit(int(fraction * (1 << 52)))


def sampled_total(lengths: DataFrame, fraction: float) -> DataFrame:
    """``sampled_docs, estimate, std_error`` of a total from a Bernoulli sample.

    Horvitz-Thompson estimate sum(y) / f, with estimated variance
    (1 - f) / f^2 * sum(y^2).
    """
    f = float(fraction)
    y = F.col("n_tokens").cast("double")
    return lengths.agg(
        F.count(F.lit(1)).cast("long").alias("sampled_docs"),
        (F.coalesce(F.sum(y), F.lit(0.0)) / F.lit(f)).alias("estimate"),
        F.sqrt(F.lit(1.0 - f) * F.coalesce(F.sum(y * y), F.lit(0.0))) / F.lit(f),
    ).toDF("sampled_docs", "estimate", "std_error")


def heavy_hitters(frequency: DataFrame, lengths: DataFrame, phi: float = 0.01) -> DataFrame:
    """Ids holding at least ``phi`` of their store: ``store_id, token_id, est_count``.

    Counts come from the map-side-combined frequency aggregate, whose state
    is bounded by the distinct ids per task, so they are exact.
    """
    return frequency.join(lengths, "store_id").where(F.col("n") >= F.lit(phi) * F.col("T")).select(
        "store_id", "token_id", F.col("n").cast("double").alias("est_count")
    )
