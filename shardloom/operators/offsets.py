"""Exclusive running sums in a fixed order, without a single-partition window.

A stream position (where a document starts in the concatenated token
stream, where a chunk starts in its store) is the sum of the sizes of
everything before it. ``Window.orderBy(key)`` alone would send every row to
one task, so positions are computed in two levels:

1. rows are grouped into *coarse* buckets that are contiguous in the order;
   a small table of bucket totals gets its own running sum;
2. inside each bucket a window adds the running sum of the rows before.

The coarse column must be non-decreasing in the order within each
partition group. Buckets from ``quantile_buckets`` hold about the same
number of rows each, whatever the key distribution, so no window task grows
with a hot key range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per coarse bucket and the largest bucket count for global orders. The
# bucket table (at most MAX_BUCKETS rows) is what gets broadcast.
ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16


def running_totals(
    df: DataFrame,
    sizes: Sequence[tuple[str | Column, str]],
    order_cols: Sequence[str],
    part_cols: Sequence[str] = (),
    coarse: str | None = None,
    coarse_bound: int | None = None,
) -> DataFrame:
    """Add, for each ``(size, out)``, ``out`` = sum of ``size`` over earlier rows.

    Earlier means: same ``part_cols`` and before in ``order_cols``. With
    ``coarse`` (a column of ``df`` non-decreasing in the order) the sum is
    computed in two levels as described in the module docstring.
    ``coarse_bound`` is a proven upper bound on the number of distinct
    coarse values; when given, the bucket table is broadcast.
    """
    size_cols = [(F.col(s) if isinstance(s, str) else s, o) for s, o in sizes]
    before = Window.unboundedPreceding, -1
    if coarse is None:
        w = Window.partitionBy(*part_cols).orderBy(*order_cols).rowsBetween(*before)
        return df.select(
            "*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long").alias(o) for c, o in size_cols]
        )
    keys = [*part_cols, coarse]
    totals = df.groupBy(*keys).agg(*[F.sum(c).alias(f"_tot_{o}") for c, o in size_cols])
    wc = Window.partitionBy(*part_cols).orderBy(coarse).rowsBetween(*before)
    bases = totals.select(
        *keys, *[F.coalesce(F.sum(f"_tot_{o}").over(wc), F.lit(0)).alias(f"_base_{o}") for _, o in size_cols]
    )
    if coarse_bound is not None:
        bases = F.broadcast(bases)
    wf = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*before)
    fine = df.select(
        "*", *[F.coalesce(F.sum(c).over(wf), F.lit(0)).alias(f"_in_{o}") for c, o in size_cols]
    )
    out = fine.join(bases, keys)
    return out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_base_{o}") + F.col(f"_in_{o}")).cast("long").alias(o) for _, o in size_cols],
    )


def quantile_buckets(
    df: DataFrame,
    key: str,
    out: str = "_bucket",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> tuple[DataFrame, int]:
    """Add ``out``, a bucket number non-decreasing in ``key``, and return the bound.

    Runs two small actions on the ``key`` column: a count and an approximate
    quantile sketch (a distributed aggregate; only the split points reach the
    driver). The splits are frozen literals, so every later evaluation, retry
    included, assigns the same buckets.
    """
    n = df.select(key).count()
    nb = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    if nb == 1:
        return df.withColumn(out, F.lit(0)), 1
    probs = [i / nb for i in range(1, nb)]
    splits = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * nb))))
    if not splits:
        return df.withColumn(out, F.lit(0)), 1
    from pyspark.ml.feature import Bucketizer

    keyd = f"{out}_key"
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=keyd, outputCol=out, handleInvalid="keep"
    )
    with_key = df.withColumn(keyd, F.col(key).cast("double"))
    bucketed = bucketizer.transform(with_key).withColumn(out, F.col(out).cast("int")).drop(keyd)
    return bucketed, len(splits) + 1


def global_offsets(
    df: DataFrame,
    key: str,
    sizes: Sequence[tuple[str | Column, str]],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Exclusive running sums over the whole table in ``key`` order.

    ``key`` must be unique, or ``order_cols`` (whose first column is
    ``key``) must be. The result does not depend on partitioning. The input
    is read several times (count, sketch, totals, windows), so pass a
    materialized table.
    """
    bucketed, bound = quantile_buckets(df, key, "_bucket", rows_per_bucket=rows_per_bucket)
    out = running_totals(bucketed, sizes, list(order_cols or [key]), (), "_bucket", coarse_bound=bound)
    return out.drop("_bucket")


def grouped_offsets(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    sizes: Sequence[tuple[str | Column, str]],
    fanout: int = 1024,
) -> DataFrame:
    """Exclusive running sums per ``part_cols`` group in ``order_col`` order.

    ``order_col`` is a non-negative integer that is unique inside a group and
    roughly dense (chunk numbers, shard indexes, sample ids). The coarse
    bucket is ``order_col div fanout``, so a window never holds more than
    ``fanout`` rows, even for a group that holds a third of the table.
    """
    bucketed = df.withColumn("_coarse", F.floor(F.col(order_col) / F.lit(fanout)).cast("long"))
    out = running_totals(bucketed, sizes, [order_col], part_cols, "_coarse")
    return out.drop("_coarse")


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Deal rows that are about to become many more to all shuffle partitions, however few bytes they have now."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def dense_positions(counts: DataFrame, keys: Sequence[str], n_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Expand each row of ``counts`` into positions ``0..n-1`` as ``position``.

    Positions are generated in two steps (chunk numbers, then positions in a
    chunk) after a repartition, so a group of a billion positions is spread
    over many tasks instead of exploding inside one. Name all columns needed
    later as ``keys``: Spark takes the result for as small as ``counts``, and a
    join with it might broadcast every position.
    """
    n = F.col(n_col)
    chunks = counts.where(n > 0).select(
        *keys,
        n_col,
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("_chunk"),
    )
    chunks = spread(chunks, *keys, "_chunk")
    lo = F.col("_chunk") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), n) - 1
    return chunks.select(*keys, n_col, F.explode(F.sequence(lo, hi)).alias("position"))
