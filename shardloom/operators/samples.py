"""Training samples: cut store streams into windows of L+1 ids, order them
with a seeded permutation and split them into inputs and labels.

Sample j of a store at sequence length L is stream[j*W, (j+1)*W) with
W = L + 1: stride W, no overlap, no padding, across shard and document
edges; the last T mod W ids are unused. The schedule (which sample goes
where) is planned on sample ids alone; tokens are joined in last, and only
for the samples a plan actually serves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.functions import EOS_ID, ids_md5
from shardloom.operators.offsets import dense_positions, running_totals
from shardloom.operators.packing import cut_windows

GROUP = ["store_id", "sequence_length", "seed"]
DEFAULT_SEED = 42


def sample_counts(pairs: DataFrame, lengths: DataFrame) -> DataFrame:
    """``store_id, sequence_length, T, N`` for (store, L) pairs.

    N = T div (L+1); 0 for unknown stores and for lengths below 0, which
    no window can have.
    """
    joined = pairs.join(lengths, "store_id", "left")
    t = F.coalesce(F.col("T"), F.lit(0)).cast("long")
    width = F.col("sequence_length").cast("long") + 1
    return joined.select(
        *pairs.columns, t.alias("T"),
        F.when(width > 0, F.floor(t / width)).otherwise(F.lit(0)).cast("long").alias("N"),
    )


def sample_pieces(positions: DataFrame, counts: DataFrame) -> DataFrame:
    """Chunk pieces of every sample: ``store_id, sequence_length, sample_id, offset, piece``.

    ``counts`` holds distinct (store_id, sequence_length, N). Each chunk
    meets the few windows it overlaps; nothing is shuffled until samples are
    assembled.
    """
    pairs = counts.where(F.col("N") > 0).select("store_id", "sequence_length", F.col("N").alias("_samples"))
    rows = positions.select("store_id", F.col("cstart").alias("start"), F.col("n").alias("_len"), "ids").join(
        pairs, "store_id")
    width = F.col("sequence_length").cast("long") + 1
    cut = cut_windows(rows, width, start_col="start", len_col="_len", window_col="sample_id",
                      max_window=F.col("_samples") - 1)
    return cut.select("store_id", "sequence_length", "sample_id", "offset", "piece")


def assemble_samples(pieces: DataFrame) -> DataFrame:
    """``store_id, sequence_length, sample_id, ids``: a sample's pieces in order (W ids, bounded)."""
    grouped = pieces.groupBy("store_id", "sequence_length", "sample_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "piece"))).alias("_p")
    )
    return grouped.select(
        "store_id", "sequence_length", "sample_id", F.flatten(F.transform("_p", lambda x: x["piece"])).alias("ids")
    )


def sample_windows(pieces: DataFrame, eos_id: int = EOS_ID) -> DataFrame:
    """``store_id, sequence_length, sample_id, ids_md5, n_eos``."""
    samples = assemble_samples(pieces)
    return samples.select(
        "store_id", "sequence_length", "sample_id", ids_md5(F.col("ids")).alias("ids_md5"),
        F.size(F.filter("ids", lambda x: x == F.lit(eos_id))).cast("int").alias("n_eos"),
    )


def collated_samples(pieces: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Inputs and next-token labels of samples.

    ``store_id, sequence_length, sample_id, input_ids, label_ids, input_md5,
    label_md5, first_input, last_label``: inputs are the first L ids, labels
    the last L (the same ids shifted by one). ``wanted`` (distinct store_id,
    sequence_length, sample_id) restricts the work to served samples with a
    semi-join before the shuffle that assembles them.
    """
    if wanted is not None:
        pieces = pieces.join(wanted, ["store_id", "sequence_length", "sample_id"], "left_semi")
    samples = assemble_samples(pieces)
    L = F.col("sequence_length")
    inputs = F.slice("ids", F.lit(1), L)
    labels = F.slice("ids", F.lit(2), L)
    return samples.select(
        "store_id", "sequence_length", "sample_id", inputs.alias("input_ids"), labels.alias("label_ids"),
        ids_md5(inputs).alias("input_md5"), ids_md5(labels).alias("label_md5"),
        F.element_at("ids", 1).cast("long").alias("first_input"),
        F.element_at("ids", -1).cast("long").alias("last_label"),
    )


# Groups up to this many samples are permuted by NumPy inside one task
# (at most 200 MB of int32); larger ones are resolved by joins.
LOCAL_PERMUTATION_LIMIT = 50_000_000


def exact_order(groups: DataFrame, local_limit: int | None = None) -> DataFrame:
    """The exact legacy NumPy order: ``store_id, sequence_length, seed, position, sample_id``.

    ``groups`` holds distinct (store_id, sequence_length, seed) with ``N``
    and ``limit`` (positions wanted). The permutation is
    ``numpy.random.RandomState(seed).permutation(N)``: MT19937 seeded with
    the 32-bit seed and a Fisher-Yates pass from the end with masked
    rejection sampling. Groups of at most ``local_limit`` samples
    (default ``LOCAL_PERMUTATION_LIMIT``) are permuted by NumPy in one task
    (4 bytes per sample); larger groups go through
    ``permutation.chain_order``, which keeps only the generator state in a
    task and resolves the swaps with joins.
    """
    from shardloom.operators.permutation import chain_order

    if local_limit is None:
        local_limit = LOCAL_PERMUTATION_LIMIT
    big = groups.where(F.col("N") > F.lit(local_limit))
    small = _local_order(groups.where(F.col("N") <= F.lit(local_limit)))
    if big.limit(1).count() == 0:
        return small
    return small.unionByName(chain_order(big))


def _local_order(groups: DataFrame) -> DataFrame:
    """NumPy permutations of groups small enough for one task."""
    g = groups.where(F.col("N") > 0).select(*GROUP, "N", "limit")
    g = g.repartition(*GROUP)

    schema = pa.schema([("store_id", pa.int64()), ("sequence_length", pa.int32()), ("seed", pa.int64()),
                        ("position", pa.int64()), ("sample_id", pa.int64())])

    def permute(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n, limit = int(row["N"]), min(int(row["limit"]), int(row["N"]))
                if limit <= 0:
                    continue
                perm = np.arange(n, dtype=np.int32 if n < 2 ** 31 else np.int64)
                np.random.RandomState(int(row["seed"]) & 0xFFFFFFFF).shuffle(perm)
                step = 1 << 20
                for lo in range(0, limit, step):
                    hi = min(limit, lo + step)
                    m = hi - lo
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(m, row["store_id"], dtype=np.int64)),
                         pa.array(np.full(m, row["sequence_length"], dtype=np.int32)),
                         pa.array(np.full(m, row["seed"], dtype=np.int64)),
                         pa.array(np.arange(lo, hi, dtype=np.int64)),
                         pa.array(perm[lo:hi].astype(np.int64))],
                        schema=schema,
                    )

    out = g.mapInArrow(permute, "store_id long, sequence_length int, seed long, position long, sample_id long")
    return out.repartition(*GROUP, "position")


def hash_key(seed, sample_id):
    """MD5 of '<seed>:<sample_id>' in decimal, the hash order's sort key."""
    return F.md5(F.concat(seed.cast("string"), F.lit(":"), sample_id.cast("string")))


def hash_order(groups: DataFrame) -> DataFrame:
    """A seeded order by hashing: ``store_id, sequence_length, seed, position, sample_id``.

    Samples sort by md5('<seed>:<sample_id>') as text, ties by sample_id.
    Ranks are computed in 65,536 buckets of the hash prefix, which are
    uniform whatever N is, so no task ranks more than about N / 65,536
    samples. The order does not depend on partitioning.
    """
    g = groups.where(F.col("N") > 0).select(*GROUP, "N", "limit")
    ids = dense_positions(g, [*GROUP, "limit"], "N").select(*GROUP, "limit", F.col("position").alias("sample_id"))
    h = hash_key(F.col("seed"), F.col("sample_id"))
    keyed = ids.select("*", h.alias("_h")).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, 4), 16, 10).cast("int")
    ).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, [("_one", "position")], ["_h", "sample_id"], GROUP, "_bucket")
    return ranked.where(F.col("position") < F.col("limit")).select(*GROUP, "position", "sample_id")


def sample_order(groups: DataFrame, order: str = "exact") -> DataFrame:
    """Dispatch to ``exact_order`` ('exact', the legacy NumPy permutation) or ``hash_order`` ('hash')."""
    if order == "exact":
        return exact_order(groups)
    if order == "hash":
        return hash_order(groups)
    raise ValueError(f"unknown sample order {order!r}")
