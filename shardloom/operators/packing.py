"""Packing: place documents in one token stream and cut it into fixed-size
shards under a token budget.

A shard is never a row. The stream is kept as one row per document with its
``start``; cutting explodes each document into the (at most few) windows it
touches and slices its ids, with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardloom.functions import ids_md5
from shardloom.operators.offsets import global_offsets

TOKENS_PER_SHARD = 100_000_000
TARGET_TOKENS = 2_000_000_000


def stream_offsets(tokens: DataFrame, order_col: str = "doc_id", with_ordinal: bool = False) -> DataFrame:
    """Narrow placement: ``order_col, start`` (and ``ordinal``) from ``n_tokens``.

    ``start`` is the sum of ``n_tokens`` of all documents earlier in order.
    Only the key and length take part, so the running-sum windows sort a
    few bytes per document whatever the documents' sizes. ``order_col``
    must be unique; the input is read several times, so pass a
    materialized table. The result does not depend on partitioning.
    """
    sizes = [("n_tokens", "start")] + ([(F.lit(1), "ordinal")] if with_ordinal else [])
    placed = global_offsets(tokens.select(order_col, "n_tokens"), order_col, sizes)
    return placed.drop("n_tokens")


def cut_windows(
    rows: DataFrame,
    width: int | Column,
    start_col: str = "start",
    len_col: str = "n_tokens",
    ids_col: str = "ids",
    window_col: str = "window",
    max_window: Column | int | None = None,
) -> DataFrame:
    """Split each row's ids at multiples of ``width`` in stream coordinates.

    Output: the input columns but ids, plus ``window`` (k), ``offset`` (the
    piece's first position inside window k), ``piece_start`` (its stream
    position), ``piece_len`` and ``piece`` (its ids). Windows beyond
    ``max_window`` (inclusive bound) are not produced. Rows of length 0
    produce nothing.
    """
    w = width if isinstance(width, Column) else F.lit(int(width)).cast("long")
    start, n = F.col(start_col), F.col(len_col)
    first = F.floor(start / w).cast("long")
    last = F.floor((start + n - 1) / w).cast("long")
    if max_window is not None:
        mw = max_window if isinstance(max_window, Column) else F.lit(int(max_window)).cast("long")
        last = F.least(last, mw)
    keep = [c for c in rows.columns if c != ids_col]
    exploded = rows.where((n > 0) & (first <= last)).select(
        *keep, ids_col, F.explode(F.sequence(first, last)).alias(window_col)
    )
    lo = F.greatest(start, F.col(window_col) * w)
    hi = F.least(start + n, (F.col(window_col) + 1) * w)
    return exploded.select(
        *keep,
        window_col,
        (lo - F.col(window_col) * w).alias("offset"),
        lo.alias("piece_start"),
        (hi - lo).alias("piece_len"),
        F.slice(F.col(ids_col), (lo - start + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    )


def budget_shards(total_tokens: int, tokens_per_shard: int, target_tokens: int) -> int:
    """Shards a budgeted writer keeps: K = min(ceil(target / S), C div S).

    The writer checks the budget after each whole shard, so the budget is
    rounded up to whole shards; the partial tail is never written.
    """
    if target_tokens <= 0:
        raise ValueError("the token budget must be positive")
    if tokens_per_shard <= 0:
        raise ValueError("tokens_per_shard must be positive")
    return min(math.ceil(target_tokens / tokens_per_shard), total_tokens // tokens_per_shard)


def stream_length(stream: DataFrame) -> int:
    """C, the length of the token stream (one aggregate action)."""
    row = stream.agg(F.sum("n_tokens").alias("c")).first()
    return int(row["c"] or 0)


def shard_pieces(stream: DataFrame, tokens_per_shard: int, num_shards: int) -> DataFrame:
    """Pieces of shards 0..num_shards-1: ``shard_id, doc_id, offset, n_tokens, ids, shard_tokens``.

    Pieces of a shard tile [0, S) in document order.
    """
    if num_shards <= 0:
        return stream.sparkSession.createDataFrame(
            [], "shard_id long, doc_id long, offset long, n_tokens long, ids array<int>, shard_tokens long"
        )
    cut = cut_windows(stream.select("doc_id", "start", "n_tokens", "ids"), tokens_per_shard,
                      window_col="shard_id", max_window=num_shards - 1)
    return cut.select(
        "shard_id", "doc_id", "offset", F.col("piece_len").alias("n_tokens"), F.col("piece").alias("ids"),
        F.lit(int(tokens_per_shard)).cast("long").alias("shard_tokens"),
    )


def pack_shards(stream: DataFrame, tokens_per_shard: int = TOKENS_PER_SHARD, keep_tail: bool = False,
                one_shard_per_doc: bool = False) -> DataFrame:
    """One row per (shard, document) piece: ``shard_id, doc_id, offset, n_tokens, ids_md5``.

    Shard k holds stream positions [k*S, (k+1)*S) for k < C div S; with
    ``keep_tail`` the final partial shard is added. ``one_shard_per_doc``
    keeps only the shards a writer that flushes at most one shard per
    document would emit (see ``single_flush_shard_count``).
    """
    c = stream_length(stream)
    k = c // tokens_per_shard
    if keep_tail and c % tokens_per_shard:
        k += 1
    if one_shard_per_doc:
        narrow = stream.select("doc_id", "n_tokens")
        placed = narrow.join(stream_offsets(narrow, "doc_id", with_ordinal=True), "doc_id")
        k = min(k, single_flush_shard_count(placed, tokens_per_shard).first()["reference_shards"])
    pieces = shard_pieces(stream, tokens_per_shard, k)
    return pieces.select("shard_id", "doc_id", "offset", "n_tokens", ids_md5(F.col("ids")).alias("ids_md5"))


def token_budget(stream: DataFrame, tokens_per_shard: int = TOKENS_PER_SHARD,
                 target_tokens: int = TARGET_TOKENS) -> DataFrame:
    """One row: ``num_shards, total_tokens, docs_used, last_doc_id`` under the budget."""
    k = budget_shards(stream_length(stream), tokens_per_shard, target_tokens)
    end = k * tokens_per_shard
    start, n = F.col("start"), F.col("n_tokens")
    holds_last = (start <= F.lit(end - 1)) & (start + n > F.lit(end - 1))
    return stream.agg(
        F.lit(k).cast("long").alias("num_shards"),
        F.lit(end).cast("long").alias("total_tokens"),
        F.count(F.when((start < F.lit(end)) & (n > 0), 1)).cast("long").alias("docs_used"),
        F.max(F.when(holds_last, F.col("doc_id"))).alias("last_doc_id"),
    )


def single_flush_shard_count(stream: DataFrame, tokens_per_shard: int = TOKENS_PER_SHARD) -> DataFrame:
    """``full_shards, reference_shards, lost_shards`` for a writer that emits at most one shard per document.

    With c_j the stream length after j of m documents, such a writer emits
    min over j = 0..m of (c_j div S + m - j) shards. ``stream`` needs
    ``start`` and ``ordinal`` (0-based rank in stream order).
    """
    s = F.lit(int(tokens_per_shard))
    after = F.col("start") + F.col("n_tokens")
    term = F.floor(after / s).cast("long") - F.col("ordinal") - 1
    agg = stream.agg(
        F.count(F.lit(1)).cast("long").alias("m"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("c"),
        F.min(term).alias("t"),
    )
    full = F.floor(F.col("c") / s).cast("long")
    ref = F.when(F.col("t").isNull(), F.col("m")).otherwise(F.least(F.col("m"), F.col("m") + F.col("t")))
    return agg.select(full.alias("full_shards"), ref.cast("long").alias("reference_shards"),
                      (full - ref).cast("long").alias("lost_shards"))


def host_token_share(stream: DataFrame, num_shards: int, tokens_per_shard: int) -> DataFrame:
    """Tokens of the kept shards per source host: ``host, tokens, docs, share``.

    A document cut by the last kept shard's edge counts only its tokens
    inside. A host holding a tenth of all documents is summed on the map
    side before the shuffle.
    """
    end = num_shards * tokens_per_shard
    kept = F.greatest(F.lit(0), F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - F.col("start"))
    per_doc = stream.select("host", kept.alias("kept")).where(F.col("kept") > 0)
    out = per_doc.groupBy("host").agg(
        F.sum("kept").cast("long").alias("tokens"), F.count(F.lit(1)).cast("long").alias("docs")
    )
    share = F.col("tokens") / F.lit(float(end)) if end > 0 else F.lit(None).cast("double")
    return out.select("host", "tokens", "docs", share.alias("share"))


def document_length_stats(lengths: DataFrame) -> DataFrame:
    """Per host: ``docs, tokens, max_tokens, mean_tokens`` (null host is its own group)."""
    return lengths.groupBy("host").agg(
        F.count(F.lit(1)).cast("long").alias("docs"),
        F.sum("n_tokens").cast("long").alias("tokens"),
        F.max("n_tokens").cast("long").alias("max_tokens"),
        (F.sum("n_tokens") / F.count(F.lit(1))).alias("mean_tokens"),
    )
