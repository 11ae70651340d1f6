"""Shard stores: assemble shards from chunk rows, place every chunk in its
store stream and answer point and range reads with equi-joins.

A store's stream is its shard files in shard-number order, each the ids of
its chunks in chunk order. Positions are computed per chunk (a row of at
most a few thousand ids), never per token, and reads join on a block number
instead of a range condition, so no nested-loop join runs over tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.functions import is_shard_file, shard_number
from shardloom.operators.digest import ordered_digest
from shardloom.operators.offsets import grouped_offsets

CHUNK_KEY = ["store_id", "file_name", "chunk_no"]

# Width of the join blocks for reads; a chunk of up to BLOCK ids touches at
# most two blocks.
BLOCK = 4096


def shard_file_chunks(shard_chunks: DataFrame) -> DataFrame:
    """Chunks of proper shard files, each (store, file, chunk) once.

    ``store_id, file_name, chunk_no, ids, n``. Other names ('*.npy.tmp'
    leftovers) are dropped before the shuffle; repeated chunks from retried
    writes are identical rows and collapse in a partial aggregate.
    """
    files = shard_chunks.where(is_shard_file(F.col("file_name")))
    dedup = files.groupBy(*CHUNK_KEY).agg(F.first("ids").alias("ids"))
    return dedup.withColumn("n", F.size("ids").cast("long"))


def chunk_sizes(shard_chunks: DataFrame) -> DataFrame:
    """``store_id, file_name, chunk_no, n`` of shard-file chunks, without moving ids.

    The length is taken on the scan side, so the shuffle that removes
    repeated chunks carries four small columns instead of token arrays.
    """
    files = shard_chunks.where(is_shard_file(F.col("file_name")))
    return files.groupBy(*CHUNK_KEY).agg(F.max(F.size("ids")).cast("long").alias("n"))


def shard_catalog(chunks: DataFrame) -> DataFrame:
    """One row per shard file: ``store_id, file_name, shard_no, shard_index, n_tokens, start, end, store_tokens``.

    ``chunks`` comes from ``shard_file_chunks``. Shards are ordered by their
    parsed number (ties by name). The catalog has one row per file, so its
    per-store window is small even for the largest store.
    """
    files = chunks.groupBy("store_id", "file_name").agg(F.sum("n").cast("long").alias("n_tokens"))
    files = files.withColumn("shard_no", shard_number(F.col("file_name")))
    order = Window.partitionBy("store_id").orderBy("shard_no", "file_name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("store_id")
    return files.select(
        "store_id",
        "file_name",
        "shard_no",
        (F.row_number().over(order) - 1).cast("long").alias("shard_index"),
        "n_tokens",
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long").alias("start"),
        F.sum("n_tokens").over(whole).cast("long").alias("store_tokens"),
    ).withColumn("end", F.col("start") + F.col("n_tokens"))


def store_lengths(catalog: DataFrame) -> DataFrame:
    """``store_id, T`` for every store with at least one shard file."""
    return catalog.groupBy("store_id").agg(F.sum("n_tokens").cast("long").alias("T"))


def chunk_starts(sizes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Narrow chunk placement: ``store_id, file_name, chunk_no, shard_index, shard_start, cstart, n``.

    ``cstart`` is the stream position of the chunk's first id. The in-file
    running sum is computed in buckets of 1024 chunks, so a huge file is
    not one window task.
    """
    in_file = grouped_offsets(sizes, ["store_id", "file_name"], "chunk_no", [("n", "in_file")])
    cat = catalog.select("store_id", "file_name", "shard_index", F.col("start").alias("shard_start"))
    return in_file.join(cat, ["store_id", "file_name"]).select(
        *CHUNK_KEY, "shard_index", "shard_start", (F.col("shard_start") + F.col("in_file")).alias("cstart"), "n")


def chunk_positions(chunks: DataFrame, starts: DataFrame) -> DataFrame:
    """Deduplicated chunks with their ids and stream placement.

    ``store_id, file_name, shard_index, shard_start, chunk_no, cstart, n, ids``.
    The join runs along the chunk-key partitioning the deduplication
    already produced, so token arrays are shuffled once.
    """
    joined = chunks.drop("n").join(starts, CHUNK_KEY)
    return joined.select("store_id", "file_name", "shard_index", "shard_start", "chunk_no", "cstart", "n", "ids")


def stored_documents(positions: DataFrame, placement: DataFrame) -> DataFrame:
    """The ids that a store holds of each document: ``doc_id, start, n_tokens, ids``.

    ``placement`` has ``doc_id, start, n_tokens`` in the stream of the one store of
    ``positions``. Documents and chunks meet by the blocks that both touch, and each
    overlap is taken once, in the block where it begins.
    """
    blocks = lambda start, n: F.explode(F.sequence(F.floor(start / BLOCK), F.floor((start + n - 1) / BLOCK))).alias("_block")
    at, size, start = F.col("cstart"), F.col("n"), F.col("start")
    docs = placement.where("n_tokens > 0").select("doc_id", "start", "n_tokens", blocks(start, F.col("n_tokens")))
    chunks = positions.where(size > 0).select("cstart", "n", "ids", blocks(at, size))
    low, high = F.greatest("start", "cstart"), F.least(start + F.col("n_tokens"), at + size)
    pieces = docs.join(chunks, "_block").where((low < high) & (F.floor(low / BLOCK) == F.col("_block"))).select(
        "doc_id", "start", "n_tokens",
        F.struct(low.alias("at"), F.slice("ids", (low - at + 1).cast("int"), (high - low).cast("int")).alias("ids")).alias("_piece"))
    return pieces.groupBy("doc_id", "start", "n_tokens").agg(F.array_sort(F.collect_list("_piece")).alias("_p")).select(
        "doc_id", "start", "n_tokens", F.flatten("_p.ids").alias("ids"))


def shard_scan(chunks: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per shard file with its digest: ``store_id, file_name, shard_no, shard_index, n_tokens, ids_md5``."""
    digests = ordered_digest(chunks, ["store_id", "file_name"], ["chunk_no"])
    return catalog.join(digests.select("store_id", "file_name", "ids_md5"), ["store_id", "file_name"]).select(
        "store_id", "file_name", "shard_no", "shard_index", "n_tokens", "ids_md5"
    )


def _chunk_blocks(positions: DataFrame) -> DataFrame:
    """Each non-empty chunk once per join block it touches."""
    first = F.floor(F.col("cstart") / F.lit(BLOCK)).cast("long")
    last = F.floor((F.col("cstart") + F.col("n") - 1) / F.lit(BLOCK)).cast("long")
    cols = [c for c in positions.columns if c in ("store_id", "file_name", "chunk_no", "shard_index",
                                                    "shard_start", "cstart", "n", "ids")]
    return positions.where(F.col("n") > 0).select(*cols, F.explode(F.sequence(first, last)).alias("block"))


def chunks_for_blocks(shard_chunks: DataFrame, starts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deduplicated chunks (with ids and placement) that touch the wanted ``store_id, block`` pairs.

    Reads find their chunks on the narrow placement first; only those
    chunks' ids are shuffled, not the whole store.
    """
    wanted = _chunk_blocks(starts).join(blocks.distinct(), ["store_id", "block"], "left_semi").select(
        *CHUNK_KEY).distinct()
    files = shard_chunks.where(is_shard_file(F.col("file_name"))).join(wanted, CHUNK_KEY, "left_semi")
    chunks = files.groupBy(*CHUNK_KEY).agg(F.first("ids").alias("ids"))
    return chunk_positions(chunks, starts)


def token_lookup(requests: DataFrame, shard_chunks: DataFrame, starts: DataFrame, lengths: DataFrame) -> DataFrame:
    """Single-position reads: ``request_id, store_id, shard_index, local, token``.

    Requests with length null or 1 at 0 <= start < T are answered. The
    position belongs to the chunk with cstart <= pos < cstart + n, so a
    position at a shard's end falls in the next non-empty shard.
    """
    reqs = requests.where(F.col("length").isNull() | (F.col("length") == 1)).join(lengths, "store_id")
    reqs = reqs.where((F.col("start") >= 0) & (F.col("start") < F.col("T"))).select(
        "request_id", "store_id", F.col("start").alias("pos"),
        F.floor(F.col("start") / F.lit(BLOCK)).cast("long").alias("block"),
    )
    positions = chunks_for_blocks(shard_chunks, starts, reqs.select("store_id", "block"))
    hits = reqs.join(_chunk_blocks(positions), ["store_id", "block"]).where(
        (F.col("cstart") <= F.col("pos")) & (F.col("pos") < F.col("cstart") + F.col("n"))
    )
    return hits.select(
        "request_id", "store_id", "shard_index",
        (F.col("pos") - F.col("shard_start")).alias("local"),
        F.element_at("ids", (F.col("pos") - F.col("cstart") + 1).cast("int")).cast("long").alias("token"),
    )


def range_pieces(requests: DataFrame, shard_chunks: DataFrame, starts: DataFrame, lengths: DataFrame) -> DataFrame:
    """Pieces of range reads: ``request_id, store_id, length, req_offset, piece``.

    A read of ``length`` ids from ``start`` takes stream[(start + i) mod T]
    (non-negative modulo), so it wraps at the store's end as many times as
    needed. The read is cut into one segment per pass over the store, each
    segment into join blocks, and each block meets the chunks of that
    block: pieces tile the read exactly once.
    """
    length = F.coalesce(F.col("length"), F.lit(1)).cast("long")
    reqs = requests.join(lengths, "store_id").where((F.col("T") > 0) & (length > 0)).select(
        "request_id", "store_id", length.alias("len"), F.col("length").alias("length"), "T",
        F.pmod(F.col("start"), F.col("T")).alias("s0"),
    )
    seg = reqs.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"),
                                  F.floor((F.col("s0") + F.col("len") - 1) / F.col("T")).cast("long"))).alias("q")
    )
    u_lo = F.greatest(F.col("s0"), F.col("q") * F.col("T"))
    u_hi = F.least(F.col("s0") + F.col("len"), (F.col("q") + 1) * F.col("T"))
    seg = seg.select(
        "request_id", "store_id", "length",
        (u_lo - F.col("q") * F.col("T")).alias("a"),
        (u_hi - F.col("q") * F.col("T")).alias("b"),
        (u_lo - F.col("s0")).alias("seg_offset"),
    )
    seg = seg.select(
        "*", F.explode(F.sequence(F.floor(F.col("a") / F.lit(BLOCK)).cast("long"),
                                  F.floor((F.col("b") - 1) / F.lit(BLOCK)).cast("long"))).alias("block")
    )
    positions = chunks_for_blocks(shard_chunks, starts, seg.select("store_id", "block"))
    hits = seg.join(_chunk_blocks(positions).drop("shard_index", "shard_start", "file_name", "chunk_no"),
                    ["store_id", "block"])
    lo = F.greatest(F.col("a"), F.col("cstart"), F.col("block") * F.lit(BLOCK))
    hi = F.least(F.col("b"), F.col("cstart") + F.col("n"), (F.col("block") + 1) * F.lit(BLOCK))
    hits = hits.where(lo < hi)
    return hits.select(
        "request_id", "store_id", "length",
        (F.col("seg_offset") + lo - F.col("a")).alias("req_offset"),
        F.slice("ids", (lo - F.col("cstart") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"),
    )


def token_range(requests: DataFrame, shard_chunks: DataFrame, starts: DataFrame, lengths: DataFrame) -> DataFrame:
    """Range reads: ``request_id, store_id, length, first_token, last_token, ids_md5``.

    Unknown stores, empty stores and lengths <= 0 give no row; a null length
    reads one token.
    """
    pieces = range_pieces(requests, shard_chunks, starts, lengths)
    digests = ordered_digest(pieces.select("request_id", "req_offset", "piece"),
                             ["request_id"], ["req_offset"], ids_col="piece")
    meta = pieces.select("request_id", "store_id", "length").dropDuplicates(["request_id"])
    return meta.join(digests, "request_id").select(
        "request_id", "store_id", F.coalesce(F.col("length"), F.lit(1)).alias("length"),
        "first_token", "last_token", "ids_md5",
    )


def validate_requests(requests: DataFrame, lengths: DataFrame) -> DataFrame:
    """Requests that cannot be served as asked: ``request_id, store_id, reason``.

    First reason of: unknown_store, empty_store, zero_length (length <= 0),
    negative_start, beyond_end (start >= T). A null length reads one token.
    """
    joined = requests.join(lengths, "store_id", "left")
    reason = (
        F.when(F.col("T").isNull(), F.lit("unknown_store"))
        .when(F.col("T") == 0, F.lit("empty_store"))
        .when(F.coalesce(F.col("length"), F.lit(1)) <= 0, F.lit("zero_length"))
        .when(F.col("start") < 0, F.lit("negative_start"))
        .when(F.col("start") >= F.col("T"), F.lit("beyond_end"))
    )
    return joined.select("request_id", "store_id", reason.alias("reason")).where(F.col("reason").isNotNull())
