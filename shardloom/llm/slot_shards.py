"""Sharding through a fixed number of virtual slots.

A document's id decides its slot for good. Bytes and rows are summed per slot,
and a versioned map says which shard holds each slot. Rebalancing edits the map:
it moves few slots, and only their documents change shard.

Null texts weigh one byte, like empty ones. Repeated rows share a slot and get
their own positions. An empty table gives an empty result and an even map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardloom.session import write_scratch_table

SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def even_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first version of a map: slots dealt out in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """Edit a map until no move of one slot brings the two most unequal shards closer.

    Works on one number per slot, never on documents. New shards start empty
    and are filled by the same moves.
    """
    shard_of, held = list(shard_of), [set() for _ in range(shards)]
    load = [0] * shards
    for slot, shard in enumerate(shard_of):
        held[shard].add(slot)
        load[shard] += weights[slot]
    while True:
        most, least = max(range(shards), key=lambda s: (load[s], -s)), min(range(shards), key=lambda s: (load[s], s))
        gap = load[most] - load[least]
        movable = [s for s in held[most] if 0 < weights[s] < gap]
        if not movable:
            return shard_of
        slot = min(movable, key=lambda s: (abs(gap - 2 * weights[s]), s))
        held[most].remove(slot)
        held[least].add(slot)
        load[most] -= weights[slot]
        load[least] += weights[slot]
        shard_of[slot] = least


def measure_slots(docs: DataFrame, slots: int = SLOTS) -> tuple[DataFrame, list[int], list[int]]:
    """Size, checksum and slot of each document, and bytes and rows of each slot (``slots`` numbers)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = write_scratch_table(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), slots).alias("virtual_slot")), "slot-sizes")
    weights, rows = [0] * slots, [0] * slots
    for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        weights[r["virtual_slot"]], rows[r["virtual_slot"]] = r["size"], r["n"]
    return sized, weights, rows


def map_table(spark: SparkSession, versions: list[list[int]], rows: list[int]) -> DataFrame:
    """``version, virtual_slot, shard, first_position`` of every version of a map."""
    out = []
    for version, shard_of in enumerate(versions):
        filled: dict[int, int] = {}
        for slot, shard in enumerate(shard_of):
            out.append((version, slot, shard, filled.get(shard, 0)))
            filled[shard] = filled.get(shard, 0) + rows[slot]
    return spark.createDataFrame(out, "version int, virtual_slot int, shard int, first_position long")


def assign_shards(docs: DataFrame, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """The shard of every document and its position there, counted from 0 without gaps.

    The map starts even and gets a second version that balances bytes.
    """
    sized, weights, rows = measure_slots(docs, slots)
    first = even_map(shards, slots)
    versions = write_scratch_table(
        map_table(docs.sparkSession, [first, rebalance(first, weights, shards)], rows), "slot-map")
    newest = versions.where("version = 1").drop("version")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (sized.withColumn("_nth", F.row_number().over(within) - 1)
            .join(F.broadcast(newest), "virtual_slot")  # one row for each of the fixed slots
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_position") + F.col("_nth")).alias("slot"),
                    "virtual_slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``docs`` as one folder of Parquet files per shard, each slot in one file."""
    slots = assigned.select("virtual_slot", "shard").distinct()
    (docs.withColumn("virtual_slot", virtual_slot(F.col("doc_id"))).join(slots, "virtual_slot")
     .repartitionByRange("shard", "virtual_slot").write.partitionBy("shard").parquet(path))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every row of ``documents`` into one of 16 shards of nearly equal bytes."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
