"""The prefix trie of conversations: what a cache of shared beginnings would save.

Each distinct sequence of first turns is a node; conversations that start with it
are its members. A conversation becomes one row with the 16-byte digests of its
turns. Rows are sorted by these digests, so that every range of the order is a
trie of its own, and a hot beginning or a much repeated conversation spans many
ranges.

Within a range, the distinct prefix digests get slots from a minimal perfect hash,
whose table keeps the digests to verify every lookup. Counts are scattered
into flat arrays by slot and added up through the array of parent slots, from the
deepest level to the top. Only nodes on the paths of a range's first and last
conversation can go on in another range: they stay open, are merged by digest,
and form a small trie that is added up in the same way.

Null roles and texts are empty. Turns are ordered by ``turn``, null first, then by
digest. Rows without conv_id belong to no conversation and are left out. Repeated
rows are further turns. Without conversations there are no nodes. Only the four
named columns are read, so others cannot clash. One task holds the digests of a
whole conversation, and those of a range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.llm.hashed_words import mix
from shardloom.session import write_scratch_table

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved long, size long, ends_sha256 string, ends array<long>, open boolean")


class SlotTable:
    """A minimal perfect hash from distinct 128-bit keys, as rows of two numbers, to 0, 1, 2...

    On every level, keys that are alone at their place get a slot; the others go
    on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, slots = [], np.empty_like(keys), 0
        while len(keys):
            place = self._place(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            rank = slots + np.cumsum(alone) - 1
            self.levels.append((alone, rank))
            settled = alone[place]
            self.keys[rank[place[settled]]] = keys[settled]
            slots += int(settled.sum())
            keys = keys[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table lacks."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            here = alone[place]
            out[left[here]] = rank[place[here]]
            left = left[~here]
        found = np.flatnonzero(out >= 0)
        out[found[(self.keys[out[found]] != keys[found]).any(axis=1)]] = -1
        return out


def add_up(depth: np.ndarray, parent: np.ndarray, values: list[np.ndarray]) -> None:
    """Add each node's values to its parent's, level by level from the deepest; parent -1 takes none."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for v in values:
            np.add.at(v, parent[level], v[level])


def _digest_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _range_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of a range of sorted conversations; see the module's docstring for open nodes."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    conv = rows["conv_id"].to_numpy()
    turns = np.frombuffer(b"".join(rows["path"].to_pylist()), dtype="<u8").reshape(-1, 2)
    sizes = rows["sizes"].combine_chunks()
    count = sizes.value_lengths().to_numpy().astype(np.int64)
    size = sizes.flatten().to_numpy()
    start = np.cumsum(count) - count
    place = np.arange(len(turns)) - np.repeat(start, count)
    # A prefix's digest is a sum over its turns, each spread by its place; the root's is 0.
    sums = np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(mix(turns + (place[:, None] + 1).astype(np.uint64) * _STEP), axis=0, dtype=np.uint64)])
    prefix = sums[1:] - np.repeat(sums[start], count, axis=0)

    # Equal prefixes are neighbours: a turn makes a new node unless the conversation before has the same one.
    before = np.repeat(np.concatenate([[0], start[:-1]]), count) + place
    known = (place < np.repeat(np.concatenate([[0], count[:-1]]), count))
    known[known] = (prefix[before[known]] == prefix[known]).all(axis=1)
    table = SlotTable(np.vstack([np.zeros((1, 2), np.uint64), prefix[~known]]))
    root, slot, n = int(table.find(np.zeros((1, 2), np.uint64))[0]), table.find(prefix), len(table.keys)

    depth, parent, node_size, least = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64), np.full(n, conv.min())
    depth[slot], node_size[slot] = place + 1, size
    parent[slot] = np.where(place > 0, slot[np.maximum(np.arange(len(slot)) - 1, 0)], root)
    members = np.bincount(slot, minlength=n)
    members[root] = len(conv)
    owner = np.repeat(conv, count)
    least[slot] = owner
    np.minimum.at(least, slot, owner)
    open_ = np.zeros(n, bool)
    open_[root] = True
    open_[slot[: count[0]]] = open_[slot[len(slot) - count[-1] :]] = True

    children = np.bincount(parent[~open_], minlength=n)
    leaves = ((children == 0) & ~open_).astype(np.int64)
    saved = np.where(open_, 0, (members - 1) * node_size)
    add_up(depth, np.where(open_, -1, parent), [leaves, saved])

    last = np.full(len(conv), root)
    last[count > 0] = slot[(start + count - 1)[count > 0]]
    digests, ends = np.full(n, hashlib.sha256().hexdigest(), dtype=object), [None] * n
    for ids in np.split(np.arange(len(conv)), np.flatnonzero(np.diff(last)) + 1):
        if open_[last[ids[0]]]:
            ends[last[ids[0]]] = conv[ids]
        else:
            digests[last[ids[0]]] = _digest_ids(conv[ids])
    digests[open_] = None
    inner = (parent >= 0) & ~open_[parent]
    keys = pa.Array.from_buffers(pa.binary(16), n, [None, pa.py_buffer(table.keys)]).cast(pa.binary())
    columns = [keys, keys.take(pa.array(parent, mask=parent < 0)), depth, least, pa.array(least[parent], mask=~inner), members,
               children, leaves, saved, node_size, pa.array(digests, pa.string()), pa.array(ends, pa.list_(pa.int64())), open_]
    out = pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                     names=[c.split()[0] for c in _NODES.split(", ")])
    for at in range(0, n, 1 << 16):
        yield out.slice(at, 1 << 16)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node, fed list by list."""
    node, digest = None, None
    for batch in batches:
        for now, ids in zip(batch.column("node").to_pylist(), batch.column("ends"), strict=True):
            text = ",".join(map(str, ids.as_py()))
            if now == node:
                digest.update(("," + text).encode())
                continue
            if node is not None:
                yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
            node, digest = now, hashlib.sha256(text.encode())
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _top_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the merged open nodes, which form the top of the whole trie."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    get = lambda name: rows[name].to_numpy().copy()
    keys = lambda name: np.frombuffer(b"".join(k or b"\0" * 16 for k in rows[name].to_pylist()), np.uint64).reshape(-1, 2)
    table = SlotTable(keys("node"))
    row_of = np.empty(len(rows), np.int64)
    row_of[table.find(keys("node"))] = np.arange(len(rows))
    parent = np.where(rows["parent"].is_null().to_numpy(), -1, row_of[table.find(keys("parent"))])
    depth, members, least = get("depth"), get("n_convs"), get("conv_id")
    children = get("n_children") + np.bincount(parent[parent >= 0], minlength=len(rows))
    leaves = get("n_leaves") + (children == 0)
    saved = get("saved") + (members - 1) * get("size")
    add_up(depth, parent, [leaves, saved])
    yield pa.RecordBatch.from_arrays(
        [rows["node"].combine_chunks(), *map(pa.array, (depth, least)), pa.array(least[parent], mask=parent < 0),
         *map(pa.array, (members, children, leaves, saved))],
        names=["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (16 bytes for each turn) and ``sizes`` (bytes of each text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    hashed = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (hashed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further ``conv_id`` that have no turns. A node is
    known by its smallest member ``conv_id`` and its ``depth``; ``n_leaves`` and
    ``saved_tokens`` (bytes of repeated texts) cover its whole subtree, and
    ``ends_sha256`` digests the members that end there. ``ranges`` sets into how
    many parts the sorted conversations are cut, by default as Spark's shuffles.
    """
    order = ["path", "conv_id"]
    paths = conversation_paths(turns, conversations)
    ranged = paths.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
    nodes = write_scratch_table(ranged.mapInArrow(_range_trie, _NODES), "trie-ranges")

    opened = nodes.where("open")
    merged = opened.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("parent", "depth", "conv_id", "size")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    ended = (opened.where("size(ends) > 0").select("node", "ends").repartition("node")
             .sortWithinPartitions("node", F.col("ends")[0]).mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    # At most two paths of each range: a few rows for each task.
    top = merged.repartition(1).mapInArrow(
        _top_trie, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long")
    top = write_scratch_table(top.join(ended, "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]), "trie-top")

    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"]
    closed = nodes.where("not open")
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    hanging = closed.where("parent_conv_id is null").join(above, "parent").withColumn("parent_conv_id", F.col("_above"))
    return top.select(*shown).unionByName(closed.where("parent_conv_id is not null").select(*shown)).unionByName(hanging.select(*shown))
