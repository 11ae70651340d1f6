"""Removing passages that an earlier document has, byte by byte.

Every string of ``WINDOW`` bytes is looked for in all documents with a smaller
doc_id, without sorting the whole corpus. In each window the k-gram with the
least rolling hash is its trigger, so equal windows have equal triggers. Triggers
cut the text into phrases: windows in a row with the same trigger. Most triggers
occur in one document only, and their phrases need no further look. The others
form the dictionary: their bytes go to the part of the corpus order that their
trigger names, where sorting hashes of their windows brings equal windows together
and shows the smallest document that has them. The parse, each phrase's document
and place, leads back to the bytes to remove.

Null texts are empty. Texts shorter than a window lose nothing. Copies within one
document stay. Rows with equal doc_id never remove each other's text; rows
without doc_id count as the last ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.hashed_words import mix

WINDOW, GRAM = 50, 20
#: Text that one task cuts into phrases at a time, and windows hashed at once.
BUCKET_BYTES, STEP = 8 << 20, 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every string of ``width`` bytes, built from strings of half the length."""
    power, done, out, length = _BYTES[data], 1, None, 0
    while True:
        if width & done:
            n = len(data) - length - done + 1
            out = power if out is None else out[:n] * np.uint64(pow(_BASE, done, 1 << 64)) + power[length : length + n]
            length += done
        if length == width:
            return mix(out)
        power = power[:-done] * np.uint64(pow(_BASE, done, 1 << 64)) + power[done:]
        done *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    done, out = 1, values
    while 2 * done <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - done :]) if done < width else out


def phrases(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and trigger of each phrase of the texts ``data[edges[i]:edges[i + 1]]``."""
    found = []
    for at in range(0, len(data) - WINDOW + 1, STEP):
        grams = rolling(data[at : at + STEP + WINDOW - 1], GRAM)
        place = np.arange(len(grams), dtype=np.uint64)
        # Of equal hashes the leftmost counts, wherever the window lies.
        trigger = (_least((grams & np.uint64(0xFFFFFFFF00000000)) | place, WINDOW - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(len(trigger), bool)
        for edge in edges[1:-1][(edges[1:-1] > at) & (edges[1:-1] < at + len(trigger) + WINDOW)]:
            inside[max(edge - at - WINDOW + 1, 0) : max(edge - at, 0)] = False
        begins = inside.copy()
        begins[1:] &= (trigger[1:] != trigger[:-1]) | ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= (trigger[1:] != trigger[:-1]) | ~inside[1:]
        first = np.flatnonzero(begins)
        found.append((first + at, np.flatnonzero(ends) - first + 1, grams[trigger[first]]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a bucket as one array of bytes, and their edges."""
    column = table.column("text").combine_chunks()
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[edges[0] : edges[-1]], edges - edges[0]


def _joined(table: pa.Table, column: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of packed arrays, and how many each row has."""
    packed = table.column(column).to_pylist()
    return np.frombuffer(b"".join(packed), dtype), np.array([len(p) // np.dtype(dtype).itemsize for p in packed], np.int64)


def _by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the rows that have it, in their order."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    values, first = np.unique(keys[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, first[1:]), strict=True)


def _name_triggers(parts: int):
    """Of each bucket: its distinct triggers by part; the lowest bit tells whether several documents have it."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        data, edges = _texts(table)
        first, _, trigger = phrases(data, edges)
        doc = np.searchsorted(edges, first, side="right")
        order = np.lexsort((doc, trigger))
        trigger, doc = trigger[order], doc[order]
        new = np.r_[True, trigger[1:] != trigger[:-1]][: len(trigger)]
        start = np.flatnonzero(new)
        several = doc[np.r_[start[1:], len(doc)][: len(start)] - 1] != doc[start]
        trigger = trigger[start] & ~np.uint64(1) | several
        rows = [(key[0].as_py(), part, trigger[k].tobytes()) for part, k in _by((trigger >> np.uint64(1)) % np.uint64(parts))]
        return _table(rows, ["bucket", "part", "triggers"], [pa.int64(), pa.int64(), pa.binary()])
    return run


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _repeated(table: pa.Table) -> pa.Table:
    """Send each bucket those of its triggers that another document has."""
    trigger, counts = _joined(table, "triggers", np.uint64)
    bucket = np.repeat(np.array(table.column("bucket").to_pylist(), np.int64), counts)
    order = np.argsort(trigger, kind="stable")
    plain = trigger[order] >> np.uint64(1)
    same = plain[1:] == plain[:-1]
    again = (trigger[order] & np.uint64(1)).astype(bool)
    again[1:] |= same
    again[:-1] |= same
    chosen = order[again]
    rows = [(b, (trigger[chosen[k]] >> np.uint64(1)).tobytes()) for b, k in _by(bucket[chosen])]
    return _table(rows, ["bucket", "triggers"], [pa.int64(), pa.binary()])


def _window_hashes(data: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Hashes of the windows of ``data`` that begin at ``window``, in ascending order."""
    hashes = np.empty(len(window), np.uint64)
    for at in range(0, len(data) - WINDOW + 1, STEP):
        a, b = np.searchsorted(window, [at, at + STEP])
        hashes[a:b] = rolling(data[at : at + STEP + WINDOW - 1], WINDOW)[window[a:b] - at]
    return hashes


def _first_owners(phrase: tuple[np.ndarray, ...], owner: np.ndarray, place: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Which phrases belong to the smallest document with equal ones, and which to later documents; each place once."""
    order = np.lexsort((*place, owner, *phrase))
    changed = lambda columns: np.r_[True, np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)][: len(order)]
    new = changed(phrase)
    smallest = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    once = new | changed((owner, *place))
    later = owner[order] > smallest
    return np.sort(order[once & ~later]), np.sort(order[once & later])


def _dictionary(parts: int):
    """The phrases of a bucket whose triggers are repeated, by part.

    Of equal phrases only those of the smallest document travel with their
    bytes. Those of later documents are repeats already; they stay in the part
    with the bucket's own number, without bytes.
    """
    def run(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        data, edges = _texts(docs)
        wanted, _ = _joined(replies, "triggers", np.uint64)
        first, count, trigger = phrases(data, edges)
        trigger = trigger >> np.uint64(1)
        chosen = np.isin(trigger, wanted)
        first, count, trigger = first[chosen], count[chosen], trigger[chosen]
        doc = np.searchsorted(edges, first, side="right") - 1
        # Rank documents by id; null ids come last.
        ids = np.array([x if x is not None else (1 << 63) - 1 for x in docs.column("doc_id").to_pylist()], np.int64)
        keys = np.array(docs.column("row_key").to_pylist(), np.int64)
        start = first - edges[doc]
        # A phrase is shorter than two windows, so its first and last one cover it.
        sent, settled = _first_owners((_window_hashes(data, first), _window_hashes(data, first + count - 1), count),
                                      ids[doc], (keys[doc], start))
        rows = []
        if len(settled):
            rows.append((key[0].as_py(), key[0].as_py(), None, keys[doc[settled]].tobytes(),
                         start[settled].astype(np.int32).tobytes(), count[settled].astype(np.uint8).tobytes(), None))
        first, count, trigger, doc = first[sent], count[sent], trigger[sent], doc[sent]
        for part, k in _by(trigger % np.uint64(parts)):
            length = count[k] + WINDOW - 1
            ends = np.cumsum(length)
            at = np.arange(ends[-1]) + np.repeat(first[k] - ends + length, length)
            rows.append((key[0].as_py(), part, ids[doc[k]].tobytes(), keys[doc[k]].tobytes(),
                         (first[k] - edges[doc[k]]).astype(np.int32).tobytes(), count[k].astype(np.uint8).tobytes(), data[at].tobytes()))
        return _table(rows, ["bucket", "part", "ids", "keys", "starts", "counts", "bytes"], [pa.int64()] * 2 + [pa.binary()] * 5)
    return run


def _order_windows(table: pa.Table) -> pa.Table:
    """Sort the phrases' windows by hash; report those that a smaller document has, as runs."""
    known = table.column("bytes").is_null()
    done = [(r["bucket"], r["keys"], r["starts"], (
        np.frombuffer(r["starts"], np.int32) + np.frombuffer(r["counts"], np.uint8) + np.int32(WINDOW - 1)).astype(np.int32).tobytes())
        for r in table.filter(known).to_pylist()]
    table = table.filter(pc.invert(known))
    ids, rows_of = _joined(table, "ids", np.int64)
    (keys, _), (starts, _), (counts, _), (data, _) = (
        _joined(table, c, t) for c, t in (("keys", np.int64), ("starts", np.int32), ("counts", np.uint8), ("bytes", np.uint8)))
    counts = counts.astype(np.int64)
    bucket = np.repeat(np.array(table.column("bucket").to_pylist(), np.int64), rows_of)
    offsets = np.cumsum(counts + WINDOW - 1) - counts - WINDOW + 1
    phrase = np.repeat(np.arange(len(ids)), counts)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    window = offsets[phrase] + nth
    hashes = _window_hashes(data, window)
    owner = ids[phrase]
    order = np.lexsort((owner, hashes))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][: len(order)]
    smallest = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = np.zeros(len(order), bool)
    earlier[order] = owner[order] > smallest
    begins, ends = earlier.copy(), earlier.copy()
    begins[1:] &= ~earlier[:-1] | (nth[1:] == 0)
    ends[:-1] &= ~earlier[1:] | (nth[1:] == 0)
    a, b = np.flatnonzero(begins), np.flatnonzero(ends)
    start = starts[phrase[a]] + nth[a]
    stop = starts[phrase[b]] + nth[b] + WINDOW
    rows = [(x, keys[phrase[a[k]]].tobytes(), start[k].astype(np.int32).tobytes(), stop[k].astype(np.int32).tobytes())
            for x, k in _by(bucket[phrase[a]])]
    return _table(done + rows, ["bucket", "keys", "starts", "stops"], [pa.int64()] + [pa.binary()] * 3)


def _remove(key: tuple, docs: pa.Table, runs: pa.Table) -> pa.Table:
    data, edges = _texts(docs)
    keys = np.array(docs.column("row_key").to_pylist(), np.int64)
    (run_keys, _), (starts, _), (stops, _) = (_joined(runs, c, t) for c, t in (("keys", np.int64), ("starts", np.int32), ("stops", np.int32)))
    order = np.argsort(run_keys, kind="stable")
    run_keys, starts, stops = run_keys[order], starts[order], stops[order]
    out = []
    for i, (doc_id, row_key) in enumerate(zip(docs.column("doc_id").to_pylist(), keys, strict=True)):
        text = data[edges[i] : edges[i + 1]]
        a, b = np.searchsorted(run_keys, row_key), np.searchsorted(run_keys, row_key, side="right")
        depth = np.bincount(starts[a:b], minlength=len(text) + 1) - np.bincount(stops[a:b], minlength=len(text) + 1)
        gone = np.cumsum(depth[:-1]) > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = text[~gone].tobytes()
        out.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return _table(out, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                  [pa.int64()] * 4 + [pa.string(), pa.binary()])


def remove_repeats(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the bytes that stay) of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = total // bucket_bytes + 1
    # One shuffle of the texts serves all three steps that read them.
    rows = docs.select("doc_id", text.alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text")).withColumn(
        "bucket", F.pmod("row_key", F.lit(parts)))
    named = rows.groupBy("bucket").applyInArrow(_name_triggers(parts), "bucket long, part long, triggers binary")
    replies = named.groupBy("part").applyInArrow(_repeated, "bucket long, triggers binary")
    dictionary = rows.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInArrow(
        _dictionary(parts), "bucket long, part long, ids binary, keys binary, starts binary, counts binary, bytes binary")
    runs = dictionary.groupBy("part").applyInArrow(_order_windows, "bucket long, keys binary, starts binary, stops binary")
    return rows.groupBy("bucket").cogroup(runs.groupBy("bucket")).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every row of ``documents`` without 50-byte strings of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
