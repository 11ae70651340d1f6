"""Shard files: 1-D little-endian uint32 arrays in .npy format version 1.0.

The header is the one ``numpy.save`` writes (128 bytes for a 1-D array), so
files are byte-identical to NumPy's and readable with ``numpy.load`` and
memory maps. Writers stream a shard's fragments in order into one file per
task; a shard never has to fit in one row or one array.
"""

from __future__ import annotations

import hashlib
import io
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.sources.files import filesystem, join

DTYPE = "<u4"
HEADER_BYTES = 128
ITEM_BYTES = 4


def npy_header(n_tokens: int, dtype: str = DTYPE) -> bytes:
    """The .npy 1.0 header of a 1-D array of ``n_tokens`` elements."""
    buf = io.BytesIO()
    np.lib.format.write_array_header_1_0(
        buf, {"descr": dtype, "fortran_order": False, "shape": (int(n_tokens),)}
    )
    return buf.getvalue()


def parse_npy_header(head: bytes) -> tuple[str, int, int]:
    """(dtype, element count, data offset) of a 1-D .npy file's first bytes."""
    stream = io.BytesIO(head)
    major, _minor = np.lib.format.read_magic(stream)
    if major == 1:
        shape, fortran, dtype = np.lib.format.read_array_header_1_0(stream)
    else:
        shape, fortran, dtype = np.lib.format.read_array_header_2_0(stream)
    if fortran or len(shape) != 1:
        raise ValueError("shard files must hold a 1-D array")
    return dtype.str, int(shape[0]), stream.tell()


class _DigestState:
    """Running MD5 of ids written as decimals joined by ','."""

    def __init__(self):
        self.md5 = hashlib.md5()
        self.n = 0
        self.first = None
        self.last = None

    def update(self, arr: np.ndarray) -> None:
        if arr.size == 0:
            return
        text = ",".join(map(str, arr.tolist()))
        self.md5.update(((",") if self.n else "").encode() + text.encode())
        if self.first is None:
            self.first = int(arr[0])
        self.last = int(arr[-1])
        self.n += int(arr.size)

    def hexdigest(self) -> str:
        return self.md5.hexdigest()


def _rows(batch: pa.RecordBatch, ids_col: str):
    """Yield (row index, numpy ids) for each row of an Arrow batch."""
    col = batch.column(ids_col)
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    offsets = col.offsets.to_numpy()
    values = col.values.to_numpy(zero_copy_only=False)
    for i in range(len(col)):
        yield i, values[offsets[i]:offsets[i + 1]]


def write_shards(
    pieces: DataFrame,
    folder: str,
    prefix: str,
    shard_col: str = "shard_id",
    offset_col: str = "offset",
    ids_col: str = "ids",
    size_col: str = "shard_tokens",
    store_col: str | None = None,
) -> DataFrame:
    """Write one .npy file per shard and return one row per written file.

    ``pieces`` holds a shard's fragments: shard number, offset of the
    fragment inside the shard, its ids and the shard's total length (known
    in advance, so the header is written first and fragments are streamed
    after it). Shards are hash-partitioned and sorted by offset, then each
    task writes its shards under a temporary name and renames them when
    complete: a retried or speculative task rewrites identical bytes, and no
    reader ever sees half a file. Gaps or overlaps in the offsets fail the
    task. With ``store_col`` each store's shards go to the subfolder named
    by its id. Returns ``[store_id,] shard_id, file_name, n_tokens, n_bytes,
    ids_md5``; the caller runs the action.
    """
    store = F.col(store_col) if store_col else F.lit(None).cast("long")
    ordered = pieces.select(
        store.alias("store_id"),
        F.col(shard_col).alias("shard_id"),
        F.col(offset_col).alias("offset"),
        F.col(ids_col).alias("ids"),
        F.col(size_col).alias("shard_tokens"),
    ).repartition("store_id", "shard_id").sortWithinPartitions("store_id", "shard_id", "offset")

    def writer(batches):
        fsys, base = filesystem(folder)
        out = {"store_id": [], "shard_id": [], "file_name": [], "n_tokens": [], "n_bytes": [], "ids_md5": []}
        state = None

        def finish(st):
            st["stream"].close()
            if st["digest"].n != st["total"]:
                fsys.delete_file(st["tmp"])
                raise ValueError(f"shard {st['shard']} has {st['digest'].n} of {st['total']} tokens")
            fsys.move(st["tmp"], st["path"])
            out["store_id"].append(st["store"])
            out["shard_id"].append(st["shard"])
            out["file_name"].append(st["name"])
            out["n_tokens"].append(st["total"])
            out["n_bytes"].append(HEADER_BYTES + ITEM_BYTES * st["total"])
            out["ids_md5"].append(st["digest"].hexdigest())

        for batch in batches:
            stores = batch.column("store_id").to_pylist()
            shards = batch.column("shard_id").to_pylist()
            offs = batch.column("offset").to_pylist()
            totals = batch.column("shard_tokens").to_pylist()
            for i, ids in _rows(batch, "ids"):
                shard = shards[i]
                if state is None or (state["store"], state["shard"]) != (stores[i], shard):
                    if state is not None:
                        finish(state)
                    name = f"{prefix}_{shard:05d}.npy"
                    where = base.rstrip("/") if stores[i] is None else f"{base.rstrip('/')}/{stores[i]}"
                    if stores[i] is not None:
                        fsys.create_dir(where, recursive=True)
                    path = f"{where}/{name}"
                    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
                    stream = fsys.open_output_stream(tmp)
                    stream.write(npy_header(totals[i]))
                    state = {"store": stores[i], "shard": shard, "name": name, "path": path, "tmp": tmp,
                             "stream": stream, "total": int(totals[i]), "digest": _DigestState()}
                if offs[i] != state["digest"].n:
                    raise ValueError(f"shard {shard}: fragment at {offs[i]}, expected {state['digest'].n}")
                state["stream"].write(ids.astype(DTYPE, copy=False).tobytes())
                state["digest"].update(ids)
        if state is not None:
            finish(state)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema([("store_id", pa.int64()), ("shard_id", pa.int64()), ("file_name", pa.string()), ("n_tokens", pa.int64()),
                              ("n_bytes", pa.int64()), ("ids_md5", pa.string())]),
        )

    written = ordered.mapInArrow(
        writer, "store_id long, shard_id long, file_name string, n_tokens long, n_bytes long, ids_md5 string"
    )
    return written if store_col else written.drop("store_id")


def store_file_uri(folder: str, name: str) -> str:
    return join(folder, name)
