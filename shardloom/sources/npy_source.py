"""A Spark data source for folders of .npy shard files.

``spark.read.format("npyshards").option("path", folder).load()`` returns
the ``shard_chunks`` schema (store_id, file_name, chunk_no, dtype, ids):
every file of the folder (or of its numbered store subfolders) cut into
chunks of ``chunk_size`` ids. Planning lists the files and their sizes; each
task reads its file's header and one byte range, so a 400 MB shard is spread over
several tasks and never held whole. Only files named like shards are read. Filters
on ``store_id`` and ``file_name`` leave other files unopened if the session has
``spark.sql.python.filterPushdown.enabled``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from shardloom.functions.names import SHARD_FILE_PATTERN
from shardloom.sources.files import filesystem
from shardloom.sources.npy import HEADER_BYTES, ITEM_BYTES, parse_npy_header

SCHEMA = "store_id long, file_name string, chunk_no int, dtype string, ids array<int>"
CHUNK_SIZE = 2048
CHUNKS_PER_PARTITION = 4096


SHARD_FILE = re.compile(SHARD_FILE_PATTERN.replace(r"\z", r"\Z"))


@dataclass
class FileRange(InputPartition):
    path: str
    store_id: int | None
    file_name: str
    first_chunk: int
    last_chunk: int


def shard_files(path: str, store_id: int | None = None) -> list[tuple[str, str, int, int | None]]:
    """Path, name, bytes and store of every shard file below ``path``; [] if there is no such folder."""
    fsys, base = filesystem(path)
    if fsys.get_file_info(base).type == pafs.FileType.NotFound:
        return []
    out = []
    for e in sorted(fsys.get_file_info(pafs.FileSelector(base, recursive=True)), key=lambda e: e.path):
        if e.type != pafs.FileType.File or not SHARD_FILE.match(e.base_name):
            continue
        parent = e.path[len(base.rstrip("/")) + 1:].split("/")[0]
        own = int(parent) if parent.isdigit() and parent != e.base_name else None
        out.append((e.path, e.base_name, e.size, own if store_id is None else store_id))
    return out


class NpyShardReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.chunk_size = int(options.get("chunk_size", CHUNK_SIZE))
        self.per_partition = int(options.get("chunks_per_partition", CHUNKS_PER_PARTITION))
        self.store_id = int(options["store_id"]) if "store_id" in options else None
        self.wanted: list[tuple[str, tuple]] = []

    def partitions(self):
        parts = []
        for path, name, size, store in shard_files(self.path, self.store_id):
            row = {"store_id": store, "file_name": name}
            if not all(row[column] in values for column, values in self.wanted):
                continue
            # The least header and item sizes give the most chunks there can be.
            chunks = -(-(size - HEADER_BYTES) // (ITEM_BYTES * self.chunk_size))
            for lo in range(0, chunks, self.per_partition):
                parts.append(FileRange(path, store, name, lo, min(chunks, lo + self.per_partition) - 1))
        return parts

    def read(self, partition: FileRange):
        fsys, _ = filesystem(self.path)
        p = partition
        with fsys.open_input_file(p.path) as f:
            dtype, n, offset = parse_npy_header(f.read(4096))
            dt = np.dtype(dtype)
            lo, hi = p.first_chunk * self.chunk_size, min(n, (p.last_chunk + 1) * self.chunk_size)
            if lo >= hi:
                return
            f.seek(offset + lo * dt.itemsize)
            values = np.frombuffer(f.read((hi - lo) * dt.itemsize), dtype=dt)
        if values.max() > np.iinfo(np.int32).max:
            raise ValueError(f"{p.path} holds token ids of 2^31 or more, which the ids column cannot hold")
        starts = np.arange(lo, hi, self.chunk_size) - lo
        offsets, m = np.append(starts, hi - lo).astype(np.int32), len(starts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p.store_id] * m, type=pa.int64()), pa.array([p.file_name] * m, type=pa.string()),
             pa.array(np.arange(p.first_chunk, p.first_chunk + m, dtype=np.int32)),
             pa.array([dtype] * m, type=pa.string()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))],
            names=["store_id", "file_name", "chunk_no", "dtype", "ids"])


class FilteringReader(NpyShardReader):
    """The reader for sessions that push filters down, which Spark otherwise refuses."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute in (("store_id",), ("file_name",)):
                self.wanted.append((f.attribute[0], (f.value,) if isinstance(f, EqualTo) else tuple(f.value)))
            else:
                yield f


class NpyShardSource(DataSource):
    @classmethod
    def name(cls):
        return "npyshards"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return (FilteringReader if self.options.get("push_filters") == "true" else NpyShardReader)(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(NpyShardSource)


def read_npy_store(spark: SparkSession, path: str, chunk_size: int = CHUNK_SIZE, store_id: int | None = None):
    """Shard files below ``path`` as ``shard_chunks`` rows; ``ValueError`` if there are none."""
    if not shard_files(path):
        raise ValueError(f"no shard files under {path}")
    register(spark)
    reader = spark.read.format("npyshards").option("path", path).option("chunk_size", str(chunk_size)).option(
        "push_filters", str(spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")).lower())
    if store_id is not None:
        reader = reader.option("store_id", str(store_id))
    return reader.load()
