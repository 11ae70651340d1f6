"""A Parquet table with atomic versions, for merges by key.

Each commit writes the whole new table into a fresh version folder and then
replaces the small ``_current.json`` pointer (write to a temporary name,
then rename). Readers follow the pointer, so they see either the old or the
new version, never a half-written one; an interrupted commit leaves an
unreferenced folder and the table unchanged. The pointer also records the
last applied load or stream batch, so replaying it is a no-op.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shardloom.sources.files import join, list_names, read_bytes, write_bytes_atomic

POINTER = "_current.json"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _pointer(self) -> dict | None:
        if POINTER not in list_names(self.path):
            return None
        return json.loads(read_bytes(join(self.path, POINTER)))

    @property
    def version(self) -> int:
        p = self._pointer()
        return p["version"] if p else 0

    @property
    def last_batch(self):
        p = self._pointer()
        return p.get("batch") if p else None

    def read(self) -> DataFrame:
        """The current version (an empty table before the first commit)."""
        p = self._pointer()
        if p is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(join(self.path, p["folder"]))

    def commit(self, df: DataFrame, batch=None) -> None:
        """Write ``df`` as the next version and point readers at it."""
        version = self.version + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(join(self.path, folder))
        write_bytes_atomic(join(self.path, POINTER),
                           json.dumps({"version": version, "folder": folder, "batch": batch}).encode())


class KeyedLog:
    """A keyed table kept as a log of update segments (merge on read).

    ``upsert`` appends one segment per batch holding the complete new rows
    of the keys it touched, so a write costs the batch, not the table.
    ``read`` keeps, per key, the row of the latest segment (a ``max_by``
    aggregate that combines on the map side). When the log grows past
    ``max_segments`` it is compacted into one segment. The pointer file is
    the commit point and records the last applied batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 max_segments: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.max_segments = max_segments

    def _pointer(self) -> dict:
        if POINTER not in list_names(self.path):
            return {"segments": [], "batch": None}
        return json.loads(read_bytes(join(self.path, POINTER)))

    @property
    def last_batch(self):
        return self._pointer().get("batch")

    @property
    def segments(self) -> int:
        return len(self._pointer()["segments"])

    def _write(self, df: DataFrame, seq: int) -> str:
        from pyspark.sql import functions as F

        folder = f"s{seq:010d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.fieldNames()).withColumn("_seq", F.lit(seq).cast("long")).write.parquet(
            join(self.path, folder))
        return folder

    def _merged(self, segments) -> DataFrame:
        from pyspark.sql import functions as F

        if not segments:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType(self.schema.fields + [T.StructField("_seq", T.LongType())])
        rows = self.spark.read.schema(schema).parquet(*[join(self.path, f) for f in segments])
        others = [c for c in self.schema.fieldNames() if c not in self.keys]
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.col("_seq")).alias("_b"))
        return best.select(*self.keys, *[F.col(f"_b.{c}").alias(c) for c in others]).select(
            *self.schema.fieldNames())

    def read(self) -> DataFrame:
        return self._merged(self._pointer()["segments"])

    def upsert(self, updates: DataFrame, batch_id: int) -> bool:
        """Append the batch's rows; a batch id already applied is skipped."""
        p = self._pointer()
        if p["batch"] is not None and batch_id <= p["batch"]:
            return False
        segments = p["segments"] + [self._write(updates, 2 * batch_id + 1)]
        if len(segments) > self.max_segments:
            segments = [self._write(self._merged(segments), 2 * batch_id + 2)]
        write_bytes_atomic(join(self.path, POINTER), json.dumps({"segments": segments, "batch": batch_id}).encode())
        return True
