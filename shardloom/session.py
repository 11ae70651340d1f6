"""Session helpers: worker code shipping, scratch folders and scalar actions."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED = False


def ensure_worker_code() -> None:
    """Pickle shardloom's own functions by value.

    Python tasks (``mapInArrow`` writers, the exact permutation, tokenizers)
    then carry their code with them, so executors need no installed copy of
    the package.
    """
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["shardloom"])
    _SHIPPED = True


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write (shard stores, plan tables, stream checkpoints) put
    their output below it unless the caller names a folder.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose only the setting.
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no spark.checkpoint.dir is set; configure a shared folder or pass an output path"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the scratch root (not yet created)."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_quarantine(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write rejected rows to their own table (``path`` or a scratch folder) and read them back.

    Rejected input is kept, never silently dropped: a data team inspects or
    repairs it from this table.
    """
    target = path or new_scratch_dir(df.sparkSession, f"quarantine-{name}")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def write_scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh scratch folder and read it back.

    A written table cuts the lineage (a lost executor does not recompute
    tokenization) and, unlike an RDD checkpoint, lets later reads prune
    columns.
    """
    path = new_scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
