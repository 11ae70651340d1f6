"""Exact deduplication by sorting normalised content.

White space is deleted from every text. Sampled splitters range-partition the
rows by the first bytes of what is left, its SHA-256 and the rank of the row
within its group, so copies become neighbours, and a very large group of copies
spans several partitions instead of filling one. Neighbours are compared in
full; a group that a partition edge cuts is joined by its SHA-256.

Null texts count as empty, and all empty texts are copies of each other. Of
equal texts the row with the most characters in its original text stays, then
the smallest doc_id (null last); of wholly repeated rows exactly one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from shardloom.session import write_scratch_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Leading bytes of the normalised text that order the rows; the digest orders the rest.
PREFIX_CHARS = 24


def _mark_runs(batches: Iterator[pa.RecordBatch], keep: list[str]) -> Iterator[pa.RecordBatch]:
    """Say of each sorted row whether its text equals the text of the row before it."""
    last_text, last_digest, variant = None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        text, digest = batch.column("_content"), batch.column("_digest")
        head = [last_text is None or text[0].as_py() != last_text]
        changed = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_pylist()
        variants = []
        for i, new in enumerate(head + changed):
            if new:  # texts that differ under one digest get different variants
                before = digest[i - 1].as_py() if i else last_digest
                variant = variant + 1 if before == digest[i].as_py() else 0
            variants.append(variant)
        last_text, last_digest = text[-1].as_py(), digest[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), pa.array(head + changed, pa.bool_()), pa.array(variants, pa.int32())],
            names=[*keep, "_head", "_variant"])


def sort_content(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """The ``carry`` columns of every row in content order, with its digest and whether it begins a run.

    ``_head`` marks the first row of each run of equal texts in a partition.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(*carry, F.regexp_replace(text, WHITE_SPACE, "").alias("_content"),
                        F.char_length(text).cast("long").alias("_points"))
            .withColumn("_digest", F.sha2("_content", 256)))
    order = [F.substring("_content", 1, PREFIX_CHARS), F.col("_digest"), F.col("_points").desc(),
             F.col("doc_id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    keep = [*carry, "_points", "_digest"]
    schema = StructType([ordered.schema[c] for c in keep]).add("_head", BooleanType()).add("_variant", IntegerType())
    return ordered.mapInArrow(lambda batches: _mark_runs(batches, keep), schema)


def group_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per input row: its group's ``keep_id`` and ``group_size``, ``kept`` and the digest."""
    runs = write_scratch_table(sort_content(docs, ["doc_id"], text_col).withColumn("_row", F.monotonically_increasing_id()),
                               "content-runs")
    best = F.struct(-F.col("_points"), F.col("doc_id").isNull(), "doc_id", "_row")
    groups = runs.groupBy("_digest", "_variant").agg(F.min(best).alias("_best"), F.count("*").alias("group_size"))
    return runs.join(groups, ["_digest", "_variant"]).select(
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"), F.col("_digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    The text is shuffled once. Only runs cut by a partition edge, at most one
    for each partition, are resolved afterwards.
    """
    # Packed, so that no column's name can clash with those added here.
    packed = docs.select("doc_id", text_col, F.struct(*docs.columns).alias("_document"))
    heads = sort_content(packed, ["doc_id", "_document"], text_col).where("_head").withColumn("_part", F.spark_partition_id())
    heads = write_scratch_table(heads, "content-heads")
    cut = (heads.groupBy("_digest", "_variant").agg(F.min("_part").alias("_first"), F.count("*").alias("_n"))
           .where("_n > 1").drop("_n"))
    later = heads.select("_digest", "_variant", "_part").join(cut, ["_digest", "_variant"]).where("_part > _first")
    return heads.join(later, ["_digest", "_variant", "_part"], "left_anti").select("_document.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group every row of ``documents`` with its copies and choose the one that stays."""
    return group_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
