"""Corpus ingestion: one clean row per document from a feed with
redeliveries, repeats and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardloom.sources.versioned import KeyedLog
from shardloom.streaming.common import run_available

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("subset", T.StringType()),
    T.StructField("split", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("first_arrived_at", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
])


def document_aggregate(rows: DataFrame) -> DataFrame:
    """Per doc_id: values of its earliest row, first arrival and delivery count.

    A streaming aggregation: Spark keeps one state row per document in the
    checkpoint, and in update mode each batch emits the complete new values
    of the documents it touched.
    """
    agg = rows.groupBy("doc_id").agg(
        F.min_by(F.struct("subset", "split", "host", "text"), F.col("arrived_at")).alias("_first"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    )
    return agg.select("doc_id", "_first.subset", "_first.split", "_first.host", "_first.text",
                      "first_arrived_at", "deliveries")


def ingest_corpus(stream: DataFrame, table_path: str, checkpoint: str) -> KeyedLog:
    """Upsert the document table from a stream of web_docs rows; returns the table.

    Each batch appends the new values of the documents it touched (update
    mode), so a batch costs its own size; readers take each document's
    latest values.
    """
    table = KeyedLog(stream.sparkSession, table_path, DOCUMENT_SCHEMA, ["doc_id"])
    run_available(document_aggregate(stream), lambda b, i: table.upsert(b, i), checkpoint)
    return table
