"""Corpus operators: choose the training documents, quarantine the rest,
batch them in order and profile the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.functions import blank_text
from shardloom.operators.offsets import global_offsets

SUBSET = "hin_Deva"
SPLIT = "train"


def subset_rows(web_docs: DataFrame, subset: str = SUBSET, split: str = SPLIT) -> DataFrame:
    """Raw rows of one subset and split (exact, case-sensitive; pushed to the scan)."""
    return web_docs.where((F.col("subset") == F.lit(subset)) & (F.col("split") == F.lit(split)))


def corpus_documents(web_docs: DataFrame, subset: str = SUBSET, split: str = SPLIT) -> DataFrame:
    """One row per document with text: ``doc_id, text, host``.

    Rows sharing a doc_id are one document (repeats and redeliveries). The
    text is that of the earliest-arriving row with text, ties by the smaller
    text; rows with null text are left to the quarantine. ``min_by`` is a
    partial aggregate, so a doc_id repeated a million times is combined on
    the map side before the shuffle. Text is passed through unchanged.
    """
    rows = subset_rows(web_docs, subset, split).where(F.col("text").isNotNull())
    best = rows.groupBy("doc_id").agg(
        F.min_by(F.struct("text", "host"), F.struct("arrived_at", "text")).alias("_row")
    )
    return best.select("doc_id", F.col("_row.text").alias("text"), F.col("_row.host").alias("host"))


def crawl_documents(web_docs: DataFrame, subset: str = SUBSET, split: str = SPLIT) -> DataFrame:
    """``crawl, doc_id, text``: the documents that each crawl would give alone, by the rule of ``corpus_documents``.

    Rows without a crawl's name form one of their own, named by an empty text.
    """
    rows = subset_rows(web_docs, subset, split).where(F.col("text").isNotNull())
    return rows.groupBy(F.coalesce("crawl", F.lit("")).alias("crawl"), "doc_id").agg(
        F.min_by("text", F.struct("arrived_at", "text")).alias("text"))


def corpus_lengths(web_docs: DataFrame, length, subset: str = SUBSET, split: str = SPLIT) -> DataFrame:
    """``doc_id, host, n_tokens`` per document, without moving any text.

    ``length`` is a column expression over ``text`` (for example a word
    count plus EOS). It is evaluated on every raw row before the shuffle,
    and each document keeps the value of its earliest-arriving row with
    text. Rows of a document that arrived at the same time are copies, so
    the text tie-break of ``corpus_documents`` cannot change the result;
    only a few bytes per row cross the network.
    """
    rows = subset_rows(web_docs, subset, split).where(F.col("text").isNotNull())
    per_row = rows.select("doc_id", "arrived_at", "host", length.alias("n_tokens"))
    best = per_row.groupBy("doc_id").agg(
        F.min_by(F.struct("n_tokens", "host"), F.col("arrived_at")).alias("_row"))
    return best.select("doc_id", F.col("_row.host").alias("host"), F.col("_row.n_tokens").alias("n_tokens"))


def corpus_quarantine(web_docs: DataFrame, subset: str = SUBSET, split: str = SPLIT) -> DataFrame:
    """Documents that cannot be tokenized: ``doc_id, reason, n_rows``.

    'null_text': every row of the doc_id has null text. 'conflicting_text':
    its rows carry two or more different non-null texts (byte for byte).
    Distinctness is tested as min(text) != max(text), which aggregates
    partially instead of collecting the texts of a hot doc_id.
    """
    rows = subset_rows(web_docs, subset, split)
    per_doc = rows.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("text").alias("n_text"),
        F.min("text").alias("lo"),
        F.max("text").alias("hi"),
    )
    reason = (
        F.when(F.col("n_text") == 0, F.lit("null_text"))
        .when(F.col("lo") != F.col("hi"), F.lit("conflicting_text"))
    )
    return per_doc.select("doc_id", reason.alias("reason"), "n_rows").where(F.col("reason").isNotNull())


def doc_batches(corpus: DataFrame, batch_size: int = 1000, drop_last: bool = False) -> DataFrame:
    """``doc_id, ordinal, batch_id`` in doc_id order; batch_id = ordinal div B.

    With ``drop_last`` the incomplete last batch is lost, as a writer that
    only tokenizes full batches would do.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    keyed = corpus.select("doc_id", F.lit(1).alias("_one"))
    ordered = global_offsets(keyed, "doc_id", [("_one", "ordinal")])
    out = ordered.select(
        "doc_id", "ordinal", F.floor(F.col("ordinal") / F.lit(batch_size)).cast("long").alias("batch_id")
    )
    if drop_last:
        n = corpus.count()
        out = out.where(F.col("ordinal") < F.lit((n // batch_size) * batch_size))
    return out


def delivery_audit(web_docs: DataFrame) -> DataFrame:
    """Profile of the raw feed per crawl, over every subset and split.

    rows; docs (distinct doc_id); repeated_rows (rows minus distinct
    (doc_id, arrived_at)); redelivered_docs (doc_ids with two or more
    distinct arrival times); late_rows (arrived more than 24 h after fetch);
    null_text; blank_text. Counted in two aggregation levels so hot doc_ids
    are combined before the per-crawl shuffle.
    """
    late = F.col("arrived_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    per_arrival = web_docs.groupBy("crawl", "doc_id", "arrived_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("text").isNull(), 1).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank_text(F.col("text")), 1).otherwise(0)).alias("blanks"),
    )
    per_doc = per_arrival.groupBy("crawl", "doc_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("late").alias("late"),
        F.sum("nulls").alias("nulls"),
        F.sum("blanks").alias("blanks"),
    )
    return per_doc.groupBy("crawl").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("docs"),
        (F.sum("n") - F.sum("arrivals")).cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("arrivals") >= 2, 1).otherwise(0)).cast("long").alias("redelivered_docs"),
        F.sum("late").cast("long").alias("late_rows"),
        F.sum("nulls").cast("long").alias("null_text"),
        F.sum("blanks").cast("long").alias("blank_text"),
    )
