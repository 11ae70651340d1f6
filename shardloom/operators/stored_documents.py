"""Documents inside shard stores, found again by their end-of-document ids.

A store keeps one stream of ids without a list of its documents. Each EOS id ends
a document and belongs to it; ids after the last EOS form one more. Chunks are
split where they lie, so what is shuffled is a few numbers for each document and
chunk, never its ids, and a document that spans many chunks is summed from its
parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardloom.functions import EOS_ID
from shardloom.operators.offsets import running_totals
from shardloom.session import write_scratch_table

CHUNK = ["store_id", "cstart"]
#: Stream positions whose chunks are numbered in one window.
SPAN = 1 << 22


def document_parts(positions: DataFrame, eos_id: int = EOS_ID, vocab_size: int | None = None) -> DataFrame:
    """The part of each document that each chunk holds: ``store_id, cstart, doc_no, start, n, out_of_vocab``.

    ``positions`` are placed chunks (``store_id, cstart, n, ids``). ``doc_no`` counts
    a store's documents from 0 and ``start`` is a position in its stream.
    ``out_of_vocab`` says whether the part holds an id below 0 or not below
    ``vocab_size``. Empty chunks have no parts.
    """
    ends = F.filter(F.transform("ids", lambda x, i: F.when(x == eos_id, i + 1)), lambda i: i.isNotNull())
    cuts = F.array_distinct(F.concat(F.array(F.lit(0)), "_ends", F.array(F.col("n").cast("int"))))
    bad = F.lit(False)
    if vocab_size is not None:
        bad = F.exists(F.slice("ids", F.col("_from") + 1, F.col("_to") - F.col("_from")), lambda x: (x < 0) | (x >= vocab_size))
    split = positions.where("n > 0").select(*CHUNK, "n", "ids", ends.alias("_ends")).select(
        *CHUNK, "ids", F.size("_ends").alias("_n_ends"), cuts.alias("_cuts"))
    spans = F.transform(F.slice("_cuts", 2, F.size("_cuts") - 1), lambda to, i: F.struct(
        i.alias("_i"), F.get("_cuts", i).alias("_from"), to.alias("_to")))
    parts = write_scratch_table(
        split.select(*CHUNK, "ids", "_n_ends", F.inline(spans)).select(
            *CHUNK, "_n_ends", "_i", (F.col("cstart") + F.col("_from")).alias("start"),
            (F.col("_to") - F.col("_from")).cast("long").alias("n"), bad.alias("out_of_vocab")), "document-parts")
    chunks = parts.where("_i = 0").select(*CHUNK, "_n_ends", F.floor(F.col("cstart") / SPAN).alias("_span"))
    before = running_totals(chunks, [("_n_ends", "_before")], ["cstart"], ["store_id"], "_span").select(*CHUNK, "_before")
    return parts.join(before, CHUNK).select(*CHUNK, (F.col("_before") + F.col("_i")).alias("doc_no"), "start", "n", "out_of_vocab")


def stored_spans(parts: DataFrame) -> DataFrame:
    """``store_id, doc_no, start, n_tokens, out_of_vocab`` of every document of every store."""
    return parts.groupBy("store_id", "doc_no").agg(
        F.min("start").alias("start"), F.sum("n").cast("long").alias("n_tokens"), F.max("out_of_vocab").alias("out_of_vocab"))


def documents_in_samples(spans: DataFrame, samples: DataFrame) -> DataFrame:
    """How much of each document was served: ``run_id, store_id, doc_no, n_tokens, tokens_trained, first_step``.

    ``samples`` has one row for each time a run is served a sample (``run_id, store_id,
    sequence_length, sample_id, step``). Repeats are counted before the join, and
    documents meet samples by the windows that they touch.
    """
    width = F.col("sequence_length").cast("long") + 1
    window = ["store_id", "sequence_length", "sample_id"]
    served = write_scratch_table(samples.groupBy("run_id", *window).agg(
        F.count("*").alias("_times"), F.min("step").alias("_step")), "served-samples")
    end = F.col("start") + F.col("n_tokens")
    touched = spans.join(served.select("store_id", "sequence_length").distinct(), "store_id").select(
        "store_id", "doc_no", "start", "n_tokens", "sequence_length",
        F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((end - 1) / width))).alias("sample_id"))
    inside = F.least(end, (F.col("sample_id") + 1) * width) - F.greatest(F.col("start"), F.col("sample_id") * width)
    return touched.withColumn("_inside", inside).join(served, window).groupBy("run_id", "store_id", "doc_no").agg(
        F.first("n_tokens").alias("n_tokens"), F.sum(F.col("_inside") * F.col("_times")).cast("long").alias("tokens_trained"),
        F.min("_step").alias("first_step"))


def without_documents(positions: DataFrame, parts: DataFrame, unwanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Placed chunks without the documents ``unwanted`` (``store_id, doc_no``), and the ids taken out.

    The first table has ``store_id, start, n, ids`` in the stream that remains. Ids
    only move forward, so what is left of a chunk stays together and is placed by the
    sizes of the chunks before it. The second has ``store_id, doc_no, start, ids``.
    """
    marked = parts.join(unwanted.select("store_id", "doc_no", F.lit(True).alias("_out")), ["store_id", "doc_no"], "left")
    part = F.struct("start", "n", "doc_no")
    lists = write_scratch_table(marked.groupBy(*CHUNK).agg(
        F.sum(F.when(F.isnull("_out"), F.col("n")).otherwise(0)).alias("_kept_n"),
        F.array_sort(F.collect_list(F.when(F.isnull("_out"), part))).alias("_kept"),
        F.array_sort(F.collect_list(F.when(F.col("_out"), part))).alias("_gone")), "chunk-parts")
    placed = running_totals(lists.select(*CHUNK, "_kept_n", F.floor(F.col("cstart") / SPAN).alias("_span")),
                            [("_kept_n", "start")], ["cstart"], ["store_id"], "_span").select(*CHUNK, "start")
    cut = lambda p: F.slice("ids", (p["start"] - F.col("cstart") + 1).cast("int"), p["n"].cast("int"))
    rows = positions.select(*CHUNK, "n", "ids").where("n > 0")
    kept = rows.drop("n").join(lists.where("_kept_n > 0").select(*CHUNK, "_kept_n", "_kept", F.size("_gone").alias("_n_gone")), CHUNK).join(
        placed, CHUNK).select("store_id", "start", F.col("_kept_n").alias("n"),
                              F.when(F.col("_n_gone") == 0, F.col("ids")).otherwise(F.flatten(F.transform("_kept", cut))).alias("ids"))
    gone = rows.join(lists.where("size(_gone) > 0").select(*CHUNK, "_gone"), CHUNK).select(
        "store_id", F.inline(F.transform("_gone", lambda p: F.struct(p["doc_no"].alias("doc_no"), p["start"].alias("start"), cut(p).alias("ids")))))
    return kept, gone
