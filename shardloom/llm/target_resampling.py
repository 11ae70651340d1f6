"""Importance resampling of documents towards a target distribution.

Documents and target texts are compared by their runs of words, hashed into a
fixed number of buckets by CRC-32. A bucket that the target texts use more often
than the corpus has a gain; a document's weight is the sum over its runs. Gumbel
noise from a hash of its id turns the highest weights into a weighted draw
without replacement, which repeated runs reproduce.

Distinct runs of equal length form the rows of a byte matrix, whose checksums
are all updated together, one column after the other, and then scattered back to
the places of the runs. Texts are hashed twice, for the counts and for the
weights, instead of storing the buckets of all their words.

Null and empty texts have no runs and weigh 0. Repeated rows are ranked one after
another. Rows without doc_id share their noise and rank last among equal scores.
An empty table gives an empty result; without target texts all words still
have a gain, from the smoothing alone. Only ``doc_id`` and ``text`` are read, so
other columns cannot clash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.hashed_words import PUNCTUATION, text_blocks, word_spans
from shardloom.operators.offsets import global_offsets
from shardloom.session import write_scratch_table

#: Bytes from which a run is checked on its own: such runs are too rare to fill a matrix.
LONG_RUN = 256
#: Documents that one task ranks.
RANKED_TOGETHER = 1 << 14
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """The effect of each byte on a reflected CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def crc32_rows(matrix: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a byte matrix."""
    crc = np.full(len(matrix), 0xFFFFFFFF, dtype=np.uint32)
    for column in np.ascontiguousarray(matrix.T):
        crc = _TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
    return ~crc


def crc32_slices(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start[i]:stop[i]]`` for every i; none of the slices is empty."""
    out, length = np.empty(len(start), dtype=np.uint32), stop - start
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        size = int(length[group[0]])
        if size >= LONG_RUN:
            out[group] = [zlib.crc32(data[a : a + size]) for a in start[group]]
            continue
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, size)[start[group]])
        coded = pa.Array.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(rows)]).dictionary_encode()
        distinct = np.frombuffer(coded.dictionary.buffers()[1], np.uint8, len(coded.dictionary) * size)
        out[group] = crc32_rows(distinct.reshape(-1, size))[coded.indices.to_numpy()]
    return out


def _runs(column: pa.Array, words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: words of each text, and text and bucket of each run of up to ``words`` words."""
    for _, data, edges in text_blocks(column):
        start, stop = word_spans(data, edges, PUNCTUATION)
        length, first = stop - start, np.searchsorted(start, edges)
        text = np.repeat(np.arange(len(edges) - 1), np.diff(first))
        # The words alone, with one space after each.
        joined = np.full(int(length.sum()) + len(length), 0x20, dtype=np.uint8)
        joined[np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)] = _LOWER[data[~PUNCTUATION[data]]]
        stop = np.cumsum(length + 1) - 1
        start, owners, found = stop - length, [], []
        for n in range(1, words + 1):
            whole = np.flatnonzero(text[: max(len(text) - n + 1, 0)] == text[n - 1 :])
            owners.append(text[whole])
            found.append(crc32_slices(joined, start[whole], stop[whole + n - 1]) % buckets)
        yield np.diff(first), np.concatenate(owners), np.concatenate(found).astype(np.int64)


def bucket_counts(texts: DataFrame, words: int, buckets: int) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket; each task sends its sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, bucket in _runs(batch.column("text"), words, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both smoothed shares, rounded down."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, words: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(n, np.bincount(text, minlength=len(n)), np.bincount(text, gains[bucket], len(n)))
                     for n, text, bucket in _runs(batch.column("text"), words, len(gains))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.concatenate(p).astype(np.int64) if p else [], pa.int64())
                                           for p in (list(zip(*parts)) or [()] * 3))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(add_up, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, words: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    towards the texts of ``target``; the others have no rank. The driver holds
    one number for each of the ``buckets``.
    """
    gains = bucket_gains(bucket_counts(docs, words, buckets), bucket_counts(target, words, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = write_scratch_table(weigh(docs, gains, words).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores")
    wanted = percent * scored.where(F.col("n_words") >= least_words).count() // 100
    fits = F.col("n_words") >= least_words
    order = scored.withColumns({"_down": -F.col("score"), "_last": F.col("doc_id").isNull()})
    ranked = global_offsets(order, "_down", [(fits.cast("long"), "_before")], RANKED_TOGETHER, ["_down", "_last", "doc_id"])
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(fits & (F.col("_before") < wanted), F.col("_before") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of ``documents`` towards the words of ``benchmark``, to fill a corpus with text of its kind."""
    docs, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target, percent=10, words=1).select("doc_id", "n_features", "weight", "score", "rank")
