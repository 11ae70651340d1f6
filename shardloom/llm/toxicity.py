"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only some toxic documents are known; the rest of the corpus is unlabelled, not
clean. A linear model on hashed words is trained with a risk that corrects for
the share of toxic documents hidden among the unlabelled ones, kept from
going below zero so that it cannot overfit the known examples.

Null and empty texts get the score of a text without known words. Repeated rows
score alike. Without toxic examples every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.hashed_words import PUNCTUATION, text_blocks, word_hashes
from shardloom.session import write_scratch_table

BUCKETS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one number per bucket of words, mostly zeros."""

    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of texts: the text of each word, its bucket, and the number of texts."""
    for _, data, edges in text_blocks(column):
        hashes, first = word_hashes(data, edges, PUNCTUATION)
        yield np.repeat(np.arange(len(edges) - 1), np.diff(first)), (hashes % BUCKETS).astype(np.int64), len(edges) - 1


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, bucket, n in _features(batch.column("text")):
            keys = np.unique(text * BUCKETS + bucket)
            found += np.split((keys % BUCKETS).astype(np.int32), np.searchsorted(keys, np.arange(1, n) * BUCKETS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], names=["toxic", "words"])


def fit_weights(x: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
                decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled logistic risk with full-batch Adam.

    ``x`` has a row per document, ``toxic`` is true for the confirmed ones and
    ``prior`` is the share of toxic documents among the others.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    known, other = x[toxic], x[~toxic]
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p_known, p_other = sigmoid(known @ w), sigmoid(other @ w)
        as_toxic = prior * (known.T @ (p_known - 1)) / len(known)
        known_as_clean = prior * (known.T @ p_known) / len(known)
        other_as_clean = other.T @ p_other / len(other)
        clean_risk = (-np.log1p(-np.minimum(p_other, 1 - 1e-7)).mean()
                      + prior * np.log1p(-np.minimum(p_known, 1 - 1e-7)).mean())
        grad = as_toxic + other_as_clean - known_as_clean if clean_risk >= 0 else known_as_clean - other_as_clean
        grad[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        spread = 0.999 * spread + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 12000,
          most_words: int = 1000) -> ToxicityModel:
    """Learn from at most ``positives`` documents labelled toxic and ``unlabelled`` others of ``docs``.

    Both samples are chosen by a hash of doc_id. Words enter the model if their
    share among the toxic documents differs clearly from that among the others.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    share = known.agg(F.avg("_toxic")).first()[0] or 0.0
    order = [F.xxhash64("doc_id", F.lit(7)), F.col("doc_id")]
    toxic = known.where("_toxic = 1").select("doc_id").orderBy(*order).limit(positives).withColumn("toxic", F.lit(True))
    others = (docs.select("doc_id").where("doc_id is not null").orderBy(*order).limit(unlabelled)
              .withColumn("toxic", F.lit(False)))
    chosen = F.broadcast(toxic.unionByName(others))  # at most positives + unlabelled ids
    sample = write_scratch_table(
        docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text")
        .mapInArrow(_buckets, "toxic boolean, words array<int>"), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other or share <= 0:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -30.0)
    p = F.col("in_toxic") / n_toxic
    q = F.col("in_other") / n_other
    pooled = (F.col("in_toxic") + F.col("in_other")) / (n_toxic + n_other)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other)) + F.lit(1e-9)
    telling = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
               .agg(F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_other"))
               .withColumn("z", F.abs(p - q) / spread).where("z > 4 and in_toxic + in_other >= 5")
               .orderBy(F.col("z").desc(), "word").limit(most_words))
    column_of = {r["word"]: i for i, r in enumerate(telling.collect())}
    if not column_of:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    telling_words = F.array(*[F.lit(w) for w in column_of])
    rows = sample.select("toxic", F.array_intersect("words", telling_words).alias("words")).collect()
    x = np.zeros((len(rows), len(column_of)), np.float32)
    for i, row in enumerate(rows):
        x[i, [column_of[w] for w in row["words"]]] = 1
    weights, bias = fit_weights(x, np.array([r["toxic"] for r in rows]), min(share, 0.9))
    dense = np.zeros(BUCKETS, np.float32)
    dense[list(column_of)] = weights
    return ToxicityModel(dense, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row from its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text, bucket, n in _features(batch.column("text")):
                counts = model.weights[bucket] != 0
                keys = np.unique(text[counts] * BUCKETS + bucket[counts])
                sums.append(np.bincount(keys // BUCKETS, model.weights[keys % BUCKETS], n))
            total = np.concatenate(sums) + model.bias if sums else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``documents``; learn from three quarters of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    learn = ~is_held_out(F.col("doc_id"))
    model = train(docs.where(learn), spark.read.parquet(f"{folder}/labels.parquet").where(learn))
    return score(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
