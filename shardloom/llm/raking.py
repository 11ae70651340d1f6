"""Mixing a corpus to target shares of tokens by raking.

Tokens are summed per source, language and topic. Iterative proportional
fitting scales those sums until the shares of all three meet their targets. The
scaled sums, over the sums there are, give each document its probability of
being sampled; a hash of its id decides, so repeated runs agree.

Languages and topics without a target share one remainder, as do null ones.
Sources may be many: their factors stay in Spark, and each round brings only a
table of languages by topics to the driver. Combinations that the corpus lacks
stay empty, so targets may be met only nearly. Tokens are those of a byte-level
BPE file, since bytes a token differ by language. Cells whose texts are all empty
weigh one token. Repeated rows are sampled alike.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.token_counts import count_tokens
from shardloom.session import write_scratch_table

REST = "other"
LANGUAGES = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
TOPICS = {"prose": 0.9, "tables": 0.1}
KEEP, SEED = 0.5, 17


def form_topic(text: Column) -> Column:
    """'tables' for texts with many cell borders, else 'prose'; for corpora without a topic column."""
    return F.when(F.regexp_count(text, F.lit(r"\|")) * 50 > F.char_length(text), "tables").otherwise("prose")


def _known(column: Column, targets: Mapping[str, float]) -> Column:
    return F.when(column.isin(*targets), column).otherwise(F.lit(REST))


def _lookup(factors: Mapping[str, float], key: Column) -> Column:
    return F.element_at(F.create_map(*map(F.lit, chain.from_iterable(factors.items()))), key)


def _shares(targets: Mapping[str, float], found: np.ndarray, names: list[str]) -> np.ndarray:
    """Target shares of ``names``; the remainder keeps its natural share of what targets leave free."""
    share = np.array([targets.get(n, 0.0) for n in names])
    if REST in names and REST not in targets:
        share[names.index(REST)] = max(1 - share.sum(), 0.0) or found[names.index(REST)] / found.sum()
    return share / share.sum() if share.sum() else found / found.sum()


def rake(cells: DataFrame, languages: Mapping[str, float], topics: Mapping[str, float], flatten: float = 0.7,
         rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Add ``target``, each cell's share of tokens after raking, to ``source, lang, topic, tokens``.

    A source's target is its natural share to the power ``flatten``, which
    lifts small sources. Ends when all shares are within ``tolerance``.
    """
    sources = cells.groupBy("source").agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("goal"))
    cells = write_scratch_table(
        cells.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"),
        "raking-cells")
    names = [sorted({r[0] for r in cells.select(c).distinct().collect()}) for c in ("lang", "topic")]
    factors = [dict.fromkeys(n, 1.0) for n in names]

    def scaled() -> DataFrame:
        fit = cells.withColumn("_x", F.col("tokens") * _lookup(factors[0], F.col("lang")) * _lookup(factors[1], F.col("topic")))
        sums = fit.groupBy(F.col("source").alias("_s")).agg(F.sum("_x").alias("_sum"))
        return (fit.join(sums, F.col("source").eqNullSafe(F.col("_s")))
                .withColumn("target", F.col("goal") * F.col("_x") / F.col("_sum")).drop("_x", "_s", "_sum"))

    if not names[0]:
        return cells.withColumn("target", F.lit(0.0)).drop("goal")
    natural = None
    for _ in range(rounds):
        table = np.zeros(tuple(map(len, names)))
        for r in scaled().groupBy("lang", "topic").agg(F.sum("target").alias("t"), F.sum("tokens").alias("n")).collect():
            table[names[0].index(r["lang"]), names[1].index(r["topic"])] = r["t"]
        natural = table if natural is None else natural
        table /= table.sum()
        goals = [_shares(t, natural.sum(1 - k), names[k]) for k, t in enumerate((languages, topics))]
        if all(np.abs(table.sum(1 - k) - goals[k]).max() < tolerance for k in (0, 1)):
            break
        scales = [np.ones(len(n)) for n in names]
        for _ in range(50):  # both margins of the small table, before the sources are fitted again
            for k in (0, 1):
                now = (table * np.outer(*scales)).sum(1 - k)
                scales[k] *= np.divide(goals[k], now, out=np.zeros_like(now), where=now > 0)
        for k in (0, 1):
            factors[k] = {n: factors[k][n] * max(float(s), 1e-12) for n, s in zip(names[k], scales[k], strict=True)}
    total = scaled().agg(F.sum("target")).first()[0]
    return scaled().withColumn("target", F.col("target") / F.lit(total)).drop("goal")


def sampling_rate(cells: list[tuple[float, float]], keep: float) -> float:
    """The factor on target over present tokens at which ``keep`` of all tokens is sampled, none more than once."""
    goal, low, high = keep * sum(n for n, _ in cells), 0.0, 1.0
    expected = lambda rate: sum(min(n, rate * t) for n, t in cells)
    while expected(high) < goal * (1 - 1e-9) and high < 1e30:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if expected(middle) < goal else (low, middle)
    return high


def _with_cells(docs: DataFrame, languages: Mapping[str, float], topics: Mapping[str, float], topic: Column | None) -> DataFrame:
    topic = form_topic(F.col("text")) if topic is None else topic
    return docs.withColumns({"mix_lang": _known(F.col("lang"), languages), "mix_topic": _known(topic, topics)})


def _count(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """``doc_id, source, lang, mix_lang, mix_topic, n_tokens`` of every row."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs, path, carried=("source", "lang", "mix_lang", "mix_topic")).drop("n_bytes", "over_limit")


def _draw(docs: DataFrame, counted: DataFrame, languages: Mapping[str, float], topics: Mapping[str, float], keep: float,
          seed: int) -> DataFrame:
    """Add ``probability`` and ``sampled`` to ``docs``, from the tokens of the cells of ``counted``."""
    cells = counted.groupBy("source", F.col("mix_lang").alias("lang"), F.col("mix_topic").alias("topic")).agg(
        F.greatest(F.sum("n_tokens"), F.lit(1)).alias("tokens"))
    raked = write_scratch_table(rake(write_scratch_table(cells, "mixing-cells"), languages, topics), "raked-cells")
    # Cells with like ratios are summed, so that any number of sources gives a few hundred rows.
    ratio = F.round(F.log(F.greatest(F.col("target"), F.lit(1e-300)) / F.col("tokens")) * 20)
    rate = sampling_rate([(float(r["n"]), r["t"]) for r in raked.groupBy(ratio).agg(
        F.sum("tokens").alias("n"), F.sum("target").alias("t")).collect()], keep)
    chances = raked.select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), F.col("topic").alias("_topic"),
                           F.least(F.lit(1.0), F.lit(rate) * F.col("target") / F.col("tokens")).alias("probability"))
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53)))
    return (docs.join(chances, F.col("source").eqNullSafe(F.col("_source")) & (F.col("mix_lang") == F.col("_lang"))
                      & (F.col("mix_topic") == F.col("_topic")), "left")
            .drop("_source", "_lang", "_topic").withColumn("sampled", drawn < F.col("probability")))


def mix(docs: DataFrame, languages: Mapping[str, float] = LANGUAGES, topics: Mapping[str, float] = TOPICS,
        keep: float = KEEP, seed: int = SEED, topic: Column | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id, source, lang`` of every row with ``n_tokens``, its cell, its sampling ``probability`` and whether it is ``sampled``.

    ``keep`` is the share of all tokens to sample. Tokens are counted once, by
    default with the byte-level BPE file below ``$TOKENIZER_DIR``.
    """
    counted = write_scratch_table(_count(_with_cells(docs, languages, topics, topic), tokenizer_path), "counted-documents")
    return _draw(counted, counted, languages, topics, keep, seed)


def sample(docs: DataFrame) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns and no others."""
    packed = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("_document"))
    cells = _with_cells(packed, LANGUAGES, TOPICS, None)
    return _draw(cells, _count(cells, None), LANGUAGES, TOPICS, KEEP, SEED).where("sampled").select("_document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probabilities of every row of ``documents`` for a balanced mix of half the tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix(docs).select("doc_id", "source", "lang", F.col("mix_topic").alias("topic"), "n_tokens", "probability", "sampled")
