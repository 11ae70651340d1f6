"""Importance resampling against a plain Python version. All texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from shardloom.llm import target_resampling


def runs_of(text, words):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(found), [" ".join(found[i:i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)]


def expected(docs, target, percent, words, buckets, least, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (collections.Counter(bucket(r) for x in texts for r in runs_of(x, words)[1]) for texts in ([x for _, x in docs], target))
    big_s, big_t = s.total(), t.total()
    out = {}
    for i, text in docs:
        n, runs = runs_of(text, words)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in map(bucket, runs))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in out if out[i][0] >= least), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100]):
        out[i][4] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("words,least", [(1, 20), (3, 4)])
def test_draw_equals_a_plain_version(spark, monkeypatch, words, least):
    monkeypatch.setattr(target_resampling, "RANKED_TOGETHER", 16)
    rng = random.Random(1)
    vocabulary = ["The", "of", "Straße", "日本語", "a1", "é" * 200, "x" * 400] + [f"w{i}" for i in range(60)]
    texts = [None, "", " .,!", "one", "one two", "a\x00b-c_d"] + ["same old text " * 9] * 20
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(90))) for _ in range(150)]
    docs, target = list(enumerate(texts)), [None, "w1 w2 w3 w4 the of " * 9]
    got = target_resampling.resample(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"), 30, words, 500, least, 7).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(docs, target, 30, words, 500, least, 7)


def test_checksums_of_slices_of_many_lengths():
    data = np.random.default_rng(0).integers(0, 256, 5000, dtype=np.uint8)
    start = np.arange(700)
    stop = start + 1 + start % 300
    assert target_resampling.crc32_slices(data, start, stop).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, stop)]
    assert len(target_resampling.crc32_slices(data, start[:0], stop[:0])) == 0


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "word " * 30), (None, None), (3, "word " * 30), (3, "word " * 30)], "doc_id long, text string")
    target = spark.createDataFrame([("word",)], "text string")
    assert target_resampling.resample(table.limit(0), target).count() == 0
    got = target_resampling.resample(table, target.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
