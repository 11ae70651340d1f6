"""The prefix trie against a plain Python version. All chat turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from shardloom.llm import conversation_trie


def expected(paths):
    """``paths``: conv_id to its list of (role, text)."""
    nodes = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), []).append(conv)
    out = []
    for key, members in nodes.items():
        below = [k for k in nodes if k[:len(key)] == key]
        children = [k for k in below if len(k) == len(key) + 1]
        ends = ",".join(str(c) for c in sorted(members) if len(paths[c]) == len(key))
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        out.append((min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members), len(children),
                    sum(not any(o[:len(k)] == k and len(o) == len(k) + 1 for o in nodes) for k in below), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("ranges", [1, 4, 60])
def test_trie_equals_a_plain_version(spark, ranges):
    rng = random.Random(3)
    said = ["hello", "", "how are you", "größer", "日本"]
    paths = {c: [(rng.choice("ua"), rng.choice(said[:1 + d])) for d in range(rng.randrange(6))] for c in range(-20, 100)}
    paths |= {c: [("u", "hot"), ("a", "same")] for c in range(200, 260)} | {c: [("u", "hot"), ("a", str(c))] for c in range(300, 320)}
    rows = [(c, d if d else None, r or None, t or None, "x") for c, path in paths.items() for d, (r, t) in enumerate(path)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "nobody's", "x")], "conv_id long, turn long, role string, text string, depth string")
    convs = spark.createDataFrame([(c,) for c in paths] * 2, "conv_id long")
    got = conversation_trie.prefix_trie(turns.repartition(5), convs, ranges).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1])) == expected(paths)


def test_no_conversations_and_only_empty_ones(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(turns).count() == 0
    convs = spark.createDataFrame([(5,), (7,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie.prefix_trie(turns, convs).collect()] == expected({5: [], 7: []})


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = conversation_trie.SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000]).tolist()) == list(range(4000))
    assert set(table.find(keys[4000:]).tolist()) == {-1}
