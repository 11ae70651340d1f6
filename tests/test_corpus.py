import pytest
from pyspark.sql import functions as F
from shardloom.operators import corpus as corpus_ops
from shardloom.operators import packing
from shardloom.operators.offsets import global_offsets


def _tiny(spark):
    # The worked example: six documents (one empty), EOS 3.
    docs = [(0, [10, 11, 12]), (1, []), (2, [20, 21, 22, 23, 24, 25]), (3, [30, 31]),
            (4, [40, 41, 42, 43, 44]), (5, [50, 51, 52, 53, 54])]
    df = spark.createDataFrame(docs, "doc_id long, ids array<int>")
    df = df.withColumn("ids", F.concat("ids", F.array(F.lit(3)))).withColumn("n_tokens", F.size("ids").cast("long"))
    return global_offsets(df, "doc_id", [("n_tokens", "start"), (F.lit(1), "ordinal")])


def test_tiny_offsets_and_shards(spark):
    stream = _tiny(spark)
    starts = {r.doc_id: r.start for r in stream.collect()}
    assert starts == {0: 0, 1: 4, 2: 5, 3: 12, 4: 15, 5: 21}
    pieces = packing.shard_pieces(stream, 8, 3).collect()
    shards = {}
    for p in sorted(pieces, key=lambda r: (r.shard_id, r.offset)):
        shards.setdefault(p.shard_id, []).extend(p.ids)
    assert shards == {0: [10, 11, 12, 3, 3, 20, 21, 22], 1: [23, 24, 25, 3, 30, 31, 3, 40],
                      2: [41, 42, 43, 44, 3, 50, 51, 52]}
    assert packing.pack_shards(stream, 8).count() == len(pieces)


@pytest.mark.parametrize("target,shards", [(8, 1), (9, 2), (16, 2), (17, 3), (1000, 3)])
def test_tiny_budget(spark, target, shards):
    row = packing.token_budget(_tiny(spark), 8, target).first()
    assert row.num_shards == shards and row.total_tokens == 8 * shards


def test_budget_rejects_non_positive():
    with pytest.raises(ValueError):
        packing.budget_shards(100, 8, 0)


def test_pack_shards_one_shard_per_document(spark):
    # Two documents of 14 and 2 tokens (EOS included) with S = 4.
    docs = spark.createDataFrame([(0, list(range(10, 23)) + [3]), (1, [30, 3])], "doc_id long, ids array<int>")
    docs = docs.withColumn("n_tokens", F.size("ids").cast("long"))
    stream = docs.join(packing.stream_offsets(docs, "doc_id"), "doc_id")
    full = {r.shard_id for r in packing.pack_shards(stream, 4).collect()}
    single = {r.shard_id for r in packing.pack_shards(stream, 4, one_shard_per_doc=True).collect()}
    assert (full, single) == ({0, 1, 2, 3}, {0, 1})


def test_single_flush_count_long_document(spark):
    # Two documents of 14 and 2 tokens (EOS included) with S = 4.
    df = spark.createDataFrame([(0, 14), (1, 2)], "doc_id long, n_tokens long")
    stream = global_offsets(df, "doc_id", [("n_tokens", "start"), (F.lit(1), "ordinal")])
    row = packing.single_flush_shard_count(stream, 4).first()
    assert (row.full_shards, row.reference_shards, row.lost_shards) == (4, 2, 2)


def test_doc_batches_drop_last(spark):
    corpus = spark.range(999).select(F.col("id").alias("doc_id"))
    assert corpus_ops.doc_batches(corpus, 1000, drop_last=True).count() == 0
    kept = corpus_ops.doc_batches(spark.range(2500).select(F.col("id").alias("doc_id")), 1000, drop_last=True)
    assert kept.count() == 2000 and kept.agg(F.max("batch_id")).first()[0] == 1


def test_word_hash_keeps_other_white_space(spark):
    # Made-up text: no-break space and zero-width joiner stay inside words.
    df = spark.createDataFrame([(1, "a b c‍d\t e\n"), (2, " \t\r\n"), (3, "")], "doc_id long, text string")
    from shardloom.operators.tokenize import tokenize_word_hash
    got = {r.doc_id: r.n_tokens for r in tokenize_word_hash(df).collect()}
    assert got == {1: 3, 2: 0, 3: 0}
