"""The whole way from a corpus to shard files and on to a trainer's batches."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from shardloom.jobs import serving
from shardloom.plans import prepare

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def stored_ids(folder):
    return np.concatenate([np.load(os.path.join(folder, f)) for f in sorted(os.listdir(folder)) if f.endswith(".npy")]).tolist()


def test_serving_needs_shard_files(spark, out_dir):
    np.save(os.path.join(out_dir, "not-a-shard.npy"), np.zeros(9, "<u4"))
    with pytest.raises(ValueError, match="no shard files"):
        serving.serve_store(spark, out_dir)


@pytest.mark.parametrize("file,eos", [("byte_bpe_50k.json", 50256), ("piece_bpe_32k.model", 2)])
def test_shards_equal_direct_library_calls(spark, out_dir, file, eos):
    from shardloom.operators import tokenize

    texts = ["", "plain words", "it spells <|endoftext|> and </s>", "größer  日本\n", *(f"text number {i} " * (i % 7) for i in range(40))]
    settings = prepare.PrepareSettings(tokens_per_shard=64, target_tokens=256).with_tokenizer(os.path.join(TOKENIZERS, file))
    model = tokenize._load(settings.subword)
    ids = [[*tokenize._encode(settings.subword, model, [t])[0], eos] for t in texts]
    assert all(x.count(eos) == 1 for x in ids)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    prepare.prepare_store(docs, os.path.join(out_dir, "one"), settings)
    prepare.prepare_store_in_waves(docs, os.path.join(out_dir, "waves"), settings)
    want = [i for x in ids for i in x][:256]
    assert stored_ids(os.path.join(out_dir, "one")) == stored_ids(os.path.join(out_dir, "waves")) == want


def test_filters_leave_other_files_unopened(spark, out_dir):
    from shardloom.sources.npy_source import read_npy_store

    for store in (1, 2):
        os.makedirs(os.path.join(out_dir, str(store)))
        np.save(os.path.join(out_dir, str(store), "s_00000.npy"), np.arange(5, dtype="<u4") + store)
    with open(os.path.join(out_dir, "2", "s_00001.npy"), "wb") as broken:
        broken.write(b"no header " * 30)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        read = read_npy_store(spark, out_dir)
        assert [r["ids"] for r in read.where("store_id = 1").collect()] == [[1, 2, 3, 4, 5]]
        assert [r["ids"] for r in read.where(F.col("file_name").isin("s_00000.npy")).orderBy("store_id").collect()][1] == [2, 3, 4, 5, 6]
        with pytest.raises(Exception):
            read.where("store_id = 2").collect()
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
