import hashlib
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from shardloom.jobs import writers
from shardloom.jobs.stores import StoreView
from shardloom.plans import prepare, restore
from shardloom.plans.tables import PROGRESS_SCHEMA, upsert_progress
from shardloom.sources.versioned import VersionedTable
from tests import brute

SMALL = prepare.PrepareSettings(tokens_per_shard=5000, target_tokens=12001, prefix="hindi_shard")


def _md5(ids):
    return hashlib.md5(",".join(map(str, ids)).encode()).hexdigest()


def test_reshard_and_merge_keep_every_token(spark, sf001, out_dir):
    streams = brute.store_streams(sf001)
    v = StoreView(spark, sf001)
    folder = os.path.join(out_dir, "re")
    rows = restore.reshard(v.positions, v.lengths, v.manifests(), folder, tokens_per_shard=30000).collect()
    for store, ids in streams.items():
        files = sorted(f for f in os.listdir(os.path.join(folder, str(store))) if f.endswith(".npy"))
        assert np.concatenate([np.load(os.path.join(folder, str(store), f)) for f in files]).tolist() == ids
        mine = sorted((r.shard_id, r.ids_md5) for r in rows if r.store_id == store)
        assert mine == [(k, _md5(ids[k * 30000:(k + 1) * 30000])) for k in range(len(mine))]
    merged = os.path.join(out_dir, "merged")
    out = {r.shard_id: r for r in restore.merge(v.positions, v.lengths, merged, tokens_per_shard=30000).collect()}
    whole = [i for s in sorted(streams) for i in streams[s]]
    files = sorted(f for f in os.listdir(merged) if f.endswith(".npy"))
    assert np.concatenate([np.load(os.path.join(merged, f)) for f in files]).tolist() == whole
    assert out[0].first_store_id == min(streams) and out[max(out)].last_store_id == max(streams)


def test_progress_upsert_is_idempotent_and_order_free(spark, sf001, odd, out_dir):
    for folder in (sf001, odd):
        got = writers.progress_upsert(spark, folder)
        ck = brute.load(folder, "checkpoints")
        ck = ck[ck.consumed_train_samples.notna() & (ck.consumed_train_samples >= 0)]
        want = {}
        for r in ck.itertuples():
            k = (r.run_id, brute.key(r.stage_name))
            cand = (r.step, r.consumed_train_samples)
            if k not in want or cand > want[k]:
                want[k] = cand
        assert {(r.run_id, r.stage_name): (r.step, r.consumed_train_samples) for r in got.collect()} == want
    table = VersionedTable(spark, os.path.join(out_dir, "p"), PROGRESS_SCHEMA)
    ck = spark.read.parquet(f"{sf001}/checkpoints.parquet")
    assert upsert_progress(table, ck, load_id=1)
    before = sorted(table.read().collect())
    assert not upsert_progress(table, ck, load_id=1)
    upsert_progress(table, ck.where(F.col("step") < 20), load_id=2)
    assert sorted(table.read().collect()) == before


def test_store_catalog_upsert_keeps_latest(spark, sf001):
    got = {r.store_id: r.written_at for r in writers.store_catalog_upsert(spark, sf001).collect()}
    man = brute.load(sf001, "store_manifests")
    want = man.groupby("store_id").written_at.max()
    assert {k: v.replace(tzinfo=None) for k, v in got.items()} == {
        k: v.tz_convert(None).to_pydatetime() for k, v in want.items()}


def test_npy_source_reads_back_written_stores(spark, sf001, out_dir):
    from shardloom.sources.npy_source import read_npy_store

    streams = brute.store_streams(sf001)
    folder = os.path.join(out_dir, "np")
    v = StoreView(spark, sf001)
    written = {(r.store_id, r.shard_id): r.ids_md5 for r in
               restore.reshard(v.positions, v.lengths, v.manifests(), folder, tokens_per_shard=30000).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = read_npy_store(spark, folder, chunk_size=1000).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.store_id, r.file_name, r.chunk_no)):
        by_file.setdefault((r.store_id, r.file_name), []).extend(r.ids)
        assert r.dtype == "<u4"
    for (store, name), ids in by_file.items():
        k = int(name.split("_")[-1].split(".")[0])
        assert written[(store, k)] == _md5(ids)
    for store, ids in streams.items():
        names = sorted(n for s, n in by_file if s == store)
        assert [i for n in names for i in by_file[(store, n)]] == ids


def test_npy_store_scan_job(spark, sf001):
    rows = writers.npy_store_scan(spark, sf001).collect()
    streams = brute.store_streams(sf001)
    assert {r.store_id for r in rows} == set(streams)
    assert sum(r.n_tokens for r in rows) == sum(len(v) for v in streams.values())


def _stream_of(spark, lengths):
    # Made-up documents of the given lengths (EOS included) with ids 10, 11, ...
    docs = [(d, list(range(10, 9 + n)) + [3]) for d, n in enumerate(lengths)]
    df = spark.createDataFrame(docs, "doc_id long, ids array<int>").withColumn("n_tokens", F.size("ids").cast("long"))
    from shardloom.operators.packing import stream_offsets
    return df.join(stream_offsets(df, "doc_id"), "doc_id")


def test_one_shard_per_document_writer(spark, out_dir):
    stream = _stream_of(spark, [14, 2])
    full = prepare.write_store(stream, os.path.join(out_dir, "full"),
                               prepare.PrepareSettings(tokens_per_shard=4, target_tokens=100))
    ref = prepare.write_store(stream, os.path.join(out_dir, "ref"),
                              prepare.PrepareSettings(tokens_per_shard=4, target_tokens=100, one_shard_per_doc=True))
    assert (full.manifest["num_shards"], ref.manifest["num_shards"]) == (4, 2)


def test_dropping_the_last_batch_can_leave_no_shards(spark, out_dir):
    docs = spark.range(999).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    store = prepare.prepare_store(docs, os.path.join(out_dir, "s"), prepare.PrepareSettings(
        tokens_per_shard=8, target_tokens=80, drop_last_batch=True))
    assert store.manifest["num_shards"] == 0 and store.manifest["total_tokens"] == 0
    kept = prepare.prepare_store(docs, os.path.join(out_dir, "t"), prepare.PrepareSettings(
        tokens_per_shard=8, target_tokens=80))
    assert kept.manifest["num_shards"] == 10


WRITER_SQL = ["build_token_shards", "budget_waves", "shard_write", "shard_manifest", "reshard_store", "merge_stores",
              "progress_upsert", "store_catalog_upsert"]


@pytest.mark.parametrize("name", WRITER_SQL)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_writer_jobs_match_sql(spark, data_dir, folder_name, name):
    from tests.sqlcheck import assert_same
    folder = f"{data_dir}/{folder_name}"
    assert_same(getattr(writers, name)(spark, folder), folder, getattr(writers, name.upper() + "_SQL"))


def test_reading_a_folder_without_shards_is_an_error(spark, out_dir):
    from shardloom.sources.npy_source import read_npy_store

    with pytest.raises(ValueError):
        read_npy_store(spark, os.path.join(out_dir, "nothing-here"))


def test_npy_source_splits_files_into_byte_ranges(spark, out_dir):
    from shardloom.sources.npy_source import register

    folder = os.path.join(out_dir, "ranges", "5")
    os.makedirs(folder)
    arrays = {"s_00000.npy": np.arange(0, 23, dtype="<u4"), "s_00001.npy": np.arange(100, 101, dtype="<u4"),
              "s_00002.npy": np.zeros(0, dtype="<u4")}
    for name, arr in arrays.items():
        np.save(os.path.join(folder, name), arr)
    register(spark)
    df = (spark.read.format("npyshards").option("path", os.path.dirname(folder)).option("chunk_size", "3")
          .option("chunks_per_partition", "2").load())
    assert df.rdd.getNumPartitions() >= 5
    rows = sorted(df.collect(), key=lambda r: (r.file_name, r.chunk_no))
    for name, arr in arrays.items():
        mine = [r for r in rows if r.file_name == name]
        assert [r.chunk_no for r in mine] == list(range(len(mine)))
        assert [i for r in mine for i in r.ids] == arr.tolist()
        assert all(r.store_id == 5 for r in mine)


def test_npy_ids_never_wrap(spark, out_dir):
    from shardloom.sources.npy_source import read_npy_store

    np.save(os.path.join(out_dir, "part_00000.npy"), np.array([5, 2**31], dtype="<u4"))
    with pytest.raises(Exception, match="2\\^31 or more"):
        read_npy_store(spark, out_dir).collect()
