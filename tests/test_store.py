import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardloom.jobs import stores as jobs
from shardloom.operators import store as store_ops
from shardloom.operators.samples import sample_counts, sample_pieces, sample_windows, assemble_samples
from shardloom.sources.npy import npy_header, parse_npy_header
from tests.sqlcheck import assert_same

CHECKED = ["shard_scan", "shard_offsets", "token_lookup", "token_range", "token_requests_validate",
           "token_frequency", "top_tokens", "heavy_hitter_tokens", "run_capacity", "sample_windows",
           "manifest_parse", "stray_shards", "store_audit", "vocab_range_audit", "eos_audit"]


@pytest.mark.parametrize("name", CHECKED)
def test_store_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["shard_scan", "token_range", "token_lookup", "token_requests_validate",
                                  "manifest_parse", "store_audit", "vocab_range_audit", "eos_audit"])
def test_store_jobs_on_dirty_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def test_npy_header_matches_numpy():
    buf = io.BytesIO()
    np.save(buf, np.arange(8, dtype="<u4"))
    data = buf.getvalue()
    assert len(data) == 160
    assert npy_header(8) == data[:128]
    assert parse_npy_header(data[:128]) == ("<u4", 8, 128)


def _tiny_store(spark):
    # The worked example's three 8-token shards, stored in chunks of 3 ids, with a leftover
    # temporary file and one chunk written twice.
    stream = [10, 11, 12, 3, 3, 20, 21, 22, 23, 24, 25, 3, 30, 31, 3, 40, 41, 42, 43, 44, 3, 50, 51, 52]
    rows = []
    for k in range(3):
        shard = stream[8 * k: 8 * k + 8]
        for c in range(0, 8, 3):
            rows.append((1, f"s_{k:05d}.npy", c // 3, "<u4", shard[c:c + 3]))
    rows.append((1, "s_00001.npy", 0, "<u4", stream[8:11]))
    rows.append((1, "s_00000.npy.tmp", 0, "<u4", [9, 9, 9]))
    raw = spark.createDataFrame(rows, "store_id long, file_name string, chunk_no int, dtype string, ids array<int>")
    sizes = store_ops.chunk_sizes(raw)
    catalog = store_ops.shard_catalog(sizes)
    starts = store_ops.chunk_starts(sizes, catalog)
    positions = store_ops.chunk_positions(store_ops.shard_file_chunks(raw), starts)
    return stream, raw, starts, catalog, positions, store_ops.store_lengths(catalog)


def test_tiny_catalog_and_reads(spark):
    stream, raw, starts, catalog, positions, lengths = _tiny_store(spark)
    assert sorted((r.shard_index, r.start, r.end) for r in catalog.collect()) == [(0, 0, 8), (1, 8, 16), (2, 16, 24)]
    reqs = spark.createDataFrame([(1, 1, 7, None), (2, 1, 8, 1), (3, 1, 23, None), (4, 1, 22, 4), (5, 1, -2, 3),
                                  (6, 1, 24, 2), (7, 2, 0, 1), (8, 1, 5, 0)],
                                 "request_id long, store_id long, start long, length int")
    got = {r.request_id: (r.shard_index, r.local, r.token) for r in store_ops.token_lookup(reqs, raw, starts, lengths).collect()}
    assert got == {1: (0, 7, 22), 2: (1, 0, 23), 3: (2, 7, 52)}
    pieces = store_ops.range_pieces(reqs, raw, starts, lengths).collect()
    reads = {}
    for p in sorted(pieces, key=lambda r: (r.request_id, r.req_offset)):
        reads.setdefault(p.request_id, []).extend(p.piece)
    assert reads[4] == [51, 52, 10, 11]
    assert reads[5] == [51, 52, 10]
    assert reads[6] == [10, 11]
    assert 8 not in reads and 7 not in reads
    bad = {r.request_id: r.reason for r in store_ops.validate_requests(reqs, lengths).collect()}
    assert bad == {5: "negative_start", 6: "beyond_end", 7: "unknown_store", 8: "zero_length"}


def test_tiny_sample_windows(spark):
    stream, raw, starts, catalog, positions, lengths = _tiny_store(spark)
    pairs = spark.createDataFrame([(1, 4), (1, 30)], "store_id long, sequence_length int")
    counts = sample_counts(pairs, lengths)
    samples = assemble_samples(sample_pieces(positions, counts)).collect()
    got = {r.sample_id: list(r.ids) for r in samples if r.sequence_length == 4}
    assert got == {0: [10, 11, 12, 3, 3], 1: [20, 21, 22, 23, 24], 2: [25, 3, 30, 31, 3], 3: [40, 41, 42, 43, 44]}
    assert all(r.sequence_length == 4 for r in samples)
    eos = {r.sample_id: r.n_eos for r in sample_windows(sample_pieces(positions, counts)).collect()}
    assert eos == {0: 2, 1: 0, 2: 2, 3: 0}


def test_range_reads_wrap_several_times(spark):
    stream, raw, starts, catalog, positions, lengths = _tiny_store(spark)
    reqs = spark.createDataFrame([(1, 1, 20, 60)], "request_id long, store_id long, start long, length int")
    row = store_ops.token_range(reqs, raw, starts, lengths).first()
    want = [stream[(20 + i) % 24] for i in range(60)]
    import hashlib
    assert row.ids_md5 == hashlib.md5(",".join(map(str, want)).encode()).hexdigest()
    assert (row.first_token, row.last_token, row.length) == (want[0], want[-1], 60)


def test_manifest_parse_dirty_text(spark):
    from shardloom.operators.audits import current_manifests
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, "/s/1", t0, '{"tokenizer": "x", "vocab_size": 10, "eos_token_id": 3, "total_tokens": 5, '
                        '"num_shards": 1, "tokens_per_shard": 5, "source": "s"}'),
        (1, "/s/1", t1, '{"tokens_per_shard": "5", "num_shards": "2", "total_tokens": 10, "eos_token_id": 3,'
                        ' "vocab_size": 10, "tokenizer": "x", "extra": 1}'),
        (2, "/s/2", t0, '{"tokenizer": "x", "vocab_size": 10, "eos_token'),
        (3, "/s/3", t0, '{"tokenizer": "x", "vocab_size": 10}'),
    ]
    df = spark.createDataFrame(rows, "store_id long, store_path string, written_at timestamp, metadata string")
    got = {r.store_id: r for r in current_manifests(df).collect()}
    assert got[1].valid and got[1].num_shards == 2 and got[1].n_versions == 2 and got[1].source is None
    assert not got[2].valid and got[2].tokenizer is None
    assert not got[3].valid and got[3].vocab_size == 10


def test_store_audit_reports_strays_and_vocabulary(spark, sf001):
    rows = {r.store_id: r for r in jobs.store_audit(spark, sf001).collect()}
    assert all(r.status == "present" for r in rows.values())
    assert sum(r.partial_files for r in rows.values()) >= 1
    runs = {r.run_id: r for r in jobs.vocab_range_audit(spark, sf001).collect()}
    assert any(not r.ok for r in runs.values())


def test_approx_distinct_within_two_percent(spark, sf001):
    exact = {r.store_id: r.d for r in jobs.token_frequency(spark, sf001).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("d")).collect()}
    for r in jobs.approx_distinct_tokens(spark, sf001).collect():
        assert abs(r.distinct_estimate - exact[r.store_id]) <= 0.02 * exact[r.store_id]
