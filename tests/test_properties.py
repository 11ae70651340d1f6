"""Properties that must hold for any input and any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardloom.operators import packing
from shardloom.operators import stages as stage_ops
from shardloom.operators.offsets import global_offsets

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lengths=st.lists(st.integers(0, 30), min_size=1, max_size=40), shard=st.integers(1, 25),
       parts=st.integers(1, 6), bucket=st.integers(1, 9))
def test_shards_tile_a_prefix_of_the_stream(spark, lengths, shard, parts, bucket):
    docs = [(d * 7 + 3, [1000 * d + i for i in range(n)] + [3]) for d, n in enumerate(lengths)]
    df = spark.createDataFrame(docs, "doc_id long, ids array<int>").repartition(parts)
    df = df.withColumn("n_tokens", F.size("ids").cast("long"))
    stream = df.join(global_offsets(df.select("doc_id", "n_tokens"), "doc_id", [("n_tokens", "start")],
                                    rows_per_bucket=bucket).drop("n_tokens"), "doc_id")
    flat = [i for _, ids in sorted(docs) for i in ids]
    k = len(flat) // shard
    pieces = sorted(packing.shard_pieces(stream, shard, k).collect(), key=lambda r: (r.shard_id, r.offset))
    got = [i for p in pieces for i in p.ids]
    assert got == flat[:k * shard]
    for s in range(k):
        mine = [p for p in pieces if p.shard_id == s]
        assert mine[0].offset == 0 and sum(p.n_tokens for p in mine) == shard


@SETTINGS
@given(m=st.integers(0, 60), dp=st.integers(1, 5), mbs=st.integers(1, 4), acc=st.integers(1, 3),
       consumed=st.integers(0, 20))
def test_schedule_ranks_are_equal_and_disjoint(spark, m, dp, mbs, acc, consumed):
    cols = ("run_id long, stage_key string, store_id long, sequence_length int, seed long, N long, M long, "
            "dp int, micro_batch_size int, batch_accumulation_per_replica int, G long, start_step long, "
            "first_position long")
    bounds = spark.createDataFrame([(1, "a", 1, 4, 42, 60, m, dp, mbs, acc, dp * mbs * acc, 1, consumed)], cols)
    rows = stage_ops.schedule(stage_ops.stage_positions(bounds, "hash")).collect()
    per_rank = {}
    for r in rows:
        per_rank.setdefault(r.rank, []).append(r.position)
    sizes = {len(v) for v in per_rank.values()}
    assert len(sizes) <= 1
    positions = [r.position for r in rows]
    assert len(positions) == len(set(positions))
    assert len(rows) == dp * ((m // dp) // mbs) * mbs
    for r in rows:
        assert r.step == 1 + r.micro_batch // acc
