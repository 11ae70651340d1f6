"""Shard-store jobs: assemble stores from chunk rows, read them, audit them
against their manifests and the runs that read them, and summarise ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.operators import audits, sketches
from shardloom.operators import store as store_ops
from shardloom.operators.fingerprint import stream_fingerprints, with_first_twin
from shardloom.operators.samples import sample_counts, sample_pieces, sample_windows as windows_of
from shardloom.operators.stages import run_config_problems
from shardloom.session import write_quarantine, write_scratch_table
from shardloom.sources.tables import read_table

VOCAB_SIZE = 64014
TOP_K = 20
HEAVY_PHI = 0.01


class StoreView:
    """The chunks, shard catalog, chunk positions and lengths of every store in a folder.

    Chunk sizes (one small row per chunk) are computed once, on first use,
    and written to the scratch folder: the catalog, the stream placement
    and the store lengths all read that table instead of decoding the id
    arrays again. ``chunks`` replaces the folder's ``shard_chunks`` table, for
    example by the shard files of a written store.
    """

    def __init__(self, spark: SparkSession, folder: str, chunks: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.raw = read_table(spark, folder, "shard_chunks") if chunks is None else chunks
        self._sizes = None

    @property
    def sizes(self) -> DataFrame:
        if self._sizes is None:
            self._sizes = write_scratch_table(store_ops.chunk_sizes(self.raw), "chunk-sizes")
        return self._sizes

    @property
    def catalog(self) -> DataFrame:
        return store_ops.shard_catalog(self.sizes)

    @property
    def lengths(self) -> DataFrame:
        return store_ops.store_lengths(self.catalog)

    @property
    def starts(self) -> DataFrame:
        return store_ops.chunk_starts(self.sizes, self.catalog)

    @property
    def chunks(self) -> DataFrame:
        """Deduplicated shard-file chunks with their ids (one shuffle of the token arrays)."""
        return store_ops.shard_file_chunks(self.raw)

    @property
    def positions(self) -> DataFrame:
        return store_ops.chunk_positions(self.chunks, self.starts)

    def manifests(self) -> DataFrame:
        return audits.current_manifests(read_table(self.spark, self.folder, "store_manifests"))


def shard_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every proper shard file of every store, in shard-number order, with its digest."""
    v = StoreView(spark, folder)
    return store_ops.shard_scan(v.chunks, v.catalog)


def shard_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Shard catalog: each shard's start and end in its store stream."""
    v = StoreView(spark, folder)
    return v.catalog.select("store_id", "shard_index", "file_name", "n_tokens", "start", "end", "store_tokens")


def token_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Single-position reads answered from the stores."""
    v = StoreView(spark, folder)
    return store_ops.token_lookup(read_table(spark, folder, "token_requests"), v.raw, v.starts, v.lengths)


def token_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range reads across shard edges, wrapping at the end of the store."""
    v = StoreView(spark, folder)
    return store_ops.token_range(read_table(spark, folder, "token_requests"), v.raw, v.starts, v.lengths)


def token_requests_validate(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Read requests that cannot be served as asked, with the first reason, written to their own table."""
    v = StoreView(spark, folder)
    bad = store_ops.validate_requests(read_table(spark, folder, "token_requests"), v.lengths)
    return write_quarantine(bad, "requests", quarantine)


def manifest_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's current metadata.json as typed columns."""
    return audits.current_manifests(read_table(spark, folder, "store_manifests"))


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, size, manifest agreement, strays and out-of-vocabulary ids per store."""
    v = StoreView(spark, folder)
    return audits.store_audit(v.raw, v.catalog, v.chunks, v.manifests(), VOCAB_SIZE)


def store_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A short text for each store's tokens, equal only for equal streams, and the first store with the same one.

    Tells whether a copy elsewhere, or one with other shard sizes, is complete.
    """
    v = StoreView(spark, folder)
    return with_first_twin(stream_fingerprints(v.positions, v.lengths))


def stray_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard files beyond the count the store's manifest records."""
    v = StoreView(spark, folder)
    return audits.stray_shards(v.catalog, v.manifests())


def vocab_range_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's vocabulary and EOS against its store's ids and manifest."""
    v = StoreView(spark, folder)
    return audits.vocab_range_audit(read_table(spark, folder, "train_runs"), v.chunks, v.manifests())


def token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every id per store."""
    return audits.token_frequency(StoreView(spark, folder).chunks)


def top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent ids of each store."""
    return audits.top_tokens(token_frequency(spark, folder), TOP_K)


def eos_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each store's separator is the EOS its manifest declares."""
    v = StoreView(spark, folder)
    return audits.eos_audit(audits.token_frequency(v.chunks), v.lengths, v.manifests())


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids per store from a HyperLogLog sketch."""
    v = StoreView(spark, folder)
    return sketches.approx_distinct_tokens(v.chunks, v.lengths)


def heavy_hitter_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ids holding at least 1% of their store."""
    v = StoreView(spark, folder)
    return sketches.heavy_hitters(audits.token_frequency(v.chunks), v.lengths, HEAVY_PHI)


def run_config_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Run configurations no loader could serve, with the first reason, written to their own table."""
    v = StoreView(spark, folder)
    return write_quarantine(run_config_problems(read_table(spark, folder, "train_runs"), v.lengths), "runs",
                            quarantine)


def run_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and tokens each run asks for against what its store holds."""
    v = StoreView(spark, folder)
    runs = read_table(spark, folder, "train_runs")
    g = (F.col("dp").cast("long") * F.col("micro_batch_size") * F.col("batch_accumulation_per_replica")).cast("long")
    r = runs.join(v.lengths, "store_id", "left").select(
        "run_id", g.alias("G"), F.col("sequence_length").cast("long").alias("L"), "train_steps",
        F.coalesce(F.col("T"), F.lit(0)).alias("T"))
    n = F.floor(F.col("T") / (F.col("L") + 1)).cast("long")
    r = r.withColumn("N", F.when(F.col("L") >= 0, n).otherwise(F.lit(0)))
    needed = F.col("G") * F.col("train_steps")
    return r.select(
        "run_id", F.col("G").alias("global_batch"), (F.col("G") * F.col("L")).alias("tokens_per_step"),
        (F.col("G") * F.col("L") * F.col("train_steps")).alias("tokens_requested"),
        needed.alias("samples_needed"), F.col("N").alias("samples_available"),
        F.least(F.col("train_steps"), F.when(F.col("G") > 0, F.floor(F.col("N") / F.col("G")))).cast("long")
        .alias("steps_covered"),
        F.greatest(F.lit(0), needed - F.col("N")).cast("long").alias("shortfall_samples"),
    )


def sample_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Training samples of every (store, sequence length) the runs use."""
    v = StoreView(spark, folder)
    pairs = read_table(spark, folder, "train_runs").select("store_id", "sequence_length").distinct()
    counts = sample_counts(pairs, v.lengths)
    return windows_of(sample_pieces(v.positions, counts))


# Plain-SQL statements of the store results (tests compare the jobs with them).
SHARD_FILES_SQL = """
SELECT store_id, file_name, chunk_no, any_value(ids) AS ids
FROM shard_chunks
WHERE regexp_full_match(file_name, '[A-Za-z0-9_]+_[0-9]+\\.npy')
GROUP BY store_id, file_name, chunk_no
"""

CATALOG_SQL = f"""
WITH f AS (
  SELECT store_id, file_name, sum(len(ids)) AS n_tokens,
         regexp_extract(file_name, '_([0-9]+)\\.npy$', 1)::HUGEINT AS shard_no
  FROM ({SHARD_FILES_SQL}) GROUP BY store_id, file_name
)
SELECT store_id, file_name, shard_no,
       row_number() OVER (PARTITION BY store_id ORDER BY shard_no, file_name) - 1 AS shard_index,
       n_tokens,
       coalesce(sum(n_tokens) OVER (PARTITION BY store_id ORDER BY shard_no, file_name
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
       sum(n_tokens) OVER (PARTITION BY store_id) AS store_tokens
FROM f
"""

# One row per stored token with its stream position.
STORE_TOKENS_SQL = f"""
WITH c AS ({CATALOG_SQL}),
k AS (
  SELECT s.store_id, s.file_name, s.chunk_no, s.ids, c.shard_index, c.start AS shard_start,
         coalesce(sum(len(s.ids)) OVER (PARTITION BY s.store_id, s.file_name ORDER BY s.chunk_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS in_file
  FROM ({SHARD_FILES_SQL}) s JOIN c USING (store_id, file_name)
)
SELECT store_id, file_name, shard_index, shard_start, shard_start + in_file + i - 1 AS pos, ids[i] AS id
FROM k, range(1, len(ids) + 1) AS t(i)
"""

STORE_LENGTHS_SQL = f"SELECT store_id, sum(n_tokens) AS T FROM ({CATALOG_SQL}) GROUP BY store_id"

SHARD_SCAN_SQL = f"""
WITH c AS ({CATALOG_SQL}),
d AS (SELECT store_id, file_name, md5(string_agg(id::VARCHAR, ',' ORDER BY pos)) AS m
      FROM ({STORE_TOKENS_SQL}) GROUP BY store_id, file_name)
SELECT c.store_id, c.file_name, c.shard_no::BIGINT AS shard_no, c.shard_index, c.n_tokens,
       coalesce(d.m, md5('')) AS ids_md5
FROM c LEFT JOIN d USING (store_id, file_name)
"""

SHARD_OFFSETS_SQL = f"""
SELECT store_id, shard_index, file_name, n_tokens, start, start + n_tokens AS "end", store_tokens
FROM ({CATALOG_SQL})
"""

TOKEN_LOOKUP_SQL = f"""
SELECT r.request_id, r.store_id, t.shard_index, t.pos - t.shard_start AS local, t.id::BIGINT AS token
FROM token_requests r JOIN ({STORE_TOKENS_SQL}) t ON t.store_id = r.store_id AND t.pos = r.start
WHERE r.length IS NULL OR r.length = 1
"""

TOKEN_RANGE_SQL = f"""
WITH len AS ({STORE_LENGTHS_SQL}),
r AS (
  SELECT r.request_id, r.store_id, coalesce(r.length, 1) AS length, ((r.start % l.T) + l.T) % l.T AS s0, l.T
  FROM token_requests r JOIN len l USING (store_id)
  WHERE l.T > 0 AND coalesce(r.length, 1) > 0
),
want AS (SELECT request_id, store_id, length, i, (s0 + i) % T AS pos FROM r, range(0, length) AS t(i))
SELECT w.request_id, w.store_id, any_value(w.length)::INTEGER AS length,
       arg_min(t.id, w.i)::BIGINT AS first_token, arg_max(t.id, w.i)::BIGINT AS last_token,
       md5(string_agg(t.id::VARCHAR, ',' ORDER BY w.i)) AS ids_md5
FROM want w JOIN ({STORE_TOKENS_SQL}) t ON t.store_id = w.store_id AND t.pos = w.pos
GROUP BY w.request_id, w.store_id
"""

TOKEN_REQUESTS_VALIDATE_SQL = f"""
SELECT r.request_id, r.store_id,
       CASE WHEN l.T IS NULL THEN 'unknown_store'
            WHEN l.T = 0 THEN 'empty_store'
            WHEN coalesce(r.length, 1) <= 0 THEN 'zero_length'
            WHEN r.start < 0 THEN 'negative_start'
            WHEN r.start >= l.T THEN 'beyond_end' END AS reason
FROM token_requests r LEFT JOIN ({STORE_LENGTHS_SQL}) l USING (store_id)
WHERE l.T IS NULL OR l.T = 0 OR coalesce(r.length, 1) <= 0 OR r.start < 0 OR r.start >= l.T
"""

TOKEN_FREQUENCY_SQL = f"""
SELECT store_id, id::BIGINT AS token_id, count(*) AS n FROM ({STORE_TOKENS_SQL}) GROUP BY 1, 2
"""

TOP_TOKENS_SQL = f"""
SELECT store_id, rank::INTEGER AS rank, token_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, token_id) AS rank
  FROM ({TOKEN_FREQUENCY_SQL})) WHERE rank <= 20
"""

HEAVY_HITTER_TOKENS_SQL = f"""
SELECT f.store_id, f.token_id, f.n::DOUBLE AS est_count
FROM ({TOKEN_FREQUENCY_SQL}) f JOIN ({STORE_LENGTHS_SQL}) l USING (store_id)
WHERE f.n >= 0.01 * l.T
"""

RUN_CAPACITY_SQL = f"""
SELECT r.run_id, g AS global_batch, g * r.sequence_length AS tokens_per_step,
       g * r.sequence_length * r.train_steps AS tokens_requested, g * r.train_steps AS samples_needed,
       n AS samples_available, least(r.train_steps, CASE WHEN g > 0 THEN n // g END) AS steps_covered,
       greatest(0, g * r.train_steps - n) AS shortfall_samples
FROM (SELECT r.*, r.dp::BIGINT * r.micro_batch_size * r.batch_accumulation_per_replica AS g,
             CASE WHEN r.sequence_length >= 0 THEN coalesce(l.T, 0) // (r.sequence_length + 1) ELSE 0 END AS n
      FROM train_runs r LEFT JOIN ({STORE_LENGTHS_SQL}) l USING (store_id)) r
"""

SAMPLE_WINDOWS_SQL = f"""
WITH p AS (SELECT DISTINCT store_id, sequence_length FROM train_runs WHERE sequence_length >= 0),
l AS ({STORE_LENGTHS_SQL}),
t AS ({STORE_TOKENS_SQL})
SELECT t.store_id, p.sequence_length, t.pos // (p.sequence_length + 1) AS sample_id,
       md5(string_agg(t.id::VARCHAR, ',' ORDER BY t.pos)) AS ids_md5,
       count(*) FILTER (WHERE t.id = 3)::INTEGER AS n_eos
FROM t JOIN p USING (store_id) JOIN l USING (store_id)
WHERE t.pos < (l.T // (p.sequence_length + 1)) * (p.sequence_length + 1)
GROUP BY 1, 2, 3
"""


def _number(key: str) -> str:
    v = f"trim(json_extract_string(m, '$.{key}'))"
    return f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,18}}') THEN {v}::BIGINT END AS {key}"


MANIFEST_PARSE_SQL = f"""
WITH latest AS (
  SELECT store_id, arg_max(metadata, written_at) AS metadata, max(written_at) AS written_at, count(*) AS n_versions
  FROM store_manifests GROUP BY store_id
),
p AS (
  SELECT store_id, written_at, n_versions,
         CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata END AS m
  FROM latest
),
v AS (
  SELECT store_id, written_at, n_versions, m IS NOT NULL AS readable,
         json_extract_string(m, '$.tokenizer') AS tokenizer,
         {_number('vocab_size')}, {_number('eos_token_id')}, {_number('total_tokens')},
         {_number('num_shards')}, {_number('tokens_per_shard')},
         json_extract_string(m, '$.source') AS source
  FROM p
)
SELECT store_id, written_at, n_versions,
       coalesce(readable AND tokenizer IS NOT NULL AND vocab_size IS NOT NULL AND eos_token_id IS NOT NULL
                AND total_tokens IS NOT NULL AND num_shards IS NOT NULL AND tokens_per_shard IS NOT NULL, false) AS valid,
       tokenizer, vocab_size, eos_token_id, total_tokens, num_shards, tokens_per_shard, source
FROM v
"""

_VALID_MANIFESTS = f"SELECT * FROM ({MANIFEST_PARSE_SQL}) WHERE valid"

STRAY_SHARDS_SQL = f"""
SELECT c.store_id, c.file_name, c.shard_index, c.n_tokens
FROM ({CATALOG_SQL}) c JOIN ({_VALID_MANIFESTS}) m USING (store_id)
WHERE c.shard_index >= m.num_shards
"""

STORE_AUDIT_SQL = f"""
WITH stores AS (SELECT store_id FROM shard_chunks UNION SELECT store_id FROM store_manifests),
cat AS (SELECT store_id, count(*) AS n_shards, sum(n_tokens) AS n_tokens, sum(128 + 4 * n_tokens) AS n_bytes
        FROM ({CATALOG_SQL}) GROUP BY store_id),
partial AS (SELECT store_id, count(DISTINCT file_name) AS partial_files FROM shard_chunks
            WHERE NOT regexp_full_match(file_name, '[A-Za-z0-9_]+_[0-9]+\\.npy') GROUP BY store_id),
ids AS (SELECT store_id, max(id) AS max_id, count(*) FILTER (WHERE id < 0 OR id >= 64014) AS oov
        FROM ({STORE_TOKENS_SQL}) GROUP BY store_id),
m AS ({_VALID_MANIFESTS}),
stray AS (SELECT store_id, count(*) AS stray FROM ({STRAY_SHARDS_SQL}) GROUP BY store_id)
SELECT s.store_id,
       CASE WHEN cat.n_shards IS NULL THEN 'missing' WHEN cat.n_tokens = 0 THEN 'empty' ELSE 'present' END AS status,
       coalesce(cat.n_shards, 0) AS n_shards, coalesce(cat.n_tokens, 0) AS n_tokens, coalesce(cat.n_bytes, 0) AS n_bytes,
       coalesce(partial.partial_files, 0) AS partial_files, m.store_id IS NOT NULL AS has_manifest,
       CASE WHEN m.store_id IS NOT NULL THEN coalesce(cat.n_shards, 0) = m.num_shards
            AND coalesce(cat.n_tokens, 0) = m.total_tokens END AS counts_agree,
       coalesce(stray.stray, 0) AS stray_shards, ids.max_id::BIGINT AS max_id, coalesce(ids.oov, 0) AS out_of_vocab
FROM stores s LEFT JOIN cat USING (store_id) LEFT JOIN partial USING (store_id) LEFT JOIN m USING (store_id)
LEFT JOIN stray USING (store_id) LEFT JOIN ids USING (store_id)
"""

VOCAB_RANGE_AUDIT_SQL = f"""
WITH t AS ({STORE_TOKENS_SQL}),
m AS ({_VALID_MANIFESTS}),
stats AS (
  SELECT r.run_id, max(t.id) AS max_id, count(t.id) FILTER (WHERE t.id < 0 OR t.id >= r.vocab_size) AS oor
  FROM train_runs r LEFT JOIN t ON t.store_id = r.store_id GROUP BY r.run_id
)
SELECT r.run_id, r.store_id, r.vocab_size, s.max_id::BIGINT AS max_id, coalesce(s.oor, 0) AS out_of_range,
       CASE WHEN m.store_id IS NOT NULL THEN r.eos_token_id = m.eos_token_id END AS eos_matches,
       coalesce(s.oor, 0) = 0 AND coalesce(r.eos_token_id = m.eos_token_id, true) AS ok
FROM train_runs r LEFT JOIN stats s USING (run_id) LEFT JOIN m ON m.store_id = r.store_id
"""

EOS_AUDIT_SQL = f"""
WITH f AS ({TOKEN_FREQUENCY_SQL}),
l AS ({STORE_LENGTHS_SQL}),
m AS ({_VALID_MANIFESTS}),
top AS (SELECT store_id, token_id AS most_frequent_id FROM (
          SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, token_id) AS r FROM f) WHERE r = 1),
e AS (SELECT l.store_id, l.T, coalesce(m.eos_token_id, 3) AS eos_id FROM l LEFT JOIN m USING (store_id))
SELECT e.store_id, e.eos_id, coalesce(f.n, 0) AS eos_count,
       CASE WHEN coalesce(f.n, 0) > 0 THEN e.T / f.n END AS mean_doc_tokens,
       top.most_frequent_id, top.most_frequent_id = e.eos_id AS eos_is_most_frequent
FROM e LEFT JOIN f ON f.store_id = e.store_id AND f.token_id = e.eos_id LEFT JOIN top ON top.store_id = e.store_id
"""
