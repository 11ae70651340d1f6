"""shardloom: Spark jobs that turn a crawled text corpus into token shards and
shuffled, rank-aligned training batches.

The library is a set of plain ``DataFrame -> DataFrame`` operators
(``shardloom.operators``), readers and writers for the tables and shard files
(``shardloom.sources``), column expressions (``shardloom.functions``), whole
jobs that write stores and plans (``shardloom.plans``), incremental jobs on
Structured Streaming (``shardloom.streaming``) and ready-made jobs over a
folder of tables (``shardloom.jobs``).
"""

from shardloom.session import ensure_worker_code

ensure_worker_code()

__all__ = ["ensure_worker_code"]
