"""Column expressions built from Spark's own functions, so they stay inside
whole-stage code generation."""

from shardloom.functions.text import (
    EOS_ID,
    VOCAB_SIZE,
    WORD_HASH_BASE,
    WORD_HASH_BUCKETS,
    append_eos,
    blank_text,
    ids_md5,
    word_count,
    word_hash_ids,
)
from shardloom.functions.names import (
    SHARD_FILE_PATTERN,
    is_shard_file,
    shard_file_name,
    shard_number,
    stage_key,
    trimmed,
)

__all__ = [
    "EOS_ID",
    "VOCAB_SIZE",
    "WORD_HASH_BASE",
    "WORD_HASH_BUCKETS",
    "SHARD_FILE_PATTERN",
    "blank_text",
    "ids_md5",
    "is_shard_file",
    "shard_file_name",
    "shard_number",
    "stage_key",
    "trimmed",
    "word_count",
    "word_hash_ids",
]
