"""Operators that clean, deduplicate, score, mix, tokenize and shard text for
language-model training. Each module holds one operator and its ready-made job
over a folder of tables; nothing else in shardloom depends on this package."""
