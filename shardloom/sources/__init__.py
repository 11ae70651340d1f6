"""Readers and writers: the declared input tables, .npy shard files and
versioned Parquet tables."""
