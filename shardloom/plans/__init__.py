"""Whole jobs that write: shard stores with their manifests, restructured
stores and versioned tables merged by key."""
