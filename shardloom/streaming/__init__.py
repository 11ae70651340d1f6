"""Incremental jobs on Structured Streaming.

Every job reads a file stream, keeps its own state in a checkpoint location
and writes through ``foreachBatch`` into versioned tables whose commit
records the batch id: a batch replayed after a failure is recognised and
skipped or recomputed to the same result, so stopping and restarting never
repeats or loses data.
"""
