"""Structured Streaming jobs over the reading table and the staged files.

Every job reads its input with a file stream source, keeps running state in
Spark's checkpointed state store, and writes each micro-batch to its sink
with ``foreachBatch`` under a folder named by the batch id, so a replayed
batch overwrites its own output instead of adding to it. Restarting from the
checkpoint therefore neither loses nor repeats rows.
"""
