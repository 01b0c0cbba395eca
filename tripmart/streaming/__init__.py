"""Structured Streaming jobs: trip and query files processed as they arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: file sinks commit each micro-batch once, and
``foreachBatch`` sinks write each batch to a folder named by its batch id,
so a replayed batch replaces its own output instead of adding to it.
"""
