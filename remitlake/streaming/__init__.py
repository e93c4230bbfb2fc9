"""Structured Streaming jobs built from the batch operators.

Every job reads a file source with a declared schema and keeps its progress in a checkpoint. Sinks
are written from `foreachBatch` into `batch_id=<n>` folders or by dynamic partition overwrite, so a
micro-batch replayed after a failure replaces its own output instead of adding to it.
"""
