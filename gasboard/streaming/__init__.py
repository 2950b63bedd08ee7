"""Streaming jobs that incrementally update tables as responses, runs and readings arrive.

Data can arrive days late and must still be processed, so there are no watermarks. Per-key state
is kept in Spark's state store or in tables. Each micro-batch writes only the keys that changed,
and the small writes are compacted periodically.
"""
