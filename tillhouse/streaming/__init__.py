"""Structured Streaming jobs that keep the ``live`` layer up to date.

Each job takes streaming DataFrames and returns the started query. None sets a watermark, because
late rows must never be dropped. Unbounded state is kept in partitioned tables instead of the state
store, and every micro-batch is idempotent, so it can be replayed safely.
"""
