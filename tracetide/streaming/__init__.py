"""Structured Streaming jobs that incrementally update stored tables as records arrive.

Records can arrive days late and must still be counted, so a watermark could never safely evict state. Jobs with
inherently small state (one row per tick or per file) use Spark's state store. Jobs whose state grows with the
trace keep it in their stored table, and each micro-batch looks up and writes only the rows that it changes.
"""
