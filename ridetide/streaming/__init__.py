"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive weeks late and must not be dropped, so a watermark could never safely evict state
from Spark's state store. Jobs with unbounded state keep it in date-partitioned tables instead, and
each micro-batch reads and rewrites only the affected partitions.
"""
