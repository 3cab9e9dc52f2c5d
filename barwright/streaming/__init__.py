"""Structured Streaming jobs that incrementally update stored tables.

The feed can correct bars weeks later and late data must not be dropped, so per-bar state cannot
be expired with a watermark. That state is stored in partitioned Parquet tables instead, and each
micro-batch reads only the partitions it needs.
"""
