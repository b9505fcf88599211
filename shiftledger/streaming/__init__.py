"""Structured Streaming versions of auditing, admission, billing, validation
and order state. The batch operators define what a stream's final result is.

Append-only outputs use Spark's Parquet file sink, whose metadata log makes
each micro-batch visible exactly once across failures and restarts. Keyed
tables that change (a report, a current state) are kept as an append-only
table of versions per key written by ``foreachBatch``; their current content
is the latest version of every key, so replaying a micro-batch is harmless.
"""
