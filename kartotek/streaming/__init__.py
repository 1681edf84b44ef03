"""Structured Streaming versions of the ingest and upkeep jobs.

Every job reads its input as a stream of Parquet files, processes what is
available in micro-batches and can be stopped and restarted from its
checkpoint without losing or repeating output.
"""
