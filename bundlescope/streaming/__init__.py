"""Structured Streaming jobs over request and archive streams.

Sources are any streaming DataFrames with the table columns (a landing
folder of Parquet files, a Kafka topic decoded to those columns, ...).
Every job keeps its progress and state in a checkpoint folder and writes
each micro-batch into its own ``batch_id`` partition with dynamic overwrite,
so a batch replayed after a restart replaces its own output and nothing is
lost or repeated.
"""
