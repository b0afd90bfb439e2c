"""Structured Streaming jobs over status and message feeds.

Each job reads a folder of Parquet files as a stream, keeps its state in the
query's checkpoint folder and writes through ``foreachBatch`` upserts or the
exactly-once file sink, so a stopped query restarts without loss or double
counting.
"""
