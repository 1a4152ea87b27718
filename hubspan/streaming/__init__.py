"""Structured Streaming jobs: purchase counts, feed ingestion, pickup tagging and clustering.

Each job reads a file stream, keeps its state in a checkpoint location (so a
restart neither loses nor double-counts rows) and writes to a sink table; sinks
written from ``foreachBatch`` commit one write-once attempt per micro-batch, so a
replayed micro-batch neither adds to nor removes earlier output.
"""
