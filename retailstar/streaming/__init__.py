"""Structured Streaming jobs over the landing zone.

Each job reads landed files as a file stream (each file once, oldest
modification first, progress kept in the checkpoint), runs every micro-batch
through the same plans as the batch jobs, and stops when the available files
are processed (``availableNow``), which is how a daily scheduled run uses a
stream. Sinks are ``foreachBatch`` writers that either overwrite their own
``batch=<id>`` folder or publish a merged table version, so a micro-batch
replayed after a failure rewrites the same result instead of adding rows.
"""
