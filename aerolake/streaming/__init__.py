"""Structured Streaming jobs over source files as they arrive.

Each job reads new files under ``<source_root>/<yyyy-MM-dd>/`` with Spark's
file stream source (oldest first by modification time), keeps its progress in
a checkpoint folder, and runs as ``availableNow`` micro-batches: it processes
what has arrived, then stops.  Run it on a schedule, after a gap, or after a
crash: the checkpoint makes every file count exactly once.
"""
