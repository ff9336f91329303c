"""Structured Streaming jobs over raw extracts that arrive as files.

Each job records its progress in a checkpoint location, so a restart resumes
where it stopped without losing or double-counting rows.  Sinks are either
Spark's exactly-once file sink or a ``foreachBatch`` writer that is idempotent
per micro-batch id (a replayed batch overwrites exactly what it wrote before).
"""
