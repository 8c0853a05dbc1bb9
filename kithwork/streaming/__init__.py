"""Streaming jobs that update their results incrementally.

Each job processes the data that has arrived since its last run in micro-batches, updates the tables in its
``output`` directory and returns the current result. Rerunning it with the same ``output``, on a
schedule or after a crash, resumes from its checkpoint with exactly-once semantics. There
are no watermarks, so late data is never dropped.
"""
