"""Structured Streaming jobs that keep the cube and its answers current.

All three jobs use `foreachBatch` with idempotent writes keyed by the micro-batch id,
and the streaming checkpoint records which input has been committed. A restart
replays at most the last uncommitted micro-batch, whose writes simply replace what a
stopped attempt may have left, so rows are neither lost nor counted twice.
"""
