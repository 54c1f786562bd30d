"""Structured Streaming jobs that keep the marts current as source rows arrive.

Every job reads its source as a stream (rows in arrival order, batches of any
size, late rows included), keeps its progress in a checkpoint folder so a
restart resumes where it stopped, and never drops a row for being late.
Results are committed micro-batch by micro-batch to an append-only change
log (``TableStore``): a batch replayed after a failure finds its commit and is
skipped, so nothing is lost or counted twice.  ``read_*`` functions fold the
log into the current result.
"""
