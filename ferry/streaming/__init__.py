"""Structured Streaming jobs: file streams read in arrival order, written with
exactly-once sinks or idempotent per-micro-batch writes.

Micro-batch outputs of ``foreachBatch`` jobs are written to
``<root>/<table>/epoch=<id>`` folders in overwrite mode, so a micro-batch that
is replayed after a restart replaces its own output instead of adding to it.
State that a job keeps between micro-batches is written the same way and is
committed by a small marker written last; a replay reads the state committed by
the micro-batches before it.
"""
