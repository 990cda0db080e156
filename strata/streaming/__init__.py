"""Structured Streaming forms of the incremental loads.

Every stream is checkpointed; sinks written from ``foreachBatch`` are keyed
by the micro-batch id, so a batch replayed after a restart writes nothing
twice.  Jobs run with ``availableNow`` (process what has landed, then stop),
which is how scheduled increments run; the same code runs continuously with
a processing-time trigger.
"""
