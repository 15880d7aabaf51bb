"""Structured Streaming forms of the incremental loads.

Every stream reads a landing folder of file deliveries, keeps its progress
in a checkpoint folder (so a restart reads only new files), and runs with
``trigger(availableNow=True)``: it processes everything available, then
stops.  Sinks are either the exactly-once file sink or ``foreachBatch``
writers that overwrite the partition of their batch id, so a replayed batch
replaces its own rows instead of adding them again.
"""
