"""Structured Streaming forms of the jobs.

Streams read a folder of Parquet files (or any source with the same
columns), drop redelivered copies, keep state in the checkpointed state
store and write through exactly-once sinks: file sinks for append outputs,
and batch-id-versioned keyed tables for updatable outputs.  Windows and
joins in time keep their records by day instead of a state, so late
records revise their results (``revised``).
"""
