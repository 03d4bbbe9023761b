"""Structured Streaming forms of the jobs.

Each ``start_*`` function builds and starts one streaming query over a
stream of appended Parquet files and returns the ``StreamingQuery``; its
checkpoint makes a stopped query resume without losing or repeating
output. Sinks are either the exactly-once file sink or ``foreachBatch``
writers that overwrite a folder per micro-batch id, so a retried
micro-batch replaces its own output.
"""
