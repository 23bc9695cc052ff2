"""Structured Streaming jobs.

Each ``start_*`` function starts a streaming query over a folder of arriving Parquet files and
returns the ``StreamingQuery``; progress lives in ``checkpoint``, so starting again with the same
checkpoint resumes after the last committed micro-batch.  Each ``read_*`` function reads the job's
published output as a batch DataFrame.
"""
