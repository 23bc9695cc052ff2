"""The named jobs.  Each is a function ``(spark, data_dir) -> DataFrame`` that reads the project tables
from ``data_dir`` and returns its result lazily (publishing jobs return their output read back)."""
