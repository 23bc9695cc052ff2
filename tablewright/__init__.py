"""tablewright: table-preparation and analytics jobs written as Spark DataFrame plans.

The package is organised by role:

* ``sources``   -- loading tables under declared or inferred schemas, parsing JSON documents.
* ``functions`` -- column expressions (event-time parsing, masking, name conversion, card digits).
* ``operators`` -- DataFrame -> DataFrame building blocks (basket analysis, ordered sequences,
  joins and lookups, nested flattening, partition layout, validation, itemset mining).
* ``sinks``     -- publishing to CSV / JSON / Parquet folders, managed and external tables,
  single-partition replacement and restartable incremental appends.
* ``plans``     -- the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the activity, card, purchase and document jobs.

Every operator takes and returns DataFrames and stays lazy; nothing is collected to the driver
except scalars (a row count, a list of batch dates).
"""

__version__ = "0.1.0"
