"""Column expressions: all built from ``pyspark.sql.functions`` so they run inside whole-stage codegen."""
