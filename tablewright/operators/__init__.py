"""DataFrame -> DataFrame operators.  They compose with ``DataFrame.transform`` and never collect rows."""
