"""Shipping Python code that runs inside Spark tasks.

Pandas UDFs and ``mapInPandas`` functions defined in this package are pickled by value, so executors
run them without having the package installed.  Modules register themselves on import.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
