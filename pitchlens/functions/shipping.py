"""Ship Python helper code to executors with the task.

The few Arrow-batched Python helpers (CSV body parsing, name
normalisation, streaming state functions) live in modules that are pickled
by value, so executors run them without the package being installed there.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle functions of `module_name` by value when Spark sends them to Python workers."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
