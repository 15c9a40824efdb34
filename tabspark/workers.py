"""Make functions that run in Python workers independent of how tabspark is installed.

Functions handed to ``mapInPandas`` or ``applyInPandasWithState`` are pickled
and rebuilt in Python worker processes. By default they are pickled by
reference, which requires the worker to import ``tabspark``. Registering a
module here pickles its functions by value instead, so executors need only
PySpark and the standard scientific stack.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
