"""Make Python functions that run inside Spark tasks independent of how the library is
installed on the executors: their module is pickled by value, not imported there."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
