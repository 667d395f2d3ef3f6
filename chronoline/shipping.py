"""Send library code that runs in Python workers along with each task.

Functions handed to ``applyInPandas`` and friends are normally pickled by
reference, which needs the package installed on every executor.  Modules
registered here are pickled by value instead, so a job runs on executors
that only have PySpark, numpy and pandas.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
