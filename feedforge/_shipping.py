"""Python code that runs inside Spark tasks is shipped with the task.

Executors then need no installed copy of this package: functions from the modules
registered here are pickled by value rather than by import path. A deployment that
installs the package on executors (``--py-files`` or an image) works the same way.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
