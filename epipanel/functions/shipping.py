"""Ship Python code that runs inside tasks together with the task.

Functions passed to ``applyInPandas`` are pickled by reference to their
module by default, which requires the package to be installed on every
executor. Registering a module here pickles its functions by value, so the
workers need only pandas and numpy.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
