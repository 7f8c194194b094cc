"""Shipping Python task code to executors.

Modules holding pandas UDFs register themselves here so that Spark serializes their functions by
value: a task then needs only pandas, NumPy and the standard library on the executor, not this
package. Installing the package on every executor (or passing it with ``--py-files``) works too.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
