"""Ship this package's code to Python workers with the functions that use it.

Python UDFs are pickled on the driver and run in executor Python workers,
which may not have this package installed. Registering the package for
pickling by value sends the code a UDF needs along with it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Pickle functions of this package by value (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["camflow"])
        _done = True
