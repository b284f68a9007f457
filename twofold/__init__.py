"""twofold: two-way held-out n-gram probability estimation on Spark."""

import sys

__version__ = "0.1.0"

# Functions of this package that run in Python workers are shipped with the
# tasks, so executors do not need the package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
