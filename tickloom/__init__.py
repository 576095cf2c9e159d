"""Spark jobs that ingest raw exchange trade and quote files and compute market analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
