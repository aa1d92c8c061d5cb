"""Spark jobs that manage a content-addressed archive of suspicious files."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors do not need the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
