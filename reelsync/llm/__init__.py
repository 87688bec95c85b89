"""Operators that turn a raw text corpus into training data: filtering, deduplication, scans, mixing, tokenising."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
