"""Prepare text for training language models: filter, deduplicate, mix, format and pack it.

Operators take and return DataFrames. Spark handles partitioning and shuffling, and each task
processes Arrow batches with NumPy. ``jobs`` applies the operators to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
