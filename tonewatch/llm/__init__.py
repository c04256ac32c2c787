"""Operators that turn crawled pages, documents and chat logs into training data for language models.

Unless documented otherwise, each operator treats null text as empty, processes text without truncation,
returns no rows for empty input, and overwrites any input column that shares a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
