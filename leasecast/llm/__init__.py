"""Prepare a text corpus for training language models: filter, deduplicate and tokenize it.

Each operator takes a DataFrame and returns all of its rows, including duplicates, with result
columns added. Other columns pass through unless a result column of the same name overwrites them.
``jobs`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
