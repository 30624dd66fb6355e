"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and reads only the columns it needs, so extra columns never cause name collisions.
``jobs`` applies the operators to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
