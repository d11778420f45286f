"""Operators that turn a raw corpus into training data for language models.

Each module defines one operator, which takes and returns DataFrames. ``queries`` applies them to the standard
tables. The rest of ``greengold`` does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
