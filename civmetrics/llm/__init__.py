"""Operators that prepare documents, pages and vectors as training data.

Functions that run in Python workers travel by value, so executors need
NumPy and PyArrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
