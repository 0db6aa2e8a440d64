"""Operators that prepare text, web pages and vectors for language-model training.

Functions that run in Python workers are pickled by value, so executors do
not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
