"""Operators that turn raw documents into training data for language models.

Nothing else in gridcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need gridcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
