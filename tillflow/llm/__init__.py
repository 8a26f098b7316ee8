"""Operators that preprocess a text corpus for language model training.

Nothing else in tillflow depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need tillflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
