"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies, such as numpy, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
