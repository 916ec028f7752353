"""Operators that prepare a text corpus for training a language model.

Nothing else in Castmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need Castmill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
