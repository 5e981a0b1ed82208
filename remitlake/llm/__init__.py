"""Operators that prepare a corpus for training language models.

Functions that run inside tasks are pickled by value, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
