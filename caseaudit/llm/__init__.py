"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
