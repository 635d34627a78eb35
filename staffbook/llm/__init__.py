"""Operators that prepare web documents as training data for language models."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with their tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
