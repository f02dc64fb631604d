"""Operators that prepare text, vectors and conversations for training language models."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in Python workers travel with the job: executors need not have this package installed.
register_pickle_by_value(sys.modules[__name__])
