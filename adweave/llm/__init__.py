"""Text corpus preparation for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
