"""Measure how well people are served by transit stops, for many study areas at once, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run on executors are serialised with the task.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
