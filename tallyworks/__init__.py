"""Spark jobs for text corpora, sampled series and cluster performance measurements."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so the few NumPy helpers that run inside tasks are serialized with their jobs
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
