"""NumPy and Arrow helpers that run inside Spark tasks and process the corpus in bounded batches."""

import sys

from pyspark import cloudpickle

# Serialize the helpers with each task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
