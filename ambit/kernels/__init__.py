"""NumPy kernels that run inside Spark tasks, for the few operations that cannot be expressed in SQL."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
