"""Time series, reports and models built with PySpark from a compute cluster's resource-usage trace."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's functions by value so that executors can run them without installing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
