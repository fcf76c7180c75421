"""Weather, crop and solar analytics on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that functions run in Python workers are serialised with their task and
# the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
