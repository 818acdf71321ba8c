"""Entity resolution on Spark: find, score and cluster records that refer to the same entity."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's UDFs and task functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
