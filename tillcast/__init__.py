"""Sales cleaning, daily demand forecasts and anomaly alerts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side code by value so it ships with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
