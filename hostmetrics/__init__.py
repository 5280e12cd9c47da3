"""Server telemetry on Spark: assign alert levels to host samples, publish them as messages, and analyse the results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few numpy functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
