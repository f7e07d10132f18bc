"""Spark jobs that rank regions by their need for energy investment and forecast their demand."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
