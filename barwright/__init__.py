"""Market analytics, price models and feed processing for daily stock bars on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the numpy helpers used in tasks are serialized with the closure and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
