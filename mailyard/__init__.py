"""Mail-archive warehouse jobs on Spark.

Functions of this package that run inside Spark tasks (Pandas UDFs,
grouped and Arrow map functions) are pickled by value, so executors need
not have the package installed.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
