"""Domain-independent distributed operators that Spark does not provide."""

import sys

from pyspark import cloudpickle

# All Python code that runs on executors is in this package. Pickle it by value so that
# executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
