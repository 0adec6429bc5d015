"""Binary classification of large numeric tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from scorewright.errors import UnusableDataError
from scorewright.run import Run

__all__ = ["Run", "UnusableDataError"]

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
