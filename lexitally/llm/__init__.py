"""Operators that prepare text for training language models. Nothing else in the library imports them.

Operators take DataFrames and input column names. Operators that add columns preserve the existing
ones, but overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
