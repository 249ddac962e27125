"""Models fitted to word counts: similarity, clusters, classifiers, topics and word vectors."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
