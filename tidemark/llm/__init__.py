"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that use them, so executors
# need numpy and pyarrow but no copy of the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
