"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside Spark's Python workers travel with
the job by value, so the package needs no installation on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
