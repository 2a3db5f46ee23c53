"""Preparing text corpora for language-model training: filtering, deduplication, tokenising.

Functions of this package that run inside Spark's Python workers are sent along with their tasks,
so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
