"""Operators that prepare large text corpora: privacy, quality, deduplication, scoring, mixing.

Each module holds one operator over DataFrames; ``queries.py`` applies them
to stored tables with production parameters.  Functions that run inside
Spark's Python workers are shipped by value, so executors need only the
listed third-party packages, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
