"""Operators that prepare text for training language models: filter, deduplicate, score and pack.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need the third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
