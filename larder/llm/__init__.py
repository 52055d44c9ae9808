"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. It is pickled by value, so executors don't
need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
