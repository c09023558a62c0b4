"""Operators that turn a text corpus into training data for language models.

They read ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. All other columns are
ignored, regardless of name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
