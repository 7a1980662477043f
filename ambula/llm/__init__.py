"""Operators that prepare a text corpus for training language models.

Inputs are document DataFrames with an integer ``doc_id`` column and a ``text`` column. Other columns are ignored,
regardless of name, unless requested via ``keep``. On a name collision, the output column replaces the kept column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
