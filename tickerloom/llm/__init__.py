"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text``. The two columns form a composite key, so rows
with a duplicate or null ID are still evaluated individually. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
