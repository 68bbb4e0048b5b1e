"""Operators that turn raw documents into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is always treated as empty.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
