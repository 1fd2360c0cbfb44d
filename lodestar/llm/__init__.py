"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to a
folder of tables. Nothing else in the package depends on this one.

Functions and classes of this package travel to executors by value, so executors need the
third-party libraries but not the package itself.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
