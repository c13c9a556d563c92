"""Operators that prepare a text corpus for training language models.

They operate on a DataFrame of documents with doc_id and text columns. The rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
