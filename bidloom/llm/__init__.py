"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` column and a `text` column. Nothing else in
the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
