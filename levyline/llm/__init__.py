"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with `doc_id` (bigint) and `text` columns, and read no
other column unless documented. Input columns therefore never collide with result columns.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
