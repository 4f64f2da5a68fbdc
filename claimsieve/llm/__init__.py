"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, mix, tokenize and shard a table of ``doc_id`` and ``text``.
Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
