"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize, pack and shard.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
