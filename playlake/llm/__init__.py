"""Corpus preparation for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer `doc_id` column and a `text` column. Other columns are ignored,
regardless of name. Operators that evaluate each text independently return a result for every row. Those that
compare or position documents first deduplicate the input with `documents.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
