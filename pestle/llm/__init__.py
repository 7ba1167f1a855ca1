"""Text preprocessing for language model training: scoring, search, deduplication, scrubbing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Null text is treated
as empty, and columns that an operator does not reference never affect its result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task; executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
