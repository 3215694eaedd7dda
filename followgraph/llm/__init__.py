"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* each input row produces one output row, so duplicates are preserved and empty input produces empty output;
* null text is treated as empty, and texts are never truncated;
* ``doc_id`` may be null or non-unique, and other columns do not affect the result;
* input columns are preserved, except that an output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors only need NumPy, PyArrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
