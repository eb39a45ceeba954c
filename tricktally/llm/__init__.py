"""Operators that prepare a text corpus for training language models.

A *documents* table has at least the columns ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as an empty string, text is never truncated, and empty input produces empty output.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
