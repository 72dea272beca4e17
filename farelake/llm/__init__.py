"""Operators that turn a table of documents into training data for language models.

Operators read only ``doc_id`` and ``text`` unless documented otherwise. All of them treat null text as empty,
process texts of any length without truncation, and return an empty result for empty input. Other columns
are ignored regardless of their names, and functions that filter documents pass them through unchanged.
IDs may be null or duplicated; each operator documents how it handles such rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
