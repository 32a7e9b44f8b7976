"""Prepare a text corpus for language-model training: filtering, deduplication, decontamination and packing.

Each operator selects only the columns it needs, so extra columns never cause name collisions, and returns an empty
DataFrame for empty input. Rows with a null ID are dropped, and null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
