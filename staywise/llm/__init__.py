"""Text corpus preparation for language model training: filtering, deduplication, counting, mixing and archiving.

The operators take a DataFrame with `doc_id` and `text` columns and, unless documented otherwise, follow these rules:

- Each input row is returned once, with all its columns plus the operator's output columns. An input column with
  the same name as an output column is overwritten; no other names can collide. Empty input gives an empty result.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Rows with the same `doc_id` and `text` get the same output values. Rows with a null `doc_id` are never dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
