"""Structured Streaming jobs that incrementally update study variables as events arrive.

Clinical records arrive hours to weeks late and the study must not drop any, so no job uses a watermark. Every job
converges to the batch result, regardless of arrival order or restarts. Running aggregates are kept in Spark's
state store, and each micro-batch writes only the rows that it changed.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
