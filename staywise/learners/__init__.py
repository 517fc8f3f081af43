"""Fit hundreds of small models on one large table and estimate treatment effects from them.

An effect grid needs a model per stratum, target, fold and learner, which adds up to thousands of fits. MLlib trains
one model at a time, with dozens of scans each, so it is used only for jobs that need few models (see `mllib`).
Elsewhere, each training step runs as a single aggregation across all fits: tasks emit gradients, Gram matrices or
histograms as rows, and Spark sums them by model. Only coefficients and thresholds are sent back. Predictions are
DataFrame columns, so cross-validation and the targeting step are SQL aggregates. No task has to hold a full stratum,
and the data collected or broadcast scales with the number of models and predictors, not with the row count.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
