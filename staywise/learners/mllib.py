"""MLlib random forest and elastic net wrappers, for jobs that fit a few models to a single-sample design."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.stats import double_array
from staywise.learners.design import (
    NO_HOLDOUT_FOLD,
    NUM_FOLDS,
    ROWS_PER_TASK,
    Design,
    FitSpec,
)
from staywise.learners.ensemble import Hyperparameters
from staywise.learners.forest import MIN_LEAF_ROWS, SEED, NUM_TREES
from staywise.learners.lasso import PENALTY_GRID, compute_cv_losses
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.reshape import union_all
from staywise.session import cached, run_concurrently, materialize

# Convergence tolerance (relative change in the objective) for the final fit with the selected penalty.
FINAL_TOLERANCE = 1e-10
MAX_ITERATIONS = 1_000


class LassoModel(NamedTuple):
    """A fitted lasso model. `slopes` are per population standard deviation of each predictor."""

    penalty: float
    intercept: float
    slopes: list[float]


def predict_out_of_fold_forests(
    design: Design, tuning: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Return out-of-fold random forest predictions with columns `target`, `id`, `fold`, `observed` and `predicted`.

    `predicted` is null if the other folds are empty. Each tree uses its own bootstrap sample, and each node considers
    a random subset of sqrt(number of predictors) features. The trees are regression trees, so their means are
    probabilities for a binary target.

    MLlib scans the training data several times, so each target's feature vectors are cached for all of its folds. It
    also keeps a copy of them per forest, so fewer forests are trained concurrently as the row count grows.
    """
    params = {
        "numTrees": NUM_TREES,
        "maxDepth": tuning.tree_depth,
        "minInstancesPerNode": MIN_LEAF_ROWS,
        "seed": SEED,
    }
    row_budget = 2 * max(ROWS_PER_TASK) * design.spark.sparkContext.defaultParallelism

    def score_fold(df: DataFrame, fit: FitSpec) -> DataFrame:
        is_holdout = F.col("fold") == fit.left_out
        if design.count[fit.sample, fit.left_out]:
            forest = RandomForestRegressor(
                featureSubsetStrategy="sqrt", bootstrap=True, **params
            )
            scored_df = forest.fit(df.filter(~is_holdout)).transform(
                df.filter(is_holdout)
            )
        else:
            scored_df = df.filter(is_holdout).withColumn(
                "prediction", F.lit(None).cast("double")
            )
        return scored_df.selectExpr(
            "target", "id", "fold", "label AS observed", "prediction AS predicted"
        )

    def score_target(full_fit: FitSpec) -> DataFrame:
        name = full_fit.target.name
        target_idx = design.place(full_fit.target)
        features_sql = ", ".join(
            f"x[{i}]" for i in range(design.width) if i != target_idx
        )
        features = array_to_vector(F.expr(f"array({features_sql})"))
        df = design.rows.withColumns(
            {
                "target": F.lit(name),
                "label": F.col("x")[target_idx],
                "features": features,
            }
        )
        fits = [full_fit._replace(left_out=fold) for fold in range(NUM_FOLDS)]
        concurrency = math.ceil(row_budget / max(design.size(full_fit.sample), 1))
        with cached(df.drop("x")) as vectors_df:
            return union_all(
                run_concurrently(
                    design.spark,
                    lambda fit: score_fold(vectors_df, fit),
                    fits,
                    concurrency,
                )
            )

    return union_all(map(score_target, design.fits()))


def fit_lasso_cv(design: Design) -> LassoModel | None:
    """Fit an L1-penalised logistic regression to the design's single target, or return None if it is constant.

    Selects the penalty with the lowest cross-validated log loss. Folds are stratified: rows are assigned round-robin
    in order of target and id, so no fold is empty and all have the same event rate. MLlib would scan the data dozens
    of times for every fold and candidate, so it is used only for the final fit.
    """
    (fit,) = design.fits()
    target_idx = design.place(fit.target)
    n = design.size(fit.sample)
    mean = design.mean[fit.sample, NO_HOLDOUT_FOLD]
    std = design.spread[fit.sample, NO_HOLDOUT_FOLD]
    if not std[target_idx]:
        return None
    centres = double_array(mean)
    scales = double_array(np.where(std > 0, std, math.inf)[: design.width])
    standardised = F.transform(
        scales, lambda scale, i: (F.col("x")[i] - centres[i]) / scale
    )
    labelled_df = design.rows.select("id", F.col("x")[target_idx].alias("label"), "x")
    ranked_df = (
        SkewAwareWindow.sliced(labelled_df, [], ["label", "id"])
        .sum_before(_rank=F.lit(1))
        .result()
    )
    materialized_df = materialize(ranked_df.drop("id").coalesce(design.n_tasks))
    wide_df = materialized_df.select(
        "_rank", *(F.col("x")[i].alias(name) for i, name in enumerate(design.columns))
    )
    cv_design = Design(
        wide_df, "_rank", [design.samples[fit.sample]._replace(where="true")]
    )
    candidates = (std[target_idx] / math.sqrt(n) * PENALTY_GRID).tolist()
    penalty = candidates[np.argmin(compute_cv_losses(cv_design, candidates))]

    # Disable MLlib's standardisation, which uses the sample rather than the population standard deviation.
    lasso = LogisticRegression(
        family="binomial",
        elasticNetParam=1.0,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    train_df = materialized_df.select(
        "label", array_to_vector(standardised).alias("features")
    )
    model = lasso.setRegParam(penalty).setTol(FINAL_TOLERANCE).fit(train_df)
    return LassoModel(penalty, model.intercept, model.coefficients.toArray().tolist())
