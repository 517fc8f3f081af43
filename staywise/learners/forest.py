"""Histogram-based random forests for many models at once. Each aggregation grows all trees by one level.

Each tree is trained on a random half of the folds instead of a bootstrap sample. The trees that exclude a given
fold form a forest trained on the other nine, so a single forest yields out-of-fold predictions for every row.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.learners import row_sets
from staywise.learners.design import (
    NO_HOLDOUT_FOLD,
    NUM_FOLDS,
    QUANTILE_LEVELS,
    Block,
    Design,
    FitSpec,
)

NUM_TREES = 32
MIN_LEAF_ROWS = 5
NUM_BINS = len(QUANTILE_LEVELS) + 1
CANDIDATE_SHARE = 0.25
SEED = 20_240_611
# Bitsets are faster than row-wise processing up to MAX_SETS bitsets per tree (nodes in a level times sums per node)
# and, for prediction, from MIN_BITSET_ROWS rows upward. Neither threshold affects the results.
MAX_SETS = 256
MIN_BITSET_ROWS = 500

_HISTOGRAM_KEYS = ["model", "tree", "node", "predictor"]
_HISTOGRAM_SUM_COLUMNS = [
    f"{name}{last_bin}" for name in ("n", "total") for last_bin in range(NUM_BINS)
]


def assign_tree_folds() -> np.ndarray:
    """Return a mask of each tree's training folds. Trees form complementary pairs, so half exclude any given fold."""
    fold_masks = np.random.default_rng(SEED).permuted(
        np.tile(np.arange(NUM_FOLDS) % 2 == 0, (NUM_TREES // 2, 1)), axis=1
    )
    return np.vstack([fold_masks, ~fold_masks])


def fit_forests(
    design: Design, fits: Sequence[FitSpec], depth: int
) -> list[list[dict] | None]:
    """Return each fit's `predict` arguments, using the trees that exclude its holdout fold, or None if there are none.

    These are regression trees, so for a binary target the leaf mean is a probability. Trees grow to `depth`
    regardless of sample size. Each node samples candidate predictors independently of the data and takes the best
    split among them.
    """
    models = design.fits()
    edges = {sample: _compute_bin_edges(design, sample) for sample in design.samples}
    predictors = np.zeros((len(models), NUM_TREES, 2**depth), np.int32)
    thresholds = np.full(predictors.shape, np.inf)
    sizes, means = np.full((2, len(models), NUM_TREES, 1), np.nan)
    for level in range(depth):
        is_splittable = ~(sizes < 2 * MIN_LEAF_ROWS)
        sizes, means = np.zeros((len(models), NUM_TREES, 2 << level)), means.repeat(
            2, axis=2
        )
        if not is_splittable.any():
            continue
        histograms_df = compute_node_histograms(
            design, edges, predictors, thresholds, is_splittable
        )
        splits = map(np.asarray, find_best_splits(histograms_df).toArrow().columns)
        model, tree, node, n, total, predictor, last_bin, left_n, left_total = splits
        predictors[model, tree, 2**level + node] = predictor
        edges_by_model = np.stack([edges[spec.sample] for spec in models])
        thresholds[model, tree, 2**level + node] = edges_by_model[
            model, tree, last_bin, predictor
        ]
        for child, child_n, child_total in (
            (2 * node, left_n, left_total),
            (2 * node + 1, n - left_n, total - left_total),
        ):
            sizes[model, tree, child], means[model, tree, child] = (
                child_n,
                child_total / np.maximum(child_n, 1),
            )

    is_training_fold = np.insert(assign_tree_folds(), NO_HOLDOUT_FOLD, False, axis=1)
    param_names = ["predictors", "thresholds", "leaves"]
    forests = {
        model: dict(zip(param_names, arrays))
        for model, *arrays in zip(models, predictors, thresholds, means)
    }

    def build_predict_args(fit: FitSpec) -> dict | None:
        trees = forests[fit._replace(left_out=NO_HOLDOUT_FOLD)]
        voters = np.flatnonzero(
            ~is_training_fold[:, fit.left_out] & ~np.isnan(trees["leaves"][:, 0])
        )
        return trees | {"voters": voters} if len(voters) else None

    return list(map(build_predict_args, fits))


def predict(
    x: np.ndarray,
    predictors: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
    voters: np.ndarray,
) -> np.ndarray:
    """Return the mean leaf value over the trees indexed by `voters`. The model arrays have one row per tree."""
    trees, width = voters[:, None], leaves.shape[1]
    if width > MAX_SETS or len(x) < MIN_BITSET_ROWS:
        return leaves[trees, _descend(x, trees, predictors, thresholds, width)].mean(
            axis=0
        )
    cuts, node_cut_indices = np.unique_inverse(
        row_sets.encode_cuts(predictors[voters], thresholds[voters])
    )
    leaf = np.zeros((len(voters), len(x)), np.min_scalar_type(width - 1))
    for node_bitsets in row_sets.node_bitsets_by_level(
        row_sets.left_split_bitsets(x, cuts)[node_cut_indices], len(x)
    )[1:]:
        leaf = 2 * leaf + row_sets.unpack_bitsets(
            np.bitwise_or.reduce(node_bitsets[:, 1::2], axis=1), len(x)
        )
    return leaves.take(trees * width + leaf).mean(axis=0)


def compute_node_histograms(
    design: Design,
    edges: dict[int, np.ndarray],
    predictors: np.ndarray,
    thresholds: np.ndarray,
    is_splittable: np.ndarray,
) -> DataFrame:
    """Return per-task cumulative row counts (`n<bin>`) and target sums (`total<bin>`) for a level's splittable nodes.

    Rows are keyed by `model`, `tree`, `node` (indexed within the level) and candidate `predictor`. A task only
    allocates histograms for the samples in its partition. Targets with small integer values, such as binary flags or
    day counts, are summed using bitsets; all others are summed row by row.
    """
    n_nodes = is_splittable.shape[2]
    tree_folds = assign_tree_folds()
    models = [
        (
            fit.sample,
            design.place(fit.target),
            _sample_candidate_predictors(design, fit, n_nodes),
        )
        for fit in design.fits()
    ]
    partial_trees = list(
        zip(predictors[..., :n_nodes].copy(), thresholds[..., :n_nodes].copy())
    )

    def aggregate_partition(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
        histograms = {}
        get_cuts = functools.cache(lambda sample: _distinct_cuts(edges[sample]))
        for sample, fold, _, x in blocks:
            trees, (cuts, edge_cut_indices), binned = (
                np.flatnonzero(tree_folds[:, fold]),
                get_cuts(sample),
                None,
            )
            left_bitsets = row_sets.left_split_bitsets(x, cuts)
            for model, (model_sample, target_idx, candidates) in enumerate(models):
                if model_sample != sample:
                    continue
                sums = histograms.setdefault(
                    model, np.zeros((2, *candidates.shape, NUM_BINS))
                )
                if (
                    bit_planes := row_sets.to_bit_planes(
                        x[:, target_idx], MAX_SETS // n_nodes - 1
                    )
                ) is not None:
                    node_cut_indices = np.searchsorted(
                        cuts, row_sets.encode_cuts(*partial_trees[model])[trees]
                    )
                    node_bitsets = row_sets.node_bitsets_by_level(
                        left_bitsets[node_cut_indices], len(x)
                    )[-1]
                    candidate_cuts = edge_cut_indices[
                        trees[:, None, None], candidates[trees]
                    ]
                    sums[:, trees] += _histograms_from_bitsets(
                        node_bitsets, left_bitsets, candidate_cuts, bit_planes
                    )
                else:
                    binned = binned or _bin_predictors(x, edges[sample][trees])
                    for tree, bins in zip(trees, binned):
                        node = _descend(x, tree, *partial_trees[model], n_nodes)
                        sums[:, tree] += _histograms_from_rows(
                            bins, node, candidates[tree], x[:, target_idx]
                        )
        for model, sums in histograms.items():
            output_mask = (sums[0, ..., -1] > 0) & is_splittable[model, :, :, None]
            tree, node, _ = np.nonzero(output_mask)
            keys = np.array(
                [np.full(len(tree), model), tree, node, models[model][2][output_mask]],
                np.int32,
            )
            counts, totals = np.ascontiguousarray(sums[:, output_mask].mT)
            yield pa.record_batch(
                [*keys, *counts, *totals], _HISTOGRAM_KEYS + _HISTOGRAM_SUM_COLUMNS
            )

    schema_fields = [f"{name} int" for name in _HISTOGRAM_KEYS] + [
        f"{name} double" for name in _HISTOGRAM_SUM_COLUMNS
    ]
    return design.map_blocks(aggregate_partition, ", ".join(schema_fields))


def find_best_splits(histograms_df: DataFrame) -> DataFrame:
    """Return each node's row count `n`, target sum `total`, and the split that minimises the squared error.

    Rows up to `last_bin` of `predictor` go left. If no split leaves `MIN_LEAF_ROWS` on both sides, all rows go left.
    A single shuffle by node serves both aggregations, since each task has already pre-aggregated its rows.
    """
    n = f"n{NUM_BINS - 1}"
    total = f"total{NUM_BINS - 1}"

    def build_split_expr(last_bin: int) -> str:
        is_valid = (
            f"n{last_bin} >= {MIN_LEAF_ROWS}D AND {n} - n{last_bin} >= {MIN_LEAF_ROWS}D"
        )
        quality = f"pow(total{last_bin}, 2D) / n{last_bin} + pow({total} - total{last_bin}, 2D) / ({n} - n{last_bin})"
        score = f"if({is_valid}, {quality}, -2D)" if last_bin < NUM_BINS - 1 else "-1D"
        return f"({score} AS quality, predictor, {last_bin} AS last_bin, n{last_bin} AS left_n, total{last_bin} AS left_total)"

    best_split = F.expr(
        f"max(greatest({', '.join(map(build_split_expr, range(NUM_BINS)))})) AS best"
    )
    return (
        histograms_df.repartition("model", "tree", "node")
        .groupBy(*_HISTOGRAM_KEYS)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _HISTOGRAM_SUM_COLUMNS))
        .groupBy("model", "tree", "node")
        .agg(F.expr(f"max({n}) AS n"), F.expr(f"max({total}) AS total"), best_split)
        .selectExpr("* EXCEPT (best)", "best.* EXCEPT (quality)")
    )


def _compute_bin_edges(design: Design, sample: int) -> np.ndarray:
    """Return upper edges by tree, bin and predictor. Each tree uses one training fold's quantiles to avoid leakage."""
    eligible = assign_tree_folds() & design.filled_folds(sample)
    edges = design.quantiles()[
        sample,
        (np.random.default_rng(SEED).uniform(1, 2, eligible.shape) * eligible).argmax(
            1
        ),
    ]
    edges = np.insert(edges, NUM_BINS - 1, np.inf, axis=1)
    # A value that spans several quantiles, such as either value of a binary flag, gets its own bin.
    return np.where(
        edges == np.roll(edges, -1, axis=1), np.nextafter(edges, -np.inf), edges
    )


def _distinct_cuts(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cuts of all trees, and each edge's index into them by tree, predictor and bin."""
    return np.unique(
        row_sets.encode_cuts(np.arange(edges.shape[2]), edges).mT, return_inverse=True
    )


def _sample_candidate_predictors(
    design: Design, fit: FitSpec, n_nodes: int
) -> np.ndarray:
    """Sample the column indices of the predictors that each tree may split on at each node of a level."""
    predictor_indices = [
        design.columns.index(name)
        for name in design.samples[fit.sample].predictors
        if name != fit.target.name
    ]
    tiled = np.tile(np.array(predictor_indices, np.int16), (NUM_TREES, n_nodes, 1))
    shuffled = np.random.default_rng([SEED, n_nodes]).permuted(tiled, axis=2)
    return shuffled[:, :, : math.ceil(CANDIDATE_SHARE * len(predictor_indices))]


def _descend(
    x: np.ndarray,
    trees: np.ndarray | int,
    predictors: np.ndarray,
    thresholds: np.ndarray,
    width: int,
) -> np.ndarray:
    """Traverse the trees to the level with `width` nodes and return each row's node index within that level.

    Node 1 is the root, node n has children 2n and 2n + 1, and values above the threshold go to the right child.
    """
    values, rows = x.ravel("F"), np.arange(len(x))
    node = np.ones(np.broadcast(trees, rows).shape, np.intp)
    for _ in range(width.bit_length() - 1):
        split_idx = node + trees * predictors.shape[1]
        node = 2 * node + (
            values.take(predictors.take(split_idx) * np.intp(len(x)) + rows)
            > thresholds.take(split_idx)
        )
    return node - width


def _bin_predictors(x: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """Return each tree's bin indices by predictor and row. Trees with identical edges share one array."""
    columns = np.ascontiguousarray(x[:, : edges.shape[2]].T)
    distinct_edges = {
        tree_edges.tobytes(): tree_edges[:-1, :, None] for tree_edges in edges
    }
    bins = {
        key: (columns > tree_edges).view(np.uint8).sum(0, np.uint8)
        for key, tree_edges in distinct_edges.items()
    }
    return [bins[tree_edges.tobytes()] for tree_edges in edges]


def _histograms_from_rows(
    bins: np.ndarray, node: np.ndarray, candidates: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return cumulative row counts and sums of `y`, each indexed by node, candidate predictor and bin."""
    hist_offsets = NUM_BINS * np.arange(candidates.size).reshape(candidates.shape)
    column_offsets = candidates * np.intp(len(y))
    flat_bins = bins.take(
        column_offsets.take(node, axis=0) + np.arange(len(y))[:, None]
    ) + hist_offsets.take(node, axis=0)
    sums = [
        np.bincount(flat_bins.ravel(), weights, NUM_BINS * hist_offsets.size)
        for weights in (None, y.repeat(hist_offsets.shape[1]))
    ]
    return np.reshape(sums, (2, *hist_offsets.shape, NUM_BINS)).cumsum(axis=-1)


def _histograms_from_bitsets(
    node_bitsets: np.ndarray,
    left_bitsets: np.ndarray,
    candidate_cuts: np.ndarray,
    bit_planes: np.ndarray,
) -> np.ndarray:
    """Compute the same histograms as `_histograms_from_rows` for several trees at once, using bitsets.

    `candidate_cuts` holds indices into `left_bitsets` by tree, node, candidate and bin. Empty bins are forward-filled
    from the previous bin, and the last non-empty bin holds the totals of the whole node.
    """
    left_counts = row_sets.sizes(left_bitsets)[candidate_cuts]
    is_last = left_counts == left_counts[..., -1:]
    cells = np.flatnonzero((np.diff(left_counts, prepend=0) > 0) & ~is_last)
    node = cells // math.prod(candidate_cuts.shape[2:])
    cut = candidate_cuts.take(cells)
    flat_node_bitsets = node_bitsets.reshape(-1, node_bitsets.shape[2])
    sums = np.zeros((2, candidate_cuts.size))
    for chunk in row_sets.chunk_slices(len(cells), node_bitsets.shape[2]):
        intersection = flat_node_bitsets.take(node[chunk], axis=0)
        intersection &= left_bitsets.take(cut[chunk], axis=0)
        sums[:, cells[chunk]] = row_sets.bitset_counts_and_sums(
            intersection, bit_planes
        )
    forward_filled = np.maximum.accumulate(
        sums.reshape(2, *candidate_cuts.shape), axis=-1
    )
    return np.where(
        is_last,
        row_sets.bitset_counts_and_sums(node_bitsets, bit_planes)[..., None, None],
        forward_filled,
    )
