"""The design matrix, materialized once for all overlapping samples, and its column statistics."""

from __future__ import annotations

import copy
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.learners.sums import split_batches_by_key, to_matrix
from staywise.operators.ranks import exact_quantiles
from staywise.operators.skew import get_hot_key_threshold
from staywise.session import materialize_as_parquet

NUM_FOLDS = 10
# Training sets are identified by their holdout fold. This sentinel matches no fold, so its set contains all rows.
NO_HOLDOUT_FOLD = NUM_FOLDS
# Quantile levels used for tree bin edges and spline knots.
QUANTILE_LEVELS = np.arange(1, 8) / 8
# Approximate (min, max) number of rows per task.
ROWS_PER_TASK = (8_000, 250_000)
# Row groups are not splittable, so keep them small to spread a sample's files evenly across tasks.
ROW_GROUP_BYTES = 2 << 20

_CELL_SAMPLE_IDS_SQL = "CAST(split(cell, '_') AS array<int>)"


class Target(NamedTuple):
    """A column to predict. A target that is also a predictor is excluded from its own model's predictors."""

    name: str
    binary: bool = True


class Sample(NamedTuple):
    """The rows matching the SQL predicate `where`, with the predictors and targets to model on them."""

    predictors: tuple[str, ...]
    targets: tuple[Target, ...]
    where: str = "true"


class FitSpec(NamedTuple):
    """A single model to fit, defined by a sample ID, a target and the holdout fold `left_out`."""

    sample: int
    target: Target
    left_out: int = NO_HOLDOUT_FOLD


class Block(NamedTuple):
    """A batch of rows from one sample and fold: their `ids`, and their values `x` as a column-major matrix."""

    sample: int
    fold: int
    ids: np.ndarray
    x: np.ndarray


class Design:
    """A Parquet-backed design matrix with `id`, `fold` and `x`, an array of the `columns` with predictors first.

    The table is partitioned by `cell`, the list of samples a row belongs to, so each row is stored once and a sample
    reads only its own files. Predictors must have no missing values, nor may a target in any sample that models it.
    `count`, `mean`, `spread`, `low` and `high` are training set statistics, indexed by sample, holdout fold and
    column. `spread` is the population standard deviation, and is exactly 0 for a constant column.

    `x` is also stored as bytes in `packed`, so the learners' repeated scans avoid decoding it element by element.
    """

    def __init__(self, df: DataFrame, id_column: str, samples: Sequence[Sample]):
        self.spark = df.sparkSession
        self.samples = dict(enumerate(samples))
        predictors = dict.fromkeys(
            name for sample in samples for name in sample.predictors
        )
        self.width = len(predictors)
        self.columns = tuple(
            predictors
            | dict.fromkeys(
                target.name for sample in samples for target in sample.targets
            )
        )
        membership_sql = ", ".join(
            f"if({sample.where}, '{sample_id}', NULL)"
            for sample_id, sample in self.samples.items()
        )
        rows_df = df.selectExpr(
            f"bigint(`{id_column}`) AS id",
            f"int(pmod(`{id_column}`, {NUM_FOLDS})) AS fold",
            f"array({', '.join(f'double(`{name}`)' for name in self.columns)}) AS x",
            f"concat_ws('_', {membership_sql}) AS cell",
        ).filter("cell != ''")
        sort_keys = ["cell", "fold", "id"]
        self.n_rows = rows_df.count()
        partitioned_df = rows_df.repartitionByRange(
            self._tasks_for(self.n_rows), *sort_keys
        )
        packed_df = partitioned_df.mapInArrow(
            _pack_batches,
            "id long, fold int, x array<double>, cell string, packed binary",
        )
        options = {"parquet.block.size": ROW_GROUP_BYTES}
        self.table = materialize_as_parquet(
            packed_df.sortWithinPartitions(*sort_keys),
            "design",
            "cell",
            options=options,
        )

        moments = compute_training_moments(self.table).toArrow()
        stats = np.zeros((6, len(samples), NUM_FOLDS + 1, len(self.columns)))
        stats[:, moments["sample"], moments["left_out"], moments["place"]] = (
            moments.columns[3:]
        )
        self.count, (self.mean, self.spread, self.low, self.high) = (
            stats[0, :, :, 0],
            stats[1:5],
        )
        self._other_than_flags = stats[5, :, NO_HOLDOUT_FOLD] > 0
        self._check_values()
        self._quantiles = []
        self._finding_quantiles = threading.Lock()
        self._whole = copy.copy(self)

    @property
    def rows(self) -> DataFrame:
        """`sample`, `id`, `fold` and `x`, with each row repeated for every sample it belongs to."""
        return self._cells.selectExpr(
            f"explode({self._own_samples}) AS sample", "id", "fold", "x"
        )

    @property
    def n_tasks(self) -> int:
        return self._tasks_for(sum(map(self.size, self.samples)))

    def map_blocks(
        self,
        func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
        per_row: bool = False,
    ) -> DataFrame:
        """Like `mapInArrow` over `rows`, but each task passes its rows to `func` as blocks.

        Set `per_row` if `func` emits output per input row. The task then buffers all of its input first, bounded by
        `ROWS_PER_TASK`. A worker that writes while its input is backed up can fill its socket both ways and deadlock.
        """
        sample_ids = list(self.samples)
        packed_df = self._cells.select("cell", "fold", "id", "packed")
        read_input = list if per_row else iter
        return packed_df.mapInArrow(
            lambda batches: func(
                _iter_blocks(read_input(batches), sample_ids, in_order=per_row)
            ),
            schema,
        )

    def only(self, targets: Iterable[tuple[int, str]]) -> Design:
        """Return a copy restricted to the given (sample ID, target name) pairs, sharing the table and statistics."""
        requested, subset = set(targets), copy.copy(self)
        subset.samples = {
            sample_id: sample._replace(targets=selected)
            for sample_id, sample in self.samples.items()
            if (
                selected := tuple(
                    target
                    for target in sample.targets
                    if (sample_id, target.name) in requested
                )
            )
        }
        return subset

    def fits(self, left_out: Sequence[int] = (NO_HOLDOUT_FOLD,)) -> list[FitSpec]:
        sample_targets = [
            (sample_id, target)
            for sample_id, sample in self.samples.items()
            for target in sample.targets
        ]
        return [
            FitSpec(*sample_target, fold)
            for sample_target in sample_targets
            for fold in left_out
        ]

    def size(self, sample: int) -> int:
        return int(self.count[sample, NO_HOLDOUT_FOLD])

    def place(self, target: Target) -> int:
        return self.columns.index(target.name)

    def usable(self, fit: FitSpec) -> np.ndarray:
        """Return a mask of the sample's predictors that vary in the training set, excluding the target itself."""
        sample_predictors = set(self.samples[fit.sample].predictors) - {fit.target.name}
        has_variance = self.spread[fit.sample, fit.left_out, : self.width] > 0
        return has_variance & [
            name in sample_predictors for name in self.columns[: self.width]
        ]

    def filled_folds(self, sample: int) -> np.ndarray:
        return self.count[sample, :NUM_FOLDS] < self.size(sample)

    def quantiles(self) -> np.ndarray:
        """Return per-fold predictor quantiles, indexed by sample, fold, level and predictor. The result is cached.

        Quantiles are exact and take the lower value instead of interpolating. Unlike sketch-based quantiles, they do
        not depend on partitioning, so reruns produce the same trees. Each task sorts as many of a fold's columns at
        a time as fit within its row limit. If even one column is too large, the same values are found by bracketing.
        """
        with self._finding_quantiles:
            if not self._quantiles:
                max_fold_size = (self.count[:, [NO_HOLDOUT_FOLD]] - self.count).max()
                row_limit = min(get_hot_key_threshold(self.spark), max(ROWS_PER_TASK))
                columns_per_task = int(
                    self.width * row_limit // max(max_fold_size, row_limit)
                )
                result = (
                    self._sorted_quantiles(columns_per_task)
                    if columns_per_task
                    else self._bracketed_quantiles()
                )
                self._quantiles.append(result.transpose(0, 1, 3, 2))
        return self._quantiles[0]

    @property
    def _own_samples(self) -> str:
        return f"array_intersect({_CELL_SAMPLE_IDS_SQL}, array({', '.join(map(str, self.samples))}))"

    @property
    def _cells(self) -> DataFrame:
        return self.table.filter(f"size({self._own_samples}) > 0").coalesce(
            self.n_tasks
        )

    def _tasks_for(self, n_rows: int) -> int:
        """Return the task count. Subsets of the table run concurrently, so each gets a proportional share of cores."""
        (min_rows, max_rows), cores = (
            ROWS_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        core_share = math.ceil(cores * n_rows / max(self.n_rows, 1))
        return max(
            math.ceil(n_rows / max_rows), min(cores, core_share, n_rows // min_rows), 1
        )

    def _sorted_quantiles(self, columns_per_task: int) -> np.ndarray:
        """Compute quantiles by sorting, shuffling only per-block value counts. `key` encodes (sample, fold, column)."""
        width = self.width

        def count_values(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            for sample, fold, _, x in blocks:
                values, counts = map(list, zip(*map(np.unique_counts, x.T[:width])))
                keys = (sample * NUM_FOLDS + fold) * width + np.arange(width)
                yield pa.record_batch(
                    {
                        "part": keys // columns_per_task,
                        "key": keys,
                        "values": values,
                        "counts": counts,
                    }
                )

        def compute_quantiles(group: pa.Table) -> pa.Table:
            quantiles_by_key = {}
            for key, batch in split_batches_by_key(
                "key", group.combine_chunks().to_batches()
            ):
                values, counts = (
                    batch[name].flatten().to_numpy() for name in ("values", "counts")
                )
                cum_counts = counts[order := np.argsort(values)].cumsum()
                quantiles_by_key[key] = values[
                    order[
                        np.searchsorted(
                            cum_counts,
                            np.floor((cum_counts[-1] - 1) * QUANTILE_LEVELS),
                            "right",
                        )
                    ]
                ]
            return pa.table(
                {
                    "key": list(quantiles_by_key),
                    "quantiles": list(quantiles_by_key.values()),
                }
            )

        counts_df = self._whole.map_blocks(
            count_values,
            "part long, key long, values array<double>, counts array<long>",
        )
        keys, results = (
            counts_df.groupBy("part")
            .applyInArrow(compute_quantiles, "key long, quantiles array<double>")
            .toArrow()
        )
        quantiles = np.zeros(
            (len(self.count) * NUM_FOLDS * width, len(QUANTILE_LEVELS))
        )
        quantiles[keys.to_numpy()] = np.reshape(
            results.to_pylist(), (len(results), len(QUANTILE_LEVELS))
        )
        return quantiles.reshape(
            len(self.count), NUM_FOLDS, width, len(QUANTILE_LEVELS)
        )

    def _bracketed_quantiles(self) -> np.ndarray:
        """Derive the quantiles of binary columns from their means, and compute the rest in Spark by bracketing."""
        n_zeros = self.count[:, :, None] * (1 - self.mean[:, :, : self.width])
        fold_sizes, n_zeros = (
            np.rint(total[:, [NO_HOLDOUT_FOLD]] - total[:, :NUM_FOLDS])
            for total in (self.count[:, :, None], n_zeros)
        )
        quantiles = (
            np.floor((fold_sizes[..., None] - 1) * QUANTILE_LEVELS)
            >= n_zeros[..., None]
        ).astype(float, order="C")
        if non_binary_indices := ", ".join(
            map(str, np.flatnonzero(self._other_than_flags.any(axis=0)[: self.width]))
        ):
            exploded_df = self._whole.rows.selectExpr(
                "*", f"explode(array({non_binary_indices})) AS place"
            )
            values_df = exploded_df.selectExpr(
                f"(sample * {NUM_FOLDS} + fold) * {self.width} + place AS key",
                "x[place] AS value",
            )
            levels = {
                f"q{i}": level for i, level in enumerate(QUANTILE_LEVELS.tolist())
            }
            keys, *quantile_columns = (
                exact_quantiles(values_df, ["key"], "value", levels, interpolate=False)
                .toArrow()
                .columns
            )
            quantiles[np.unravel_index(keys, n_zeros.shape)] = np.column_stack(
                quantile_columns
            )
        return quantiles

    def _check_values(self) -> None:
        for sample_id, target, _ in self.fits():
            used_indices, means = (
                dict.fromkeys([*range(self.width), self.place(target)]),
                self.mean[sample_id, NO_HOLDOUT_FOLD],
            )
            if incomplete_columns := [
                self.columns[i] for i in used_indices if not np.isfinite(means[i])
            ]:
                raise ValueError(
                    f"cannot fit a model to missing values in {incomplete_columns}"
                )
            if target.binary and self._other_than_flags[sample_id, self.place(target)]:
                raise ValueError(
                    f"{target.name} is modelled as yes/no, but has values other than 0 and 1"
                )


def compute_training_moments(table: DataFrame) -> DataFrame:
    """Compute `n`, `mean`, `spread`, `low`, `high` and `other_than_flags` per `sample`, `left_out` and `place`.

    `left_out` is the holdout fold and `place` the index into `x`. Rows are aggregated once, by cell and fold, then
    pooled per training set without catastrophic cancellation (Chan et al., 1979). A missing value makes the mean NaN.
    """
    fold_stats_df = (
        table.selectExpr("cell", "fold", "posexplode(x) AS (place, value)")
        .fillna(math.nan, "value")
        .groupBy("cell", "fold", "place")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr("bool_or(value != 0 AND value != 1) AS other_than_flags"),
        )
    )
    group_keys = ["sample", "left_out", "place"]
    pooled_sum, pooled_count = (
        F.expr(sql).over(Window.partitionBy(*group_keys))
        for sql in ("sum(n * mean)", "sum(n)")
    )
    return (
        fold_stats_df.selectExpr("*", f"explode({_CELL_SAMPLE_IDS_SQL}) AS sample")
        .selectExpr(
            "*",
            f"explode(array_remove(sequence(0, {NO_HOLDOUT_FOLD}), fold)) AS left_out",
        )
        .withColumn("pooled", pooled_sum / pooled_count)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n"),
            F.max("pooled").alias("mean"),
            F.expr(
                "if(min(low) < max(high), sqrt(sum(n * (variance + pow(mean - pooled, 2))) / sum(n)), 0) AS spread"
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.bool_or("other_than_flags").alias("other_than_flags"),
        )
    )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `x` as the binary column `packed`. Buffers all input first to avoid deadlock (see `Design.map_blocks`)."""
    for batch in list(batches):
        x = to_matrix(batch["x"])
        packed = pa.Array.from_buffers(
            pa.binary(x[0].nbytes), len(x), [None, pa.py_buffer(x.tobytes())]
        )
        yield batch.append_column("packed", packed.cast(pa.binary()))


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], sample_ids: Sequence[int], in_order: bool
) -> Iterator[Block]:
    """Split batches into blocks by sample and fold. With `in_order`, also split by cell to preserve row order."""
    for batch in batches:
        row_bytes = len(batch["packed"][0].as_py())
        packed = batch["packed"].cast(pa.binary(row_bytes))
        x = np.ndarray(
            (len(batch), row_bytes // 8),
            float,
            packed.buffers()[1],
            packed.offset * row_bytes,
        )
        cells, folds, ids = (
            batch["cell"].dictionary_encode(),
            batch["fold"].to_numpy(),
            batch["id"].to_numpy(),
        )
        samples_by_cell = [cell.split("_") for cell in cells.dictionary.to_pylist()]
        block_keys = cells.indices.to_numpy() * NUM_FOLDS + folds if in_order else folds
        for sample in sample_ids:
            in_sample = np.array(
                [str(sample) in cell_samples for cell_samples in samples_by_cell]
            )[cells.indices.to_numpy()]
            for block_key in np.flatnonzero(
                np.bincount(block_keys[in_sample])
            ).tolist():
                row_indices = np.flatnonzero(in_sample & (block_keys == block_key))
                yield Block(
                    sample,
                    block_key % NUM_FOLDS,
                    ids[row_indices],
                    np.asfortranarray(x.take(row_indices, axis=0)),
                )
