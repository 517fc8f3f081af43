"""Vector and matrix sums over a DataFrame. Tasks compute partial sums from blocks of rows, and Spark merges them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SCHEMA = "key long, gram array<double>"


def array_sum(col_name: str) -> Column:
    """Aggregate equal-length arrays by element-wise sum, keeping the input column name."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(col_name)))).alias(
        col_name
    )


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length arrays as the rows of a matrix, converting nulls to NaN."""
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def unpack_symmetric(triangles: np.ndarray) -> np.ndarray:
    """Rebuild symmetric matrices from upper triangles stored in row-major order along the last axis."""
    size = int((2 * triangles.shape[-1]) ** 0.5)
    indices = np.zeros((size, size), int)
    indices[np.triu_indices(size)] = np.arange(triangles.shape[-1])
    return triangles.take(np.maximum(indices, indices.T), axis=-1)


def split_batches_by_key(
    key_col: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by an integer key column, yielding (key, sub-batch) pairs."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for key in np.unique(keys).tolist():
            yield key, batch if (mask := keys == key).all() else batch.filter(mask)


def compute_gram_matrices(
    df: DataFrame, key_col: str, vector_col: str
) -> dict[int, np.ndarray]:
    """Return the Gram matrix of `vector_col` for each value of `key_col`, which must have low cardinality."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return compute_partial_grams(
            (key, to_matrix(batch[vector_col]))
            for key, batch in split_batches_by_key(key_col, batches)
        )

    return merge_partial_grams(
        df.select(key_col, vector_col).mapInArrow(aggregate_partition, GRAM_SCHEMA)
    )


def compute_partial_grams(
    matrices: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial Gram matrix for each key, as an upper triangle in a `GRAM_SCHEMA` row."""
    grams = {}
    for key, matrix in matrices:
        grams[key] = grams.get(key, 0) + matrix.T @ matrix
    for key, gram in grams.items():
        yield pa.record_batch(
            {"key": [key], "gram": [gram[np.triu_indices(len(gram))]]}
        )


def merge_partial_grams(partials_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum the `compute_partial_grams` output of all tasks into one full Gram matrix per key."""
    keys, grams = partials_df.groupBy("key").agg(array_sum("gram")).toArrow().columns
    return {
        key.as_py(): unpack_symmetric(gram.values.to_numpy())
        for key, gram in zip(keys, grams)
    }
