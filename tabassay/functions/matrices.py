"""Conversion between array columns and NumPy matrices, without creating a Python object per row."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tabassay.functions.sql import literal
from tabassay.settings import SEED


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length arrays to a matrix. Null numbers become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(
        np.full(len(values), values.shape[1]), pa.array(values.ravel())
    )


def to_list_array(lengths: np.ndarray, elements: pa.Array) -> pa.Array:
    """Split a flat array of elements into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), elements
    )


def matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], return_type: str, column: str = "features"
) -> Column:
    """Apply a NumPy function to each batch of an array column."""

    def apply(batch: pa.Array) -> pa.Array:
        return to_arrow(func(to_numpy(batch)))

    return arrow_udf(apply, return_type)(column)


def product(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `points @ weights` with bitwise-identical results for identical rows, which BLAS does not guarantee."""
    return np.einsum("ij,jk->ik", points, np.ascontiguousarray(weights))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two small point sets. Fast, and exact up to rounding."""
    x_augmented = np.column_stack([x, np.einsum("ij,ij->i", x, x), np.ones(len(x))])
    sq_distances = x_augmented @ np.vstack(
        [-2 * y.T, np.ones(len(y)), np.einsum("ij,ij->i", y, y)]
    )
    return np.maximum(sq_distances, 0, out=sq_distances)


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as `np.nonzero` for a matrix, several times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def sample_rows(
    df: DataFrame, n_rows: int, sample_size: int, *columns: str
) -> list[np.ndarray]:
    """Sample `sample_size` of the DataFrame's `n_rows` rows, and return one array per requested column.

    Rows are selected by a hash of `row_id`, so the sample does not depend on partitioning. Samples are only used to
    initialise or guide a fit, which then runs over all rows.
    """
    fraction = min(1.0, (1.2 * sample_size + 100) / max(n_rows, 1))
    sample = (
        df.selectExpr(*columns, f"xxhash64(row_id, 'draw', {SEED}) AS _draw")
        .where(f"_draw / pow(2, 64) + 0.5 <= {literal(fraction)}")
        .orderBy("_draw")
        .limit(sample_size)
        .toArrow()
    )
    return [to_numpy(sample[name]) for name in columns]
