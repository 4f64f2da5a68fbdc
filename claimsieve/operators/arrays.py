"""Helpers for representing coordinates as Spark array columns and, in tasks, NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def axis_names(k: int, prefix: str = "pc") -> list[str]:
    """Return the column names for ``k`` coordinates."""
    return [f"{prefix}{axis + 1}" for axis in range(k)]


def as_points(
    df: DataFrame, key: str, axes: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select an integer ``id``, a coordinate array ``x`` and any extra SQL expressions."""
    coords_expr = f"CAST(array({', '.join(axes)}) AS array<double>) AS x"
    return df.selectExpr(f"bigint({key}) AS id", coords_expr, *extra_exprs)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, keeping the elements selected by ``mask``."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix[mask])
