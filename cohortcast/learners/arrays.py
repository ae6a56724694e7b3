"""Conversions between Arrow columns and NumPy arrays, for use in executor tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix of shape ``(list_length, n_rows)``."""
    return np.ascontiguousarray(
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
        .T
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`to_matrix`."""
    list_length, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * list_length, matrix.T.ravel()
    )


def columns_to_numpy(batch: pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in column_names]


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)
