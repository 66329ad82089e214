"""Vectors of an Arrow list column as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def on_grid(column: pa.Array, scale: float, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is finite throughout, and ``floor(scale * entry)`` of these vectors as a matrix of doubles.

    Null vectors and those with null, infinite or NaN entries are left out.  The matrix has ``width`` columns, or as
    many as the longest vector if that is more; shorter vectors end in zeros.
    """
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends) if len(column) else np.zeros(0, np.int64)
    entries = column.values.to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    place = np.arange(max(width, int(sizes.max(initial=0))))
    inside = place < sizes[:, None]
    matrix = np.zeros(inside.shape)
    matrix[inside] = entries[(ends[:-1, None] + place)[inside]]
    good = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(1)
    return np.flatnonzero(good), np.floor(matrix[good] * scale)
