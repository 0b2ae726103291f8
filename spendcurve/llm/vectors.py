"""Embedding vectors as whole numbers, and as matrices in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, infinite or NaN component; an empty one has none."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def steps(vector: Column, scale: int, limit: int) -> Column:
    """Each component times ``scale``, rounded down, as an array of ints between -limit and limit."""
    return F.transform(vector, lambda x: F.greatest(
        F.least(F.floor(x.cast("double") * scale), F.lit(limit)), F.lit(-limit)
    ).cast("int"))


def matrix(lists: pa.Array, width: int, missing: int = 0) -> np.ndarray:
    """One row for each list; lists shorter than ``width`` are filled up with ``missing``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.full((len(lengths), width), missing, values.dtype)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
