"""Embeddings as vectors of whole numbers, on which sums and distances are exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components from this size on would overflow the 64-bit distances of a few hundred components.
TOO_LARGE = 1 << 27


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(rows: DataFrame, dims: int, column: str = "embedding") -> DataFrame:
    """The rows whose vector has `dims` components, none of them null, infinite or not a number."""
    vector = F.col(column)
    return rows.where((F.size(vector) == dims) & F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")))


def checked(points: np.ndarray) -> np.ndarray:
    """The points, or an error if one is too large for exact distances."""
    if len(points) and max(points.max(), -points.min()) >= TOO_LARGE:
        raise ValueError(f"a vector has a scaled component of {TOO_LARGE} or more")
    return points
