"""Vectors in tables: which are usable, and how to hand them to numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors with at least one component other than zero and none
    that is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_rows(df: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """``id`` (long), ``vector`` and the other columns of rows with a key and a usable vector."""
    return df.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), *others)


def matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length: their row numbers and a matrix in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(vectors.offsets.to_numpy())
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, values[starts[rows][:, None] + np.arange(n)]


def runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows that are equal in all columns."""
    n = len(columns[0])
    if not n:
        return
    new = np.zeros(n, bool)
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    cuts = [0, *np.flatnonzero(new).tolist(), n]
    yield from zip(cuts, cuts[1:])
