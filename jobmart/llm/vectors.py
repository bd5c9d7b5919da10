"""Checks and helpers shared by the vector operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = [chunk.flatten().to_numpy() for chunk in column.chunks]
    return np.concatenate(flat).reshape(len(column), -1)


def in_ranges(df: DataFrame, rows: int, *order: Column | str) -> DataFrame:
    """Split ``df`` into runs of about ``rows`` rows in the given order, numbered in ``part``.

    The order should end in a column that tells rows apart, so that a value that
    many rows share doesn't fill one part. Store the result before using it twice.
    """
    parts = max(1, math.ceil(df.count() / rows))
    return df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
