"""Embeddings as vectors of integers, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest component.  Squares over 2,048 of them still fit 64 bits.
LARGEST = 1 << 26


def integer_vectors(rows: DataFrame, vector_col: str, scale: int, multiple: int = 1) -> DataFrame:
    """The ``rows`` whose vector is complete, with each component x as ``floor(scale * x)``.

    A vector that is null or holds a null, NaN or infinite component drops its row.  Shorter
    vectors are filled with zeros to the longest length, and all to a ``multiple`` of components
    (one multiple at least).  Components beyond ``LARGEST`` count as that.
    """
    vector = F.col(vector_col).cast("array<double>")
    complete = rows.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = complete.agg(F.max(F.size(vector_col))).first()[0] or 1
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    missing = -(-longest // multiple) * multiple - F.size(vector_col)
    return complete.withColumn(vector_col, F.concat(whole, F.array_repeat(F.lit(0), missing)))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1)
