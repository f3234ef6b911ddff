"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lakewarden.llm.tasks import quoted_col


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one valid ``vector`` per non-null ``id``.

    Vectors that are null, all zero, or contain a null or non-finite value are dropped. Duplicate
    ids keep the lexicographically smallest valid vector. Single-precision input stays that way
    for shuffles; tasks upcast it to double, which is lossless.
    """
    vector = quoted_col(vector_col)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    return (
        df.select(quoted_col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Return the number of vectors of each dimension, in ascending order of dimension."""
    return dict(sorted(vectors.groupBy(size("vector")).count().collect()))


def filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.filter(size("vector") == dimension)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimension)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1)
    return max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / row_norms(matrix)[:, None]
