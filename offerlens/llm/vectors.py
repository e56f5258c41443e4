"""Helpers for cleaning embedding tables and converting them to numpy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnull, when

from offerlens.operators.groups import first_per_key


def prepare_embeddings(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, with a null ``embedding`` if it is all zeros or has a non-finite value.

    Duplicate ids keep the row with the lexicographically smallest valid embedding.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_embedding = when(
        is_finite & exists("embedding", lambda value: value != 0), col("embedding")
    )
    embeddings_with_id = embeddings.filter(col("vec_id").isNotNull())
    cleaned = embeddings_with_id.select(
        col("vec_id").cast("BIGINT"), valid_embedding.alias("embedding"), *extra_cols
    )
    return first_per_key(
        cleaned, ["vec_id"], [isnull("embedding"), "embedding", *extra_cols]
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, even where squaring would overflow or underflow. Zero rows stay zero."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)
