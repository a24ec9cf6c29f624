"""Helpers for working with embedding columns as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, ifnull, lit

_QUANTIZATION_MAX = np.iinfo(np.int16).max


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, finite and non-zero. The result is never null."""
    all_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return ifnull(all_finite & exists(vector_col, lambda value: value != 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert valid vectors to float64 matrix rows, truncated or zero-padded to ``dimensions``."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first so that squaring cannot overflow or underflow the norm."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize_vectors(matrix: np.ndarray) -> list[bytes]:
    """Encode each non-zero row as a scale and int16 values, which is precise enough for ranking."""
    records = np.empty(len(matrix), _quantized_dtype(matrix.shape[1]))
    records["scale"] = np.abs(matrix).max(axis=1, keepdims=True)
    records["steps"] = np.rint(matrix / records["scale"] * _QUANTIZATION_MAX)
    return [record.tobytes() for record in records]


def dequantize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Decode the output of ``quantize_vectors`` into a float64 matrix with one row per vector."""
    records = np.frombuffer(b"".join(vectors.to_pylist()), _quantized_dtype(dimensions))
    return records["steps"] * (records["scale"] / _QUANTIZATION_MAX)


def _quantized_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("scale", "<f8", (1,)), ("steps", "<i2", (dimensions,))])
