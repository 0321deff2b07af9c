"""Helpers for feature and probability vectors, as Spark arrays and as NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions import sql


def argmax(values: Column | str) -> Column:
    """Return the 0-based index of the largest value. Ties resolve to the first occurrence."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def one_hot(index: Column, size: int) -> Column:
    """Return a one-hot array of length ``size`` with a 1 at ``index``."""
    zero = F.lit(0)
    return F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1)),
        F.array_repeat(zero, size - 1 - index),
    )


def class_name(index: Column, classes: Sequence[str]) -> Column:
    return F.get(F.expr(sql.string_array(classes)), index)


def class_index(name: Column, classes: Sequence[str]) -> Column:
    return (F.array_position(F.expr(sql.string_array(classes)), name) - 1).cast("int")


def iter_row_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over scalar Arrow columns as row tuples. Converting via NumPy is much faster than ``to_pylist``."""
    return zip(*(table[name].to_numpy().tolist() for name in columns), strict=True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix losslessly as a shape header followed by zstd-compressed values."""
    return np.array(matrix.shape, np.int64).tobytes() + pa.compress(
        matrix.tobytes(), "zstd", asbytes=True
    )


def decompress_matrix(buffer: pa.Buffer, dtype: type) -> np.ndarray:
    """Deserialize a matrix of ``dtype`` from the output of ``compress_matrix``."""
    shape = np.frombuffer(buffer, np.int64, 2)
    values = pa.decompress(
        buffer[shape.nbytes :], int(shape.prod()) * np.dtype(dtype).itemsize, "zstd"
    )
    return np.frombuffer(values, dtype).reshape(shape)
