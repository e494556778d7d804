"""Numpy arrays in binary columns, small enough to shuffle by the million."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(values: np.ndarray, width: int | None = None) -> bytes:
    """Compressed bytes of a flat array; of wider integers only the ``width`` low bytes.

    Bytes of equal rank lie together, so that the empty ones cost nothing.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)[:, :width]
    return zstandard.ZstdCompressor(level=1).compress(planes.T.tobytes())


def unpacked(data: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    """The array that ``packed`` was given, without the bytes it left out."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    planes = planes.reshape(width or size, -1)
    values = np.zeros((planes.shape[1], size), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view(dtype).ravel()
