"""64-bit values as compressed bytes, to store and shuffle many of them in one row."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray, sorted_: bool) -> bytes:
    """64-bit values compressed byte plane by byte plane, sorted ones as differences."""
    values = np.diff(values, prepend=values.dtype.type(0)) if sorted_ else values
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, sorted_: bool) -> np.ndarray:
    """The values that ``pack`` was given, as unsigned integers."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view(np.uint64)
    return np.cumsum(values, dtype=np.uint64) if sorted_ else values
