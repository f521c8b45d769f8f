"""Bit-plane and byte-plane compression for blocks of token ids.

Frequent tokens have small ids, so the high bits are mostly zero while the low bits look random.
Transposing the ids into planes lets each plane be compressed with its own statistics.

Plane k of a block holds byte k, or bit k, of every id, counting from the least significant. A bit
plane is packed eight ids to a byte, first id in the lowest bit. Each plane is one Zstandard frame.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES = 1
BYTE_PLANES = 8


def compress_planes(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Split little-endian unsigned ids into planes and compress each plane."""
    planes = np.ascontiguousarray(ids.view(np.uint8).reshape(len(ids), ids.itemsize).T)
    if plane_bits == BIT_PLANES:
        bits = planes[:, None, :] >> np.arange(8, dtype=np.uint8)[:, None] & 1
        planes = np.packbits(bits.reshape(-1, len(ids)), axis=1, bitorder="little")
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(
    frames: Sequence[bytes], plane_bits: int, n_ids: int
) -> np.ndarray:
    """Decompress a block's planes into little-endian uint32 ids. Corrupt frames raise an error."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=n_ids, bitorder="little")
        ids |= plane.astype("<u4") << plane_index * plane_bits
    return ids
