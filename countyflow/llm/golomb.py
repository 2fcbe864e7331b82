"""Golomb-Rice coding of sorted hashes: the gap between neighbours costs a few bits more
than its entropy. Quotients and remainders are kept apart, so numpy codes and decodes whole
arrays at once."""

from __future__ import annotations

import struct

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code ascending unsigned 64-bit values (below 2**63) as bytes."""
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    shift = max(0, int(values[-1]) // len(values)).bit_length()
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(shift, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    head = struct.pack("<IBI", len(values), shift, len(unary))
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def decode(coded: bytes) -> np.ndarray:
    """The values that ``encode`` was given."""
    if not coded:
        return np.zeros(0, np.uint64)
    n, shift, bits = struct.unpack_from("<IBI", coded)
    body = np.frombuffer(coded, np.uint8, offset=9)
    cut = (bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=bits))
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(shift)
    rest = np.unpackbits(body[cut:], count=n * shift).reshape(n, shift)
    for place in range(shift):
        gaps |= rest[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)
