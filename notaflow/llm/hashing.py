"""Hashes of every window of a byte string at once, from prefix sums.

Each byte maps to a fixed random 64-bit value ``r``; a window's hash is the
sum of ``r * BASE**j`` over its bytes, modulo 2**64, with ``j`` counted from
the window's start. One pass over the bytes gives prefix sums, and any window
then costs one subtraction and one product. Windows with equal bytes have
equal hashes, wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for short texts, built anew for very long ones."""
    table = _powers[base]
    if len(table) >= n:
        return table[:n]
    steps = np.full(max(n, 1 << 16), base, np.uint64)
    steps[0] = 1
    table = np.multiply.accumulate(steps)
    if len(table) <= 1 << 20:
        _powers[base] = table
    return table[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WindowHashes:
    """Hashes of windows of one byte string."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.size = len(codes)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_VALUES[codes] * _power_table(_BASE, self.size), out=self._sums[1:])

    def of_width(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by start; empty when the string is shorter."""
        count = max(0, self.size - width + 1)
        if not count:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[width:] - self._sums[:count]) * _power_table(_INVERSE, count))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the windows [start, end); windows of different lengths are told apart by their length."""
        sums = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, self.size + 1)[starts]
        return mixed(sums + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, in time independent of ``width``.

    Values are cut into blocks of ``width``; a window is the tail of one block
    and the head of the next, whose minima are running minima.
    """
    count = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    heads = np.minimum.accumulate(padded, axis=1).ravel()
    tails = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tails[:count], heads[width - 1 : width - 1 + count])
