"""Elias-Fano coding of sorted integers, with search in the coded form."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe: int) -> dict[str, bytes]:
    """Code distinct sorted 64-bit integers below ``universe``.

    Low bits are packed side by side. The high part of value ``i`` sets bit ``high + i`` of a bit
    array, so each zero ends the values with one high part. About ``2 + log2(universe / n)`` bits a
    value.
    """
    n = len(values)
    width = min(56, max(0, (universe // max(n, 1)).bit_length() - 1))
    packed = []
    for start in range(0, n, 1 << 16):  # slices end on whole bytes
        part = np.ascontiguousarray(values[start : start + (1 << 16)]).view(np.uint8).reshape(-1, 8)
        part = np.unpackbits(part, axis=1, bitorder="little")[:, :width]
        packed.append(np.packbits(part.ravel(), bitorder="little"))
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bits = np.zeros(((universe >> width) + n + 1 + 63) // 64 * 64, np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = np.cumsum(np.bitwise_count(~high), dtype=np.int64)
    return {
        "width": np.int64(width).tobytes(),
        "low": b"".join([x.tobytes() for x in packed] + [bytes(8)]),
        "high": high.tobytes(),
        "zeros": np.concatenate([[0], zeros[:-1]]).tobytes(),
    }


class EliasFano:
    """Reads the parts where they lie, such as in a mapped file."""

    def __init__(self, parts: dict[str, memoryview]):
        self.width = int(np.frombuffer(parts["width"], np.int64)[0])
        low = np.frombuffer(parts["low"], np.uint8)
        self.low = np.ndarray((len(low) - 7,), np.uint64, low, 0, (1,))  # eight bytes from each byte on
        self.high, self.zeros = np.frombuffer(parts["high"], np.uint64), np.frombuffer(parts["zeros"], np.int64)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.width
        return (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """The place of the given zeros, counted from 0."""
        word = np.searchsorted(self.zeros, number, side="right") - 1
        rest, bits, place = number - self.zeros[word], ~self.high[word], word * 64
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = rest >= below
            rest -= below * skip
            bits >>= np.uint64(step) * skip
            place += step * skip
        return place

    def _next_zero(self, number: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The place of the given zeros, found from that of the zero ``before`` each."""
        place = before + 1
        bits = ~self.high[place >> 6] >> (place & 63).astype(np.uint64)
        place += np.bitwise_count(~bits & (bits - np.uint64(1))).astype(np.int64)
        beyond = np.flatnonzero(bits == 0)  # it lies in a later word
        place[beyond] = self._zero(number[beyond])
        return place

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, -1 if it isn't there."""
        high = (values >> np.uint64(self.width)).astype(np.int64)
        before = np.where(high > 0, self._zero(np.maximum(high - 1, 0)), -1)
        start, end = before + 1 - high, self._next_zero(high, before) - high
        low, last = values & np.uint64((1 << self.width) - 1), end.copy()
        # Most values share their high part with few others, so only those still searched for are looked at.
        rest = np.flatnonzero(start < end)
        while len(rest):
            a, b = start[rest], end[rest]
            middle = (a + b) >> 1
            less = self._low(middle) < low[rest]
            a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
            start[rest], end[rest] = a, b
            rest = rest[a < b]
        found, inside = np.full(len(values), -1), np.flatnonzero(start < last)
        at = start[inside]
        found[inside] = np.where(self._low(at) == low[inside], at, -1)
        return found
