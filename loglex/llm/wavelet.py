"""A wavelet matrix: token ids as bit-planes that answer access, count and lookup."""

from __future__ import annotations

import numpy as np

BITS = 16
BLOCK = 512


class WaveletMatrix:
    """Token ids below 65,536 in ``BITS`` bit-planes, highest bit first.

    Each plane holds one bit of every id. Below it, ids with a 0 come first
    and those with a 1 after them, both in their old order. Counts of ones
    before every ``BLOCK`` bits give ranks without reading a whole plane.
    """

    def __init__(self, planes: np.ndarray, size: int) -> None:
        self.size = size
        self.planes = planes.reshape(BITS, -1)
        padded = np.zeros((BITS, -(-self.planes.shape[1] * 8 // BLOCK) * BLOCK // 8), dtype=np.uint8)
        padded[:, : self.planes.shape[1]] = self.planes
        ones = np.bitwise_count(padded).reshape(BITS, -1, BLOCK // 8).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((BITS, 1), np.int64), ones.cumsum(axis=1)], axis=1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Encode ``ids``."""
        ids = ids.astype(np.uint16)
        planes = []
        for bit in range(BITS - 1, -1, -1):
            one = (ids & np.uint16(1 << bit)) != 0
            planes.append(np.packbits(one))
            ids = np.concatenate([ids.take(np.flatnonzero(~one)), ids.take(np.flatnonzero(one))])
        return cls(np.array(planes, dtype=np.uint8), len(ids))

    def to_bytes(self) -> bytes:
        """The bit-planes; with ``size``, all that :meth:`from_bytes` needs."""
        return self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, dtype=np.uint8), size)

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the planes from the lowest bit up."""
        ids = np.zeros(self.size, dtype=np.uint16)
        for row in range(BITS - 1, -1, -1):
            one = np.unpackbits(self.planes[row], count=self.size).view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~one)] = ids[: self.zeros[row]]
            above[np.flatnonzero(one)] = ids[self.zeros[row] :] | np.uint16(1 << (BITS - 1 - row))
            ids = above
        return ids

    def _ones(self, row: int, position: int) -> int:
        """Ones in a plane before ``position``."""
        block, rest = divmod(position, BLOCK)
        start = block * BLOCK // 8
        bits = np.unpackbits(self.planes[row, start : start + BLOCK // 8])[:rest]
        return int(self.before[row, block]) + int(bits.sum())

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for row in range(BITS):
            bit = self.planes[row, position >> 3] >> (7 - (position & 7)) & 1
            ones = self._ones(row, position)
            position = int(self.zeros[row]) + ones if bit else position - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in ``[start, stop)`` lie below the lowest plane."""
        for row in range(BITS):
            a, b = self._ones(row, start), self._ones(row, stop)
            if token >> (BITS - 1 - row) & 1:
                start, stop = int(self.zeros[row]) + a, int(self.zeros[row]) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs in ``[start, stop)``."""
        low, high = self._range(token, start, self.size if stop is None else stop)
        return high - low

    def find(self, token: int, number: int) -> int:
        """Position of occurrence ``number`` (from 0) of ``token``; -1 if there are fewer."""
        low, high = self._range(token, 0, self.size)
        position = low + number
        if number < 0 or position >= high:
            return -1
        for row in range(BITS - 1, -1, -1):
            one = bool(token >> (BITS - 1 - row) & 1)
            nth = position - int(self.zeros[row]) if one else position
            starts = self.before[row] if one else np.arange(self.before.shape[1]) * BLOCK - self.before[row]
            block = int(np.searchsorted(starts, nth, side="right")) - 1
            bits = np.unpackbits(self.planes[row, block * BLOCK // 8 : (block + 1) * BLOCK // 8]) == one
            position = block * BLOCK + int(np.flatnonzero(bits)[nth - int(starts[block])])
        return position
