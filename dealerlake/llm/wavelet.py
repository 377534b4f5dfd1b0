"""Wavelet matrix: a sequence of token ids as bit planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np

_RANK_BITS = 512
_MAGIC = b"WVM1"


class WaveletMatrix:
    """One bit plane for each binary digit, highest first.

    Below each plane the ids are dealt anew, those with a 0 before those with a
    1, each part in its former order.  A directory holds the number of ones
    before every 512th bit.
    """

    def __init__(self, n: int, planes: np.ndarray, zeros: np.ndarray, directory: np.ndarray):
        self.n, self.planes, self.zeros, self.directory = n, planes, zeros, directory

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = np.asarray(ids, np.uint32)
        top = int(ids.max(initial=0))
        ids = ids.astype(np.uint16) if top < 1 << 16 else ids
        planes, zeros = [], []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (ids & (1 << bit)) != 0
            planes.append(np.packbits(ones))
            with_0 = np.flatnonzero(~ones)
            zeros.append(len(with_0))
            ids = ids.take(np.concatenate([with_0, np.flatnonzero(ones)]))
        planes = np.stack(planes)
        step = _RANK_BITS // 8
        padded = np.pad(planes, ((0, 0), (0, -planes.shape[1] % step)))
        ones = np.bitwise_count(padded).reshape(len(planes), -1, step).sum(2, dtype=np.uint32)
        directory = np.zeros((len(planes), ones.shape[1] + 1), np.uint32)
        np.cumsum(ones, axis=1, out=directory[:, 1:])
        return cls(int(len(ids)), planes, np.array(zeros, np.uint32), directory)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, len(self.planes)], "<u8")
        return _MAGIC + head.tobytes() + self.zeros.astype("<u4").tobytes() + self.directory.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        n, levels = (int(x) for x in np.frombuffer(data, "<u8", 2, 4))
        width = -(-n // 8)
        blocks = -(-width // (_RANK_BITS // 8)) + 1
        at = 20 + 4 * levels
        directory = np.frombuffer(data, "<u4", levels * blocks, at).reshape(levels, blocks)
        planes = np.frombuffer(data, np.uint8, levels * width, at + 4 * levels * blocks).reshape(levels, width)
        return cls(n, planes, np.frombuffer(data, "<u4", levels, 20), directory)

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // _RANK_BITS
        bits = np.unpackbits(self.planes[level, block * _RANK_BITS // 8 : -(-at // 8)])
        return int(self.directory[level, block]) + int(bits[: at - block * _RANK_BITS].sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at >> 3]) >> (7 - (at & 7)) & 1

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = int(self.zeros[level]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        lo, hi = 0, end
        for level in range(len(self.planes)):
            a, b = self._ones(level, lo), self._ones(level, hi)
            if token >> (len(self.planes) - 1 - level) & 1:
                lo, hi = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before ``end``, or in all."""
        lo, hi = self._interval(token, self.n if end is None else end)
        return hi - lo

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of an id in ascending order: select, from the last plane upwards."""
        lo, hi = self._interval(token, self.n)
        at = np.arange(lo, hi)
        for level in range(len(self.planes) - 1, -1, -1):
            if not len(at):
                break
            bits = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            one = token >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(bits)[at - int(self.zeros[level])] if one else np.flatnonzero(~bits)[at]
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[: self.zeros[level]]
            above[np.flatnonzero(ones)] = ids[self.zeros[level] :] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids
