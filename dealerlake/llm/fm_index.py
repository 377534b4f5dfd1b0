"""A compressed index of word sequences that answers many searches at once.

The index is the Burrows-Wheeler transform of the joined sequences, kept as a
wavelet matrix: one bit plane for each binary digit of a word's number, with
the number of ones before every 64th bit.  A search goes backwards, word by
word; each word narrows the range of sorted suffixes that start with what has
been read so far.
"""

from __future__ import annotations

import numpy as np

from dealerlake.llm.bytetext import ranges


def transform(text: np.ndarray, depth: int) -> np.ndarray:
    """What stands before each suffix of ``text``, in the order of their first ``depth`` numbers or more."""
    bits = max(1, int(text.max(initial=0)).bit_length())
    rank, known = text.astype(np.uint64), 1
    # As many numbers as fit into 64 bits make the first ranks; after that two ranks make one.
    while known < depth:
        step = min(64 // bits, -(-depth // known))
        if step < 2:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
            bits = max(1, int(rank.max(initial=0)).bit_length())
            step = 2
        joined = np.zeros(len(text), np.uint64)
        for i in range(step):
            joined <<= np.uint64(bits)
            joined[: max(0, len(text) - i * known)] |= rank[i * known :]
        known *= step
        if known < depth:
            rank = np.unique(joined, return_inverse=True)[1].astype(np.uint64)
            bits = max(1, int(rank.max(initial=0)).bit_length())
        else:
            rank = joined
    return text[np.argsort(rank, kind="stable") - 1]


class FmIndex:
    """Index of ``text``, numbers from 0 on; searches of up to ``depth`` numbers are exact."""

    def __init__(self, text: np.ndarray, depth: int):
        self.n = len(text)
        column = transform(text, depth)
        top = int(text.max(initial=0))
        self.planes, self.before, self.zeros = [], [], []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            packed = np.zeros(self.n // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-self.n // 8)] = np.packbits(ones, bitorder="little")
            self.planes.append(packed)
            self.before.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32)[:-1]).astype(np.int32))
            self.zeros.append(int(self.n - ones.sum()))
            column = np.concatenate([column[~ones], column[ones]])
        # Suffixes that start with a smaller number, less those of it that the planes put before the first.
        starts = np.cumsum(np.bincount(text, minlength=top + 1)) - np.bincount(text, minlength=top + 1)
        self.shift = np.zeros(top + 1, np.int64)
        self.shift = starts - self.narrow(np.arange(top + 1), np.zeros(top + 1, np.int64))

    def narrow(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes begin that start with ``number`` and go on with the one at ``at``."""
        first = number
        for level, (packed, before, zeros) in enumerate(zip(self.planes, self.before, self.zeros)):
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            at = np.where(number >> (len(self.planes) - 1 - level) & 1, zeros + ones, at - ones)
        return at + self.shift[first]

    def repeats(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, least: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts of each stretch of ``text`` whose every ``length`` numbers stand in the index ``least`` times: stretch, start, end.

        All stretches are searched side by side.  Each search asks how far back from ``end`` the match reaches: if to
        ``first``, all is repeated up to there and the next search ends further on; if not, no repeated part holds
        what was read, so all starts up to the failure are ruled out at once.
        """
        found = []
        lane = np.flatnonzero(ends - starts >= length)
        first, last = starts[lane].copy(), ends[lane].copy()
        end, gap = last.copy(), last - first - length
        at, lo, hi = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), self.n)
        while len(lane):
            number = text[at - 1]
            both = self.narrow(np.concatenate([number, number]), np.concatenate([lo, hi]))
            lo, hi = both[: len(lane)], both[len(lane) :]
            match = hi - lo >= least
            at = at - match
            over = np.flatnonzero(~match | (at == first))
            if not len(over):
                continue
            hit = match[over]
            reached, until = at[over], end[over]
            long = until - reached >= length
            found.append((lane[over][long], reached[long], until[long]))
            # A failed search to the very end settles everything after its failure; one of a single passage rules it out.
            whole = ~hit & (until == last[over])
            last[over] = np.where(whole, np.where(long, reached - 1 + length, until - 1), last[over])
            single = ~hit & (until - first[over] == length)
            first[over] = np.where(hit, until - length + 1, np.where(single, reached, first[over]))
            gap[over] = np.where(hit, 2 * gap[over] + 1, 0)
            end[over] = np.minimum(first[over] + length + gap[over], last[over])
            at[over], lo[over], hi[over] = end[over], 0, self.n
            open_ = last - first >= length
            if not open_.all():
                lane, first, last, end, gap, at, lo, hi = (c[open_] for c in (lane, first, last, end, gap, at, lo, hi))
        if not found:
            return tuple(np.zeros(0, np.int64) for _ in range(3))
        return tuple(np.concatenate(c) for c in zip(*found))


def joined(parts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sequences one after the other, each closed by a 0 that no search holds."""
    text = np.zeros(len(parts) + len(sizes), np.int64)
    text[ranges(np.cumsum(sizes) - sizes + np.arange(len(sizes)), sizes)] = parts
    return text
