"""Token ids of texts by a byte-level BPE tokenizer, each distinct piece of text encoded once.

Such a tokenizer first cuts a text into words, runs of signs and white space
and never merges across these cuts.  So texts are cut at places that are
surely among them, and only pieces not seen before go to the tokenizer.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dealerlake.llm.bytetext import ranges, span_hashes, text_blocks

# Slots for known pieces, and ids kept for them, before an encoder starts afresh.
_SLOTS, _MAX_IDS = 1 << 21, 1 << 23

# Classes of a byte: ASCII letter or digit, ASCII sign, and first byte of a character that is surely no white space.
_LETTER, _SIGN, _SOLID = 1, 2, 4
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = _SIGN | _SOLID
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = _LETTER | _SOLID
_CLASS[[*range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = _SOLID


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces: before a space that a solid character follows, around a single line feed, and before a sign after a letter or digit."""
    kind = _CLASS[data]
    after_solid = (kind[:-1] & (_LETTER | _SIGN)) != 0
    feed, solid = data == 10, (kind & _SOLID) != 0
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 32) & solid[1:]
    cut[1:] |= (feed[1:] & after_solid) | ((kind[:-1] & _LETTER) != 0) & ((kind[1:] & _SIGN) != 0)
    cut[2:] |= feed[1:-1] & after_solid[:-1] & solid[2:]
    # What lies beyond a text's end says nothing about its pieces.
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cut[inner - 1] &= data[inner - 1] != 32
    after = inner[inner + 1 < len(data)]
    cut[after + 1] &= data[after] != 10
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes whole texts; remembers the ids of pieces in a table of fixed size, where a new piece takes the slot of an old one."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"].encode() for t in json.loads(definition).get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        # The byte-level alphabet writes a space as this letter.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(_SLOTS, np.uint64)
        self.first, self.count = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of the pieces and their number in each.

        The tokenizer cuts before a single space, so pieces that start with one go to it together
        and come apart again where an id starts with a space.
        """
        words = np.fromiter((p[0] == 32 and p.rfind(b" ") == 0 for p in pieces), bool, len(pieces))
        joined = [pieces[i] for i in np.flatnonzero(words)]
        joined = [b"".join(joined[i : i + 64]).decode() for i in range(0, len(joined), 64)]
        alone = [pieces[i].decode() for i in np.flatnonzero(~words)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined + alone, add_special_tokens=False)]
        of_words = np.concatenate([np.zeros(0, np.uint32), *found[: len(joined)]])
        count = np.zeros(len(pieces), np.int64)
        count[words] = np.diff(np.append(np.flatnonzero(self.spaced[of_words]), len(of_words)))
        count[~words] = [len(f) for f in found[len(joined) :]]
        order = np.argsort(np.concatenate([np.flatnonzero(words), np.flatnonzero(~words)]))
        grouped = np.concatenate([count[words], count[~words]])
        first = np.cumsum(grouped) - grouped
        return np.concatenate([of_words, *found[len(joined) :]])[ranges(first[order], count)], count

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, joined, and their number in each text."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        if len(self.ids) > _MAX_IDS:
            self.forget()
        hashes = span_hashes(data, starts, ends)
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        first, count = self.first[slot], self.count[slot]
        new = np.flatnonzero(self.known[slot] != hashes)
        if len(new):
            fresh, one, piece = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw = data.tobytes()
            ids, n = self.encode_pieces([raw[a:b] for a, b in zip(starts[new[one]].tolist(), ends[new[one]].tolist())])
            at = len(self.ids) + np.cumsum(n) - n
            self.ids = np.concatenate([self.ids, ids])
            first[new], count[new] = at[piece], n[piece]
            slot = slot[new[one]]
            self.known[slot], self.first[slot], self.count[slot] = fresh, at, n
        before = np.append(0, np.cumsum(count, dtype=np.int64))
        return self.ids[ranges(first, count)], np.diff(before[np.searchsorted(starts, offsets)])

    def encode_texts(self, texts: pa.Array):
        """Blocks of (first row, row after the last, ids, number in each text).

        A text that holds the name of a special token is encoded by itself, as the tokenizer looks for these names first.
        """
        for lo, hi, data, offsets in text_blocks(texts):
            raw = data.tobytes() if any(data.tobytes().find(s) >= 0 for s in self.special) else b""
            if not raw:
                yield lo, hi, *self.encode(data, offsets)
                continue
            for i in range(hi - lo):
                text = raw[offsets[i] : offsets[i + 1]]
                if any(s in text for s in self.special):
                    ids = np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
                    yield lo + i, lo + i + 1, ids, np.array([len(ids)])
                else:
                    yield lo + i, lo + i + 1, *self.encode(data[offsets[i] : offsets[i + 1]], offsets[i : i + 2] - offsets[i])
