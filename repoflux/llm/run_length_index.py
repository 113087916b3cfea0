"""Matching statistics of a repetitive collection against itself, from its BWT's runs.

Sorting all suffixes of the strings puts equal substrings next to each other. The letters
before the suffixes, in that order, are the Burrows-Wheeler transform; in a repetitive
collection it has few runs. Within a run, the match of a suffix with its neighbour is the
match one place further left, less its first letter. So only the suffixes at the ends of
runs are compared; streaming over the text gives all other match lengths.
"""

from __future__ import annotations

import numpy as np

_PACKED = 7  # letters in one 64-bit key, 9 bits each; 0 is the end of a string


class RunLengthIndex:
    """Index of a list of byte strings; strings end in letters that match nothing."""

    def __init__(self, strings: list[bytes]) -> None:
        lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        size = int(self.starts[-1])
        #: Type of places: half the room where it suffices.
        self.place = np.int32 if size < 1 << 31 else np.int64
        self.letters = np.zeros(size + _PACKED, np.uint16)
        self.letters[:size] = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        self.letters[:size] += 1
        self.letters[self.starts[1:] - 1] = 0
        #: Letters from each place to the end of its string.
        self.left = np.repeat((self.starts[1:] - 1).astype(self.place), lengths + 1)
        self.left -= np.arange(size, dtype=self.place)
        self.keys = self._pack(size)
        self.suffixes = self._sort()

    def _pack(self, size: int) -> np.ndarray:
        """The next letters of each place as one number, without any past the string's end."""
        keys = np.zeros(size, np.uint64)
        for i in range(_PACKED):
            keys <<= np.uint64(9)
            keys |= np.where(self.left > i, self.letters[i : size + i], np.uint16(0))
        return keys

    def _sort(self) -> np.ndarray:
        """Suffixes in order, by prefix doubling over those not yet told apart.

        A suffix that ends within the letters compared so far is apart from all others:
        ends differ, an earlier string's being smaller.
        """
        order = np.argsort(self.keys, kind="stable").astype(self.place)
        rank = np.empty(len(order), self.place)
        known = _PACKED

        def number(places: np.ndarray, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
            """Give equal keys the position of their first; return which are still equal."""
            new = np.ones(len(places), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (self.left[places[1:]] < known)
            heads = np.flatnonzero(new).astype(self.place)
            sizes = np.diff(heads, append=self.place(len(places)))
            rank[places] = np.repeat(positions[heads], sizes)
            return np.repeat(sizes > 1, sizes)

        slots = np.arange(len(order), dtype=self.place)
        slots = slots[number(order, self.keys[order], slots)]
        while len(slots):
            places = order[slots]
            keys = rank[places].astype(np.int64)
            keys *= len(order)
            keys += rank[places + self.place(known)]
            within = np.argsort(keys, kind="stable")
            places, keys = places[within], keys[within]
            del within
            order[slots] = places
            known *= 2
            slots = slots[number(places, keys, slots)]
        return order

    def match_lengths(self, least: int) -> np.ndarray:
        """Longest match of each place with any other place; those under ``least`` may read less."""
        order, size = self.suffixes, len(self.suffixes)
        before = np.where(order > 0, self.letters[order - 1], np.uint16(0))
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        one, other = order[ends - 1], order[ends]
        matched = 0
        sampled = np.zeros(size, self.place)
        while len(one):
            a, b = np.minimum(one + matched, size - 1), np.minimum(other + matched, size - 1)
            whole = np.minimum(self.left[one], self.left[other]) >= matched + _PACKED
            same = whole & (self.keys[a] == self.keys[b])
            if matched + _PACKED > least:  # these end here, some letters into the key
                tail = np.zeros(int((~same).sum()), np.int64)
                x, y = one[~same], other[~same]
                alive = np.ones(len(x), bool)
                for i in range(matched, matched + _PACKED):
                    alive &= (self.left[x] > i) & (self.left[y] > i)
                    alive &= self.letters[np.minimum(x + i, size)] == self.letters[np.minimum(y + i, size)]
                    tail += alive
                np.maximum.at(sampled, x, matched + tail)
                np.maximum.at(sampled, y, matched + tail)
            one, other, matched = one[same], other[same], matched + _PACKED
        places = np.arange(size, dtype=self.place)
        return np.maximum(np.maximum.accumulate(sampled + places) - places, 0)

    def repeated(self, least: int) -> list[np.ndarray]:
        """For each string, where substrings of ``least`` letters start that are found elsewhere."""
        hits = np.flatnonzero(self.match_lengths(least) >= least)
        cuts = np.searchsorted(hits, self.starts)
        return [hits[a:b] - start for a, b, start in zip(cuts, cuts[1:], self.starts)]
