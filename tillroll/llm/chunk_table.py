"""Token ids of distinct text chunks, joined back by position.

Where no token can cross the gap between two chunks of a text, the ids of the
text are the ids of its chunks in order.  Natural text repeats its words, so
each worker encodes a chunk once and looks it up afterwards.
"""

from array import array
from itertools import chain

import numpy as np


class Codes(dict):
    """Numbers chunks in the order in which they are first looked up."""

    def __missing__(self, chunk):
        self[chunk] = code = len(self)
        return code


class ChunkTable:
    """Ids of every distinct chunk seen so far, stored end to end.

    ``encode`` turns a list of chunks into a list of id lists.  The table
    starts anew when it holds ``limit`` chunks, which bounds its memory and
    changes no result."""

    def __init__(self, encode, limit=400_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self):
        self.codes = Codes()
        self.flat, self.starts = array("i"), array("q", [0])

    def lookup(self, texts):
        """Token ids of ``texts``, each a list of chunks: all ids end to end,
        and the offsets at which each text begins (one more than texts)."""
        if len(self.codes) > self.limit:
            self.clear()
        known = len(self.codes)
        ends = np.cumsum([0, *map(len, texts)])
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(texts)), np.int64, count=ends[-1])
        if len(self.codes) > known:
            encoded = self.encode(list(self.codes)[known:])
            self.flat.extend(chain.from_iterable(encoded))
            self.starts.extend((self.starts[-1] + np.cumsum(list(map(len, encoded)))).tolist())
        starts = np.array(self.starts, np.int64)
        sizes = np.diff(starts)[codes]
        before = np.concatenate([[0], np.cumsum(sizes)])
        positions = np.repeat(starts[codes] - before[:-1], sizes)
        positions += np.arange(before[-1])
        return np.array(self.flat, np.int32)[positions], before[ends]
