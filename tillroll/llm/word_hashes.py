"""Hashes of words and of runs of words, for many texts at once.

Words are runs of characters other than ASCII white space.  A word's hash is
a polynomial over its UTF-8 bytes, read off running sums over all texts
joined together, so no Python code runs per word.  Hashes have 64 bits.
"""

import numpy as np

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PART_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
FOLDED_VALUES = np.concatenate([BYTE_VALUES[:65], BYTE_VALUES[97:123], BYTE_VALUES[91:]])


def mixed(values):
    """The values with all their bits mixed, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base, count):
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count, base, np.uint64)]))


def word_hashes(texts, fold_case=False, gaps=SPACES):
    """Hashes of the words of ``texts`` end to end, and the offsets at which
    the words of each text begin (one more than texts).  ``fold_case`` takes
    A-Z as a-z; ``gaps`` tells for each byte whether it stands between words,
    as a space must."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    space = gaps[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    values, hashes = FOLDED_VALUES if fold_case else BYTE_VALUES, [np.empty(0, np.uint64)]
    # Some thirty bytes are needed for each byte hashed at once.
    parts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + PART_BYTES, PART_BYTES)))
    for first, last in zip(parts, parts[1:]):
        begin = starts[first] - 1
        sums = values[data[begin:ends[last - 1]]]
        sums *= powers(BASE, len(sums))[:-1]
        np.cumsum(sums, out=sums)
        own, after = starts[first:last] - begin, ends[first:last] - begin
        hashes.append(mixed((sums[after - 1] - sums[own - 1]) * powers(INVERSE, len(sums))[own]))
    text_starts = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return np.concatenate(hashes), np.searchsorted(starts, text_starts)


def run_hashes(words, length):
    """Hashes of every run of ``length`` neighbouring ``words``, by start."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + words[i:i + count]
    return mixed(total)
