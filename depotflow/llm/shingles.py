"""Sets of five-word runs of texts, as 64-bit hashes, for whole Arrow batches at once.

Words are what stands between white space (ASCII), with A to Z in lower case.
A text of one to four words has one run, all its words; a text without words
has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
_M1, _M2, STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTES[_SPACE] = 0
_LOW = _powers(_BASE, 4096)
_HIGH_BASE = pow(_BASE, 4096, 1 << 64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text its sorted distinct hashes; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    starts[begins] = inside[begins]                            # a text begins a new word
    starts = np.flatnonzero(starts)
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    power = _LOW[place & 4095]
    if len(place) and place.max() > 4095:
        power = power * _powers(_HIGH_BASE, int(place.max() >> 12) + 1)[place >> 12]
    words = mixed(np.add.reduceat(_BYTES[data[starts[0]:]] * power, starts - starts[0]))
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs = runs * STEP + words[k:k + len(runs)]
    runs = mixed(runs)
    first = np.searchsorted(starts, ends)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            h = np.zeros(1, np.uint64)
            for w in words[a:b]:
                h = h * STEP + w
            out.append(mixed(h + STEP))
        else:
            out.append(np.empty(0, np.uint64))
    return out
