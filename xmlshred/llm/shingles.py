"""Sets of word shingles as 64-bit hashes, their MinHash values and odd sketches.

Only A to Z are lower-cased.  Words end at a blank or a control character from
tab to carriage return.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WIDTH = 5
BANDS, ROWS = 32, 4
# MinHash values behind a sketch: enough to tell 75 % from 68 % similar.
VALUES = 1024
SKETCH_BITS = 2048

_random = np.random.default_rng(20240607)
_odd = lambda n, kind: _random.integers(1, np.iinfo(kind).max, n, dtype=kind) | kind(1)
BYTE_VALUES = _odd(256, np.uint64)
for upper in range(ord("A"), ord("Z") + 1):
    BYTE_VALUES[upper] = BYTE_VALUES[upper + 32]
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_VALUES[IS_SPACE] = 0
BASE = 0x9E3779B97F4A7C15
PLACES = _odd(WIDTH + 1, np.uint64)
FLIP, TURN = _random.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32), _odd((VALUES, 1), np.uint32)
BAND_TURN, SEATS = _odd(ROWS, np.uint64), np.arange(VALUES, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse, up to 2 ** ``bits`` of them."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def shingle_set(text: str) -> np.ndarray:
    """The different five-word shingles of ``text`` as ascending hashes.  One to
    four words make one shingle; no word makes none.

    A word's hash is the sum of its bytes' values times powers of a base.  Sums
    up to each byte are built once, so a word costs one subtraction."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    solid = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(max(12, int(len(data) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[:len(data)])])
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    n = min(WIDTH, len(words))
    total = np.full(len(words) - n + 1, 0, np.uint64) + PLACES[WIDTH:] * np.uint64(n)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * PLACES[k]
    return np.unique(_mixed(total))


def minhash(shingles: np.ndarray, values: int = BANDS * ROWS) -> np.ndarray:
    """The least value of the set under each of ``values`` hash functions."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(values, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        least = np.minimum(least, ((short[at:at + 1024] ^ FLIP[:values]) * TURN[:values]).min(1))
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key for each band of MinHash values; sets that agree in a whole band share it."""
    rows = values.astype(np.uint64).reshape(BANDS, ROWS)
    return _mixed((rows * BAND_TURN).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(BASE)).view(np.int64)


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """A bitmap of ``SKETCH_BITS`` in which each MinHash value flips one bit.
    Equal values flip the same bit, so the XOR of two sketches has a bit for
    each value in which the sets differ, less the few that meet."""
    seats = _mixed(values.astype(np.uint64) * np.uint64(VALUES) + SEATS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(seats.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the common shingles are at least ``percent`` of all of both."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)
