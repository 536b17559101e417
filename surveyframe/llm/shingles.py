"""Word shingles as sorted 64-bit hashes, and HyperMinHash registers over them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pandas.util import hash_array

WORDS = 5
BUCKETS = 256
MANTISSA_BITS = 10
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
# An empty bucket takes the register of the first filled bucket in its own random order of all buckets.
PROBES = np.stack([np.random.default_rng(i).permutation(BUCKETS) for i in range(BUCKETS)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles.

    Words are cut at ASCII white space, with A-Z in lower case. A text with fewer
    than five words has its whole sequence as one shingle; one without words none.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    flat = np.empty(sum(map(len, split)), object)
    flat[:] = [word for words in split for word in words]
    hashes = hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    if len(flat) >= WORDS:
        joined = sum(hashes[i : len(flat) - WORDS + 1 + i] * FACTORS[i] for i in range(WORDS))
        joined = mixed(joined)
    sets, at = [], 0
    for words in split:
        n = len(words)
        if n >= WORDS:
            sets.append(np.unique(joined[at : at + n - WORDS + 1]))
        elif n:
            sets.append(mixed((hashes[at : at + n] * FACTORS[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += n
    return sets


def registers(hashes: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket, from a non-empty sorted set of hashes.

    The top bits of a hash choose its bucket; the bucket's smallest remainder is
    kept as its count of leading zeros (6 bits) and the bits after the first one
    (10 bits), which is the exponent and the top of the mantissa of a float.
    """
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)
    first = np.searchsorted(hashes, edges)
    lowest = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (lowest >> np.uint64(56) == np.arange(BUCKETS, dtype=np.uint64))
    rest = (lowest & np.uint64((1 << 56) - 1)).astype(np.float64) + 1.0
    packed = (rest.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    packed = packed.astype(np.uint16)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        probes = PROBES[empty]
        packed[empty] = packed[probes[np.arange(len(empty)), filled[probes].argmax(1)]]
    return packed


def band_keys(packed: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` registers; ``packed`` has a row of registers per text."""
    cut = packed[:, : bands * rows].reshape(len(packed), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), cut.shape[:2])
    for i in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, i])
    return keys.view(np.int64)


def chance_matches(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Expected share of registers that agree by chance between unrelated sets of sizes n and m.

    Two independent minima land in the same cell with probability about the
    integral of both densities times the cell's width, which is x / 2^10 up to
    half as much at a minimum of x; the mean factor of 0.72 accounts for that.
    """
    n, m = n.astype(float), m.astype(float)
    return 0.72 * n * m / (n + m) ** 2 / (1 << MANTISSA_BITS)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (a row per pair), corrected for chance collisions."""
    chance = chance_matches(n, m)
    return np.maximum(0, ((a == b).mean(1) - chance) / (1 - chance))
