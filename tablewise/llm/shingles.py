"""Hashed word shingles of texts and their minwise tokens, computed with numpy."""

from __future__ import annotations

import hashlib

import numpy as np

MINWISE_TOKENS = 128

_RANDOM = np.random.default_rng(20240229)
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_FLIPS = _RANDOM.integers(0, 2**32, MINWISE_TOKENS, dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, MINWISE_TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: a run of bytes other than ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SOLID[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, no words none."""
    hashes = word_hashes((text or "").encode())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mix(runs * np.uint64(_BASE) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(runs)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of 128 orders of all shingles, the first of a non-empty set (as a 32-bit token)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(MINWISE_TOKENS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        found = np.minimum(found, ((short[at : at + 2048] ^ _FLIPS[:, None]) * _FACTORS[:, None]).min(axis=1))
    return found


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def similarity_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all sets with 100 * intersection >= percent * union.

    Every pair is covered exactly: sets are visited breadth first, and each visited set
    is compared with all sets not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    rows = [codes[e - n : e] for e, n in zip(ends, sizes)]
    unseen, pairs = np.arange(len(sets)), []
    joined, starts = codes, ends - sizes
    while len(unseen):
        queue, unseen = [int(unseen[0])], unseen[1:]
        while queue and len(unseen):
            at = queue.pop()
            if len(unseen) < 0.7 * len(starts):
                joined = np.concatenate([rows[i] for i in unseen])
                starts = np.cumsum(sizes[unseen]) - sizes[unseen]
                held = unseen
            elif len(starts) == len(sets):
                held = np.arange(len(sets))
            own = np.zeros(len(values), bool)
            own[rows[at]] = True
            common = np.add.reduceat(own[joined], starts, dtype=np.int64)
            linked = held[100 * common >= percent * (sizes[held] + sizes[at] - common)]
            new = np.intersect1d(linked, unseen, assume_unique=True)
            if len(new):
                pairs += [(at, int(i)) for i in new]
                queue += new.tolist()
                unseen = np.setdiff1d(unseen, new, assume_unique=True)
    return pairs
