"""Hash the words of many texts at once with numpy, alike on every machine and in every run."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Bytes that are hashed together, at most, but for a longer word.
PIECE_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _pieces(data: bytes):
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:
            end += 1
        yield at, data[at:end]
        at = end


def word_hashes(data: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes that aren't ASCII white space."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for offset, piece in _pieces(data):
        raw = np.frombuffer(piece, np.uint8)
        inside = ~IS_SPACE[raw]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        if not len(first):
            continue
        lengths = last - first
        powers = np.cumprod(np.full(lengths.max(), _STEP, np.uint64))
        kept = raw[inside]
        begins = np.cumsum(lengths) - lengths
        place = np.arange(len(kept)) - np.repeat(begins, lengths)
        starts.append(first + offset)
        hashes.append(mix(np.add.reduceat(values[kept] * powers[place], begins)))
    return np.concatenate(starts), np.concatenate(hashes)


def joined(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """The texts in UTF-8 with a line feed after each, and where each begins; a last entry has the end."""
    coded = [x.encode("utf-8", "replace") for x in texts]
    return b"\n".join([*coded, b""]), np.cumsum([0, *(len(x) + 1 for x in coded)])


def shingle_sets(texts: list[str], length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words, case of A-Z aside; fewer words make one run."""
    data, begins = joined(texts)
    starts, hashes = word_hashes(data, LOWER_VALUES)
    bounds = np.searchsorted(starts, begins)
    if not len(hashes):
        return [np.empty(0, np.uint64) for _ in texts]
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(length):
        runs = mix(runs * _STEP + padded[k : k + len(hashes)])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= length:
            out.append(np.unique(runs[a : b - length + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                short = mix(short * _STEP + h)
            out.append(short)
        else:
            out.append(np.empty(0, np.uint64))
    return out
