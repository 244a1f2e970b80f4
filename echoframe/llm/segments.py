"""Cut texts into segments so that equal strings of a given length fall into segments with equal keys.

Every window of ``LENGTH`` bytes gets the smallest hash of the short strings inside it as its
key.  Neighbouring windows mostly share a key; a run of them is one segment.  Equal windows
have equal keys wherever they are, so each key's segments can be compared on their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LENGTH = 100
ANCHOR = 20
MOST_WINDOWS = 256


class Segments(NamedTuple):
    """Keys of segments, where each one starts in the joined bytes, its number of windows, and whether windows may repeat inside it."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    loops: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position on, built up from hashes of 2, 4, 8 and 16 bytes."""
    rolled = mix(data.astype(np.uint64) + np.uint64(1))
    for step in (1, 2, 4, 8):
        rolled = rolled[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + rolled[step:]
        if step == 2:
            fours = rolled
    size = len(data) - ANCHOR + 1
    return mix(rolled[:size] + fours[16:16 + size] * np.uint64(0xC2B2AE3D27D4EB4F))


def lowest_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash in each window, and whether it occurs twice there; spans of 64, 16 and 1 positions lie side by side."""
    def joined(a: tuple, b: tuple, shift: int) -> tuple:
        (low_a, twice_a), (low_b, twice_b) = a, b
        size = len(low_b) - shift
        low_a, twice_a, low_b, twice_b = low_a[:size], twice_a[:size], low_b[shift:], twice_b[shift:]
        return np.minimum(low_a, low_b), (twice_a & (low_a < low_b)) | (twice_b & (low_b < low_a)) | (low_a == low_b)

    one = low = (hashes, np.zeros(len(hashes), bool))
    for span in (1, 2, 4, 8, 16, 32):
        if span == 16:
            sixteen = low
        low = joined(low, low, span)
    return joined(joined(low, sixteen, 64), one, 80)


def cut(data: np.ndarray, edges: np.ndarray) -> Segments:
    """Segments of texts that lie one behind the other in ``data``, text i from ``edges[i]`` to ``edges[i + 1]``."""
    size = len(data) - LENGTH + 1
    if size <= 0:
        return Segments(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    keys, twice = lowest_anchors(anchor_hashes(data))
    inside = np.ones(size, bool)
    for end in edges[1:-1]:
        inside[max(end - LENGTH + 1, 0):end] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= (keys[1:] != keys[:-1]) | ~inside[:-1]
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    windows = np.flatnonzero(last) + 1 - starts
    loops = np.logical_or.reduceat(twice & inside, starts) | (windows > LENGTH - ANCHOR + 1) if len(starts) else np.empty(0, bool)
    parts = -(-windows // MOST_WINDOWS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return Segments(np.repeat(keys[starts], parts), np.repeat(starts, parts) + nth * MOST_WINDOWS,
                    np.minimum(np.repeat(windows, parts) - nth * MOST_WINDOWS, MOST_WINDOWS), np.repeat(loops, parts))
