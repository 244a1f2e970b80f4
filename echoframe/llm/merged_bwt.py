"""Equal strings in several texts, found by merging the texts' Burrows-Wheeler transforms.

Each shard of text is transformed on its own.  The merged order of all suffixes is an
interleaving of the shards, which starts as one shard after the other and is refined: every
step sorts the interleaving stably by the symbols before the suffixes, and so orders it by
one more symbol.  The shards' suffixes are never compared again.  Neighbours that a step
does not tell apart share the symbols so far, which gives the common prefixes.

A symbol is a block of ``STEP`` bytes, so a common prefix of 100 bytes takes five steps.
Texts are closed to rings: every suffix then has a block before it.
"""

from __future__ import annotations

import numpy as np

from echoframe.llm.segments import ANCHOR as STEP
from echoframe.llm.segments import LENGTH, anchor_hashes


def ring_symbols(shards: list[np.ndarray]) -> list[np.ndarray]:
    """Numbers of the blocks from each position of each ring, equal for equal blocks of any shard."""
    hashes = [anchor_hashes(np.resize(s, len(s) + STEP - 1)) for s in shards]
    numbers = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    return np.split(numbers, np.cumsum([len(s) for s in shards])[:-1])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of a ring in the order of the symbols from there on, by doubling the compared length."""
    n, reach, rank = len(symbols), STEP, symbols
    while True:
        keys = rank * (int(rank.max()) + 1) + np.roll(rank, -reach)
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        reach *= 2
        if new[-1] == n - 1 or reach >= STEP * n:
            return order


def stable_order(symbols: np.ndarray) -> np.ndarray:
    """Stable sorting order of numbers below 2**32, half by half."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    high = (symbols >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def equal_strings(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For every position of every shard a number that two positions share if ``LENGTH`` equal bytes follow."""
    if not shards:
        return []
    symbols = ring_symbols(shards)
    orders = [suffix_order(s) for s in symbols]
    transforms = [s[(o - STEP) % len(s)] for s, o in zip(symbols, orders)]
    interleaving = np.repeat(np.arange(len(shards), dtype=np.int32), [len(s) for s in shards])
    blocks = np.zeros(len(interleaving), np.int64)
    starts = np.cumsum([0] + [len(s) for s in shards])
    before = np.concatenate(transforms)
    for _ in range(LENGTH // STEP):
        by_shard = stable_order(interleaving)
        symbol = np.empty(len(before), np.int64)
        symbol[by_shard] = before
        order = stable_order(symbol)
        symbol, blocks, interleaving = symbol[order], blocks[order], interleaving[order]
        new = (symbol[1:] != symbol[:-1]) | (blocks[1:] != blocks[:-1])
        blocks = np.concatenate([[0], np.cumsum(new)])
    in_shards = blocks[stable_order(interleaving)]
    out = []
    for order, start, end in zip(orders, starts, starts[1:]):
        own = np.empty(end - start, np.int64)
        own[order] = in_shards[start:end]
        out.append(own)
    return out
