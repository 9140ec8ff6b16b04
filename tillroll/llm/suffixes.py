"""Sorting all suffixes of a text of numbers, by doubling the length that is compared."""

from __future__ import annotations

import numpy as np


def packed(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Each symbol together with those after it, as many as fit into 64 bits, the first one highest."""
    keys, width = symbols.astype(np.uint64), bits
    while width < 64:
        after = np.append(keys[width // bits:], np.zeros(width // bits, np.uint64))[:len(keys)]
        keys, width = keys << np.uint64(width) | after, 2 * width
    return keys


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranked = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1])[:len(keys)])
    return ranks


def rank_levels(symbols: np.ndarray, bits: int, reach: int) -> list[tuple[int, np.ndarray]]:
    """For growing lengths, the rank of every suffix by so many of its first symbols.

    Suffixes have equal ranks if they agree that far. The last length is ``reach`` or more. The
    text counts as followed by zeros; symbols have at most ``bits`` bits.
    """
    length = 64 // bits
    levels = [(length, _ranks(packed(symbols, bits)))]
    while length < reach:
        ranks = levels[-1][1]
        after = np.append(ranks[length:], np.zeros(length, np.uint64))[:len(ranks)]
        length *= 2
        levels.append((length, _ranks(ranks << np.uint64(32) | after)))
    return levels
