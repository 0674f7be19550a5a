"""A probabilistic suffix tree over bytes, held as sorted NumPy arrays.

A state is a context of up to ``DEPTH`` bytes. It is kept where its next-byte
distribution differs from that of its longest kept suffix (a divergence test).
The next byte is scored by the longest kept context; what that context has not
seen often enough is left to its suffix, down to a uniform distribution, so
the probabilities of all next bytes add up to 1.

Strings are whole numbers: the last byte is the lowest, and the length stands
above the bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 6
FEWEST = 3  # strings that occur less often are left to shorter contexts
DISCOUNT = 0.8  # taken from the count of each string seen, for the context's suffix
DIVERGENCE = 0.005  # nats
_BYTE = np.uint64(8)


def coded(bytes_: np.ndarray, length: int) -> np.ndarray:
    """The code of strings of ``length`` bytes, from the last bytes of longer ones."""
    low = np.uint64((1 << 8 * length) - 1)
    return (bytes_ & low) | np.uint64(length << 56)


def _find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


@dataclass
class Level:
    """The contexts of one length: codes and shares left to the suffix; seen strings and their probabilities."""

    contexts: np.ndarray
    left: np.ndarray
    strings: np.ndarray
    probability: np.ndarray


def probability(levels: list[Level], strings: np.ndarray) -> np.ndarray:
    """P(last byte | the bytes before it) for strings of DEPTH + 1 bytes."""
    out = np.full(len(strings), 1 / 256)
    for length, level in enumerate(levels):  # from no context to the longest
        at, kept = _find(level.contexts, coded(strings >> _BYTE, length))
        if len(level.contexts):
            out = np.where(kept, out * level.left[at], out)
        at, seen = _find(level.strings, coded(strings, length + 1))
        if len(level.strings):
            out = np.where(seen, level.probability[at], out)
    return out


def grow(levels: list[Level], strings: np.ndarray, counts: np.ndarray) -> None:
    """Add the contexts that are one byte longer, from the codes and counts of all strings that follow them."""
    length = len(levels)
    raw = strings & np.uint64((1 << 56) - 1)
    contexts, owner = np.unique(coded(raw >> _BYTE, length), return_inverse=True)
    total = np.bincount(owner, counts, len(contexts))
    often = counts >= FEWEST
    strings, raw, owner, seen = strings[often], raw[often], owner[often], counts[often].astype(np.float64)
    shorter = probability(levels, raw)
    rest = (total - np.bincount(owner, seen - DISCOUNT, len(contexts))) / total
    left = rest / np.maximum(1 - np.bincount(owner, shorter, len(contexts)), 1e-9)
    p = (seen - DISCOUNT) / total[owner]
    divergence = np.bincount(owner, p * np.log(p / shorter), len(contexts)) + rest * np.log(left)
    keep = (divergence >= DIVERGENCE) | (length == 0)
    levels.append(Level(contexts[keep], left[keep], strings[keep[owner]], p[keep[owner]]))


def extend(levels: list[Level], longest: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    """The levels and those up to contexts of ``depth`` bytes, from distinct strings of depth + 1 bytes or more."""
    levels = list(levels)
    longest, counts = longest[counts > 0], counts[counts > 0]
    while len(levels) <= depth:
        strings, at = np.unique(coded(longest, len(levels) + 1), return_inverse=True)
        grow(levels, strings, np.bincount(at, counts, len(strings)))
    return levels
