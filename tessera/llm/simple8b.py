"""Simple-8b: runs of small integers packed into 64-bit words.

The top four bits of a word are its selector: how many values the other 60
bits hold, and of what width. A value too wide for its neighbours escapes to a
word of its own (up to 60 bits).

Every ``GROUP`` values start a new word, and the offsets of those words are
kept beside them, so that groups are coded and decoded side by side. The last
word of a group also holds the values that follow it, or zeros at the end.
"""

from __future__ import annotations

import numpy as np

# Selector -> (values in the word, bits of each).
SELECTORS = (
    (240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
    (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
COUNTS = np.array([count for count, _ in SELECTORS])
GROUP = 1024


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words for ``values`` (non-negative, under 2**60), each as full as it
    can be, and the offset of each group's first word."""
    n = len(values)
    padded = np.zeros(n + COUNTS[0], np.uint64)
    padded[:n] = values
    narrow = padded.astype(np.uint32) if n and padded.max() < 1 << 32 else padded
    best = np.full(n, len(SELECTORS) - 1, np.uint8)
    for selector in range(len(SELECTORS) - 2, -1, -1):
        count, bits = SELECTORS[selector]
        fits, have = narrow < 1 << bits, 1  # fits[i]: the next ``have`` values from i do
        while have < count:
            step = min(have, count - have)
            fits, have = fits[:-step] & fits[step:], have + step
        best[fits[:n]] = selector
    steps, groups = COUNTS[best], np.arange(0, n, GROUP)
    at, ends, found = groups, np.minimum(groups + GROUP, n), []
    while len(at):
        found.append(at)
        at = at + steps[at]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.sort(np.concatenate(found)) if found else groups
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.flatnonzero(np.bincount(chosen)):
        count, bits = SELECTORS[selector]
        mine = np.flatnonzero(chosen == selector)
        word, own = words[mine], starts[mine]
        for k in range(count if bits else 0):
            word |= padded[own + k] << np.uint64(k * bits)
        words[mine] = word
    return words, np.searchsorted(starts, groups)


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    sizes = np.diff(offsets, append=len(words))
    starts = before - np.repeat(before[offsets] - GROUP * np.arange(len(offsets)), sizes)
    out = np.zeros(n + COUNTS[0], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        count, bits = SELECTORS[selector]
        mine = np.flatnonzero(selectors == selector)
        word, own, mask = words[mine], starts[mine], np.uint64((1 << bits) - 1)
        for k in range(count if bits else 0):
            out[own + k] = (word >> np.uint64(k * bits)) & mask
    return out[:n]
