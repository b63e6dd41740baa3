"""Recompression (Jeż, 2016): a parse in which equal passages get equal interior symbols.

Words are the initial symbols. Rounds alternate between block compression, which replaces each run
of a symbol with a new symbol, and pair compression, which partitions symbols into left and right
sets and replaces each left-right pair. A symbol's fingerprint and side are derived from a hash of
its words, so they are consistent across tasks.

Near a window's boundaries, the parse may depend on the surrounding words. Dropping those boundary
symbols in each round leaves the window's interior, which is the same wherever the window occurs.
"""

from itertools import count

import numpy as np

from edgeloom.llm.arrays import mix64
from edgeloom.llm.words import PhraseFingerprints


def compute_window_cores(
    fingerprints: PhraseFingerprints, window_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the fingerprint of the core of each window of ``window_size`` words.

    ``window_starts`` must be ascending. The core is the shortest prefix of interior symbols that
    spans half the window, taken at the highest level that has one. Identical windows always have
    identical cores, and adjacent windows often share a core.
    """
    min_words = (window_size + 1) // 2
    core_starts = window_starts.copy()
    core_ends = window_starts + min_words
    # Symbol i covers words [bounds[i], bounds[i + 1]); an interior covers symbols [low, high).
    bounds = np.arange(window_starts.max(initial=0) + window_size + 1)
    active = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + window_size

    for level in count():
        if not len(active):
            return fingerprints(core_starts, core_ends)
        symbols = fingerprints(bounds[:-1], bounds[1:])
        if level % 2 == 0:
            merge_mask = symbols[:-1] == symbols[1:]
            drop_first = drop_last = True
        else:
            is_left = mix64(symbols + np.uint64(level)) < np.uint64(1 << 63)
            merge_mask = is_left[:-1] & ~is_left[1:]
            drop_first = ~is_left[low]
            drop_last = is_left[high - 1]

        keep_mask = np.concatenate([[True], ~merge_mask, [True]])
        parent = np.cumsum(keep_mask) - 1
        bounds = bounds.compress(keep_mask)
        low = parent[low] + drop_first
        high = parent[high - 1] + 1 - drop_last
        wide_enough = np.flatnonzero(bounds[high] - bounds[low] >= min_words)
        active = active[wide_enough]
        low = low[wide_enough]
        high = high[wide_enough]
        core_starts[active] = starts = bounds[low]
        core_ends[active] = bounds[np.searchsorted(bounds, starts + min_words)]
