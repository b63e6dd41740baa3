"""Word-level edit distance: a randomized embedding for candidate search, and exact computation.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current word and advances only if a random bit, determined by the step and the
word, is set. After an edit, two walks diverge until they resynchronize, so a small edit distance
gives a small Hamming distance. A few sampled steps form a locality-sensitive hashing (LSH) key.
"""

from collections.abc import Sequence

import numpy as np

from edgeloom.llm.arrays import random_uint64

_SAMPLED_STEPS = 3
_MAX_CELLS_PER_BATCH = 1 << 16
_TRIALS, _TRIAL_WALKS = 200, 256


class CgkHasher:
    """Hashes ``window_size``-word windows using independent walks, each sampling its own steps."""

    def __init__(self, window_size: int, num_walks: int) -> None:
        self.window = window_size
        self.walks = num_walks
        # A walk advances on about half its steps, so this many steps rarely reach the window's end.
        shape = (3 * window_size // 2, num_walks)
        random_values = [
            random_uint64(seed, shape[0] * num_walks).reshape(shape)
            for seed in (11, 12, 13)
        ]
        self._coins = random_values[0] | np.uint64(1)
        sample_mask = random_values[1].argsort(axis=0) < _SAMPLED_STEPS
        self._key_factors = np.where(
            sample_mask, random_values[2] | np.uint64(1), np.uint64(0)
        )

    @classmethod
    def for_recall(cls, window_size: int, num_edits: int, recall: float) -> "CgkHasher":
        """Create a hasher with enough walks to reach ``recall`` at ``num_edits`` random edits.

        The per-walk collision probability depends on edit positions and is estimated by simulation.
        """
        rng = np.random.default_rng(0)
        originals = rng.integers(
            1 << 63, size=(_TRIALS, window_size + num_edits), dtype=np.uint64
        )
        edited = np.stack(
            [
                _apply_random_edits(words, window_size, num_edits, rng)
                for words in originals
            ]
        )
        trial_hasher = cls(window_size, _TRIAL_WALKS)
        starts = np.arange(_TRIALS) * (window_size + num_edits)
        hits = trial_hasher.keys(originals.ravel(), starts) == trial_hasher.keys(
            edited.ravel(), starts
        )
        miss_rates = 1 - (hits.sum(axis=1) + 0.5) / (_TRIAL_WALKS + 0.5)
        num_walks = 1
        while np.mean(miss_rates**num_walks) > 1 - recall:
            num_walks += 1
        return cls(window_size, num_walks)

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one key per walk for the window at each start offset in ``word_hashes``."""
        keys = np.zeros((len(starts), self.walks), dtype=np.uint64)
        batch_size = _MAX_CELLS_PER_BATCH // self.walks + 1
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size, None]
            batch_keys = keys[offset : offset + batch_size]
            positions = np.repeat(batch_starts, self.walks, axis=1)
            for advance_factors, key_factors in zip(
                self._coins, self._key_factors, strict=True
            ):
                current_hashes = word_hashes.take(
                    np.minimum(positions, batch_starts + self.window - 1), mode="clip"
                )
                batch_keys += current_hashes * key_factors
                positions += (current_hashes * advance_factors).view(np.int64) < 0
        return keys


def find_best_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    _, match_length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, end - match_length, end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the best match's ``(distance, end)`` using Myers' bit-vector algorithm (1999).

    Each column of the distance matrix is delta-encoded as two bit vectors.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    words: np.ndarray, window_size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    edited = words.tolist()
    for position in sorted(
        rng.choice(window_size, num_edits, replace=False), reverse=True
    ):
        new_word = int(rng.integers(1 << 63))
        edited[position : position + 1] = (
            [],
            [new_word],
            [new_word, edited[position]],
        )[rng.integers(3)]
    return np.resize(np.array(edited, dtype=np.uint64), len(words))
