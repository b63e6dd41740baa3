"""Vectorized tokenization and hashing of words and phrases."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    get_bytes_and_bounds,
    mix64,
    parent_indices,
    random_uint64,
    concat_ranges,
    sum_lists,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Inclusive Unicode code point ranges.
_KANA_RANGES = ((0x3040, 0x30FF), (0xFF66, 0xFF9F))
_HAN_RANGES = ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_THAI_LAO_BURMESE_KHMER_RANGES = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF))
_CJK_PUNCTUATION_RANGES = ((0x3000, 0x3004), (0x3008, 0x3020), (0x30FB, 0x30FB))
_FULL_WIDTH_PUNCTUATION_RANGES = (
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)


@dataclass
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` groups words by text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        data, text_bounds = get_bytes_and_bounds(texts)
        return cls._of_runs(
            data, text_bounds, (data != 32) & ((data < 9) | (data > 13))
        )

    @classmethod
    def normalised(
        cls, texts: pa.Array | pa.ChunkedArray, fine: bool = False
    ) -> "Words":
        """Tokenize into lowercase runs of letters and digits.

        Chinese and Japanese have no spaces, so each character is treated as a word. ``fine`` extends
        this to Thai, Lao, Burmese and Khmer, which have spaces only between phrases.
        """
        data, text_bounds = get_bytes_and_bounds(pc.utf8_lower(texts))
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        word_mask = letter_byte_mask(data) | is_digit
        starts, sizes, code_points = _decode_wide_characters(data)
        is_punctuation = _in_ranges(
            code_points, _CJK_PUNCTUATION_RANGES + _FULL_WIDTH_PUNCTUATION_RANGES
        )
        word_mask[concat_ranges(starts[is_punctuation], sizes[is_punctuation])] = False
        is_char_token = _in_ranges(
            code_points,
            _KANA_RANGES
            + _HAN_RANGES
            + (_THAI_LAO_BURMESE_KHMER_RANGES if fine else ()),
        )
        return cls._of_runs(
            data,
            text_bounds,
            word_mask,
            starts[is_char_token],
            (starts + sizes)[is_char_token],
        )

    @classmethod
    def _of_runs(
        cls,
        data: np.ndarray,
        text_bounds: np.ndarray,
        word_mask: np.ndarray,
        *split_offsets: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[np.concatenate([text_bounds, *split_offsets])] = False
        starts = np.flatnonzero(word_mask > continues_word[:-1])
        ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def characters(self) -> np.ndarray:
        """Return the number of code points in the words of each text."""
        char_offsets = sizes_to_bounds((self.data & 0xC0) != 0x80)
        return sum_lists(
            char_offsets[self.ends] - char_offsets[self.starts], self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def code_points(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the code point span of words ``[start_word, end_word)`` within their text."""
        is_lead_byte = (
            self.data[self.text_bounds[text_index] : self.ends[end_word - 1]] & 0xC0
        ) != 0x80
        start_byte = self.starts[start_word] - self.text_bounds[text_index]
        return np.count_nonzero(is_lead_byte[:start_byte]), np.count_nonzero(
            is_lead_byte
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), parent_indices(counts)


class PhraseFingerprints:
    """Karp-Rabin fingerprints: a 64-bit hash of any word range, computed in constant time.

    A fingerprint depends only on the words, so it is consistent across tasks without a shared
    dictionary.
    """

    def __init__(self, word_hashes: np.ndarray, seed: int = 0) -> None:
        base, salt = random_uint64(seed, 2)
        # A base of 5 modulo 8 has the longest period modulo a power of two.
        base = int(base) & ~7 | 5
        count = len(word_hashes) + 1
        self._undo_shift = np.cumprod(
            np.full(count, pow(base, -1, 1 << 64), dtype=np.uint64)
        )
        terms = mix64(word_hashes ^ salt) * np.cumprod(
            np.full(count - 1, base, dtype=np.uint64)
        )
        self._sums = np.zeros(count, dtype=np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo_shift[starts])


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercase ``size``-word shingles and their per-text bounds.

    A text with fewer words, including an empty text, produces one shingle of all its words.
    """
    words = Words.between_spaces(pc.utf8_lower(texts))
    counts = np.maximum(words.counts - size + 1, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, size), counts)
    return PhraseFingerprints(words.hashes())(starts, ends), sizes_to_bounds(counts)


def letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters in lowercase UTF-8.

    All non-ASCII characters count as letters except Latin-1 controls and symbols (U+0080 to U+00BF)
    and general punctuation (U+2000 to U+203F).
    """
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    is_letter[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return is_letter


def _decode_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, size and code point of each three- or four-byte UTF-8 character."""
    starts = np.flatnonzero(data >= 0xE0)
    is_four_byte = data[starts] >= 0xF0
    trailing_bits = [
        data.take(starts + offset, mode="clip").astype(np.int32) & 0x3F
        for offset in (1, 2, 3)
    ]
    code_points = (
        (data[starts].astype(np.int32) & 0x0F) << 12
        | trailing_bits[0] << 6
        | trailing_bits[1]
    )
    return (
        starts,
        3 + is_four_byte,
        np.where(is_four_byte, code_points << 6 | trailing_bits[2], code_points),
    )


def _in_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.logical_or.reduce(
        [(code_points >= low) & (code_points <= high) for low, high in ranges]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(mix64(content) + remaining.view(np.uint64) * GOLDEN_GAMMA)

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = hash_blocks(
        starts[span_indices] + block_offsets, sizes[span_indices] - block_offsets
    )
    hashes[long_spans] += sum_lists(tail_hashes, sizes_to_bounds(tail_block_counts))
    return hashes
