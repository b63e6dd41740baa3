"""A wavelet matrix (Information Systems 47, 2015), the storage layout for one shard of token ids.

Tokens are mapped to dense codes within the shard. Plane 0 holds the most significant bit of every
code. Each later plane holds the next bit, after a stable partition by the previous plane's bits,
zeros first. Rank and select on the planes then answer queries without decoding the sequence.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from edgeloom.llm.arrays import sizes_to_bounds

_WORD = np.dtype("<u8")


class BitPlane:
    """A bit vector packed into 64-bit words, with at least one trailing padding bit."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        self.words = words
        self.length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack an array of booleans."""
        packed = np.zeros((len(bits) // 64 + 1) * 8, dtype=np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view(_WORD), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack all bits."""
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        ones = self._ones_before
        prefix_counts = ones if bit else 64 * np.arange(len(ones)) - ones
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        to_skip = ranks - prefix_counts[word_indices]
        offsets = np.zeros(len(word_indices), dtype=np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            lower_half_counts = np.bitwise_count(
                (words >> offsets) & np.uint64((1 << width) - 1)
            )
            in_upper_half = to_skip >= lower_half_counts
            to_skip -= lower_half_counts * in_upper_half
            offsets += np.uint64(width) * in_upper_half
        return 64 * word_indices + offsets.astype(np.int64)

    def follow(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map each position to the next plane, assuming it holds the given bit."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_bounds(np.bitwise_count(self.words).astype(np.int64))


class WaveletMatrix:
    """A non-empty sequence over the sorted token ids in ``alphabet``."""

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]) -> None:
        self.alphabet = alphabet
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a token sequence."""
        present = np.bincount(tokens) > 0
        alphabet = np.flatnonzero(present)
        codes = (np.cumsum(present) - 1).astype(np.min_scalar_type(len(alphabet)))[
            tokens
        ]
        planes = []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    @classmethod
    def from_bytes(
        cls, alphabet: np.ndarray, data: bytes, length: int
    ) -> "WaveletMatrix":
        """Deserialise the output of ``to_bytes`` for a sequence of ``length`` tokens."""
        rows = np.frombuffer(data, _WORD).reshape(-1, length // 64 + 1)
        return cls(alphabet, [BitPlane(words, length) for words in rows])

    def to_bytes(self) -> bytes:
        """Serialise the planes as concatenated bytes."""
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def tokens(self) -> np.ndarray:
        """Decode the whole sequence by inverting each stable partition, last plane first."""
        codes = np.zeros(self.length, dtype=np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self.alphabet.astype(np.uint32)[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), dtype=np.int64)
        for plane in self.planes:
            bits = plane.rank(positions + 1) - plane.rank(positions)
            codes = 2 * codes + bits
            positions = plane.follow(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        low, high = self._final_range(token, start, self.length if end is None else end)
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._final_range(token, 0, self.length))
        for plane, bit in reversed(list(self._path(token))):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, token: int, start: int, end: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, end)`` to their range after the last plane."""
        bounds = np.array([start, end if token in self.alphabet else start])
        for plane, bit in self._path(token):
            bounds = plane.follow(bounds, bit)
        return bounds

    def _path(self, token: int) -> Iterator[tuple[BitPlane, int]]:
        code = int(np.searchsorted(self.alphabet, token))
        for depth, plane in enumerate(self.planes, 1):
            yield plane, code >> (len(self.planes) - depth) & 1
