"""Texts as weighted sets of word shingles, and their exact similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from edgeloom.llm.arrays import parent_indices, run_bounds, sum_lists
from edgeloom.llm.words import hash_shingles

# Prevents rounding error from rejecting a similarity exactly equal to the threshold.
TOLERANCE = 1e-9

_MATRIX_CELLS = 1 << 21


@dataclass
class ShingleSets:
    """Each text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, size: int, weighted: bool
    ) -> "ShingleSets":
        """Build shingle sets with weights of 1 + ln(count), or uniform ones if not ``weighted``.

        Log scaling keeps a frequently repeated line from outweighing the rest of a text.
        """
        hashes, bounds = hash_shingles(texts, size)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            hashes[start:end].sort()
        runs = run_bounds(hashes, parent_indices(np.diff(bounds)))
        weights = 1 + np.log(np.diff(runs)) if weighted else np.ones(len(runs) - 1)
        bounds = np.searchsorted(runs, bounds)
        weights /= np.repeat(sum_lists(weights, bounds), np.diff(bounds))
        return cls(hashes[runs[:-1]], weights, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the text index of each element."""
        return parent_indices(np.diff(self.bounds))

    def similarity(self, left_index: int, right_index: int) -> float:
        """Return the probability Jaccard index of two texts (Moulton and Jiang, 2018).

        This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the shared elements ``i``,
        which reduces to the standard Jaccard index for uniform weights. With elements sorted by
        ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it.
        """
        left, right = (
            slice(*self.bounds[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.elements[right], self.elements[left])
        is_shared = (
            self.elements[right].take(positions, mode="clip") == self.elements[left]
        )
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - np.cumsum(x)
        y_prefix_sum = 1 - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def classes(self, threshold: float) -> np.ndarray:
        """Return the smallest index in each text's connected component of the similarity graph."""
        is_candidate = self._may_reach(threshold)
        roots = np.full(len(self), -1)
        for root in range(len(self)):
            if roots[root] >= 0:
                continue
            roots[root], stack = root, [root]
            while stack:
                current = stack.pop()
                for candidate in np.flatnonzero(is_candidate[current] & (roots < 0)):
                    if self.similarity(current, candidate) >= threshold - TOLERANCE:
                        roots[candidate] = root
                        stack.append(candidate)
        return roots

    def _may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of candidate pairs, pruned by an upper bound from one matrix product.

        If the shared elements account for fractions ``a`` and ``b`` of the two texts' weights, the
        similarity is at most ``1 / (1/a + 1/b - 1)``.
        """
        order = np.argsort(self.elements)
        doc_freqs = np.diff(run_bounds(self.elements[order]))
        order = order[np.repeat(doc_freqs > 1, doc_freqs)]
        columns = parent_indices(doc_freqs[doc_freqs > 1])
        rows = self.owners()[order]
        weights = self.weights[order]

        overlap = np.zeros((len(self), len(self)))
        num_columns = np.count_nonzero(doc_freqs > 1)
        block_width = _MATRIX_CELLS // len(self) + 1
        for start in range(0, num_columns, block_width):
            block = slice(*np.searchsorted(columns, [start, start + block_width]))
            matrix = np.zeros((len(self), min(block_width, num_columns - start)))
            matrix[rows[block], columns[block] - start] = weights[block]
            overlap += matrix @ np.sign(matrix).T
        product = overlap * overlap.T
        return (product > 0) & (
            product >= (threshold - 2 * TOLERANCE) * (overlap + overlap.T - product)
        )
