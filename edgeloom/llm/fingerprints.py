"""MinHash fingerprints (Broder, 1997): compact signatures for estimating text similarity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    get_bytes_and_bounds,
    mix64,
    random_uint64,
    iter_bounded_slices,
    to_binary,
)
from edgeloom.llm.documents import text_or_empty
from edgeloom.llm.shingle_sets import ShingleSets
from edgeloom.llm.similarity import similarity_classes
from edgeloom.llm.words import hash_shingles

_REGISTER = np.dtype("<u4")
# Every permutation scans all shingles in a slice, so they should fit in the fastest CPU caches.
_SLICE_BYTES = 1 << 18


def fingerprint(
    text: Column | str, num_permutations: int = 128, shingle_words: int = 5
) -> Column:
    """Return the binary MinHash of a text's lowercase word shingles, 4 bytes per permutation.

    Identical texts have identical fingerprints. A text shorter than a shingle counts as one
    shingle, and null text is treated as an empty string.
    """

    @F.arrow_udf("binary")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(get_bytes_and_bounds(texts)[1], _SLICE_BYTES)
        hashed_slices = (
            hash_shingles(texts[row_slice], shingle_words) for row_slice in slices
        )
        signatures = [
            minhash(hashes, bounds, num_permutations)
            for hashes, bounds in hashed_slices
        ]
        return to_binary(np.concatenate(signatures))

    return minhash_udf(text_or_empty(text))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""
    width = F.lit(_REGISTER.itemsize)
    positions = F.sequence(F.lit(1), F.length(left), width)
    matches = F.filter(
        positions, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return F.size(matches) / F.size(positions)


def fingerprint_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
) -> DataFrame:
    """Return ``(doc_id, class_id)`` by joining on LSH bands and verifying Jaccard similarity.

    A class is a connected component of pairs that meet ``threshold``, labeled with its smallest id.
    Null and empty texts form one class. Rows with a null id are dropped, and rows sharing an id
    count as one document, merging the classes of their texts. Extra columns are ignored, and empty
    input returns an empty result.
    """

    def compute_signatures(shingle_sets: ShingleSets) -> np.ndarray:
        return minhash(shingle_sets.elements, shingle_sets.bounds, bands * band_rows)

    build_shingles = partial(ShingleSets.of, size=shingle_words, weighted=False)
    return similarity_classes(
        documents, build_shingles, compute_signatures, bands, threshold
    )


def minhash(
    hashes: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each non-empty list's MinHash signature using universal multiply-add-shift hashing."""
    multipliers = random_uint64(1, num_permutations) | np.uint64(1)
    increments = random_uint64(2, num_permutations)
    minima = np.empty((num_permutations, len(bounds) - 1), dtype=np.uint64)
    permuted = np.empty_like(hashes)
    for row, multiplier, increment in zip(minima, multipliers, increments, strict=True):
        np.multiply(hashes, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, bounds[:-1], out=row)
    # Minima skew toward zero; mix them so that every stored bit helps distinguish texts.
    return mix64(minima.T).astype(_REGISTER)
