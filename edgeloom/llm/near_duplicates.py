"""Near-duplicate detection using ProbMinHash (Ertl, 2020) over weighted word shingles."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import top_n_per_group
from edgeloom.llm.arrays import GOLDEN_GAMMA, mix64
from edgeloom.llm.documents import has_duplicate_ids
from edgeloom.llm.shingle_sets import ShingleSets
from edgeloom.llm.similarity import similarity_classes

_MAX_ARRIVALS_PER_BATCH = 1 << 19


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 6,
) -> DataFrame:
    """Return ``(doc_id, class_id)``, where ``class_id`` is the smallest id in the class.

    Two documents are linked if the exact probability Jaccard index of their lower-cased, weighted
    shingles is at least ``threshold``; classes are the connected components. The default LSH bands
    have a false negative rate of 1 in 16,000 at similarity 0.8, and 1 in 30 billion at 0.9.

    A text shorter than a shingle matches only texts with the same words, so null and empty texts
    form one class. Rows with a null id are dropped. Rows with the same id count as one document,
    which merges the classes of all its texts. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    shingle_fn = partial(ShingleSets.of, size=shingle_words, weighted=True)
    signature_fn = partial(prob_minhash, registers=bands * band_rows)
    return similarity_classes(documents, shingle_fn, signature_fn, bands, threshold)


def deduplicate_by_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep each class's representative. For duplicate ids, keep the row whose text sorts last."""
    representative_ids = classes.where("doc_id = class_id").select("doc_id")
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    if has_duplicate_ids(documents):
        rows = top_n_per_group(rows, ["doc_id"], [F.desc("row.text")], 1)
    return rows.join(representative_ids, "doc_id", "semi").select("row.*")


def prob_minhash(sets: ShingleSets, registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each text.

    The chance that two signatures match in a register is the texts' probability Jaccard index.
    Each element drives a Poisson process seeded by its hash, with its weight as the rate. Each
    arrival is assigned to a random register, which keeps its earliest arrival. An element stops
    once its time passes that of every register of its text, usually after one or two arrivals.
    """
    min_times = np.full(len(sets) * registers, np.inf)
    register_hashes = np.zeros(len(min_times), dtype=np.uint64)
    seeds = sets.elements
    rates = sets.weights
    text_indices = sets.owners()
    last_times, num_arrivals = np.zeros(len(seeds)), 0

    while len(seeds):
        # Short texts have few elements that each need many arrivals, so grow the batch size.
        batch_size = max(
            1, min(num_arrivals // 2, _MAX_ARRIVALS_PER_BATCH // len(seeds))
        )
        counters = np.arange(
            num_arrivals + 1, num_arrivals + batch_size + 1, dtype=np.uint64
        )
        draws = mix64(seeds + counters[:, None] * GOLDEN_GAMMA)
        uniform = ((draws >> np.uint64(32)).view(np.int64) + 0.5) / 2**32
        times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
        slots = text_indices * registers + (
            (draws.view(np.int64) & 0xFFFFFFFF) * registers >> 32
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = min_times[slots] == times
        register_hashes[slots[is_min]] = draws[is_min]

        stop_times = min_times.reshape(-1, registers).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[text_indices])
        seeds = seeds[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = times[-1][active]
        num_arrivals = num_arrivals + batch_size
    return mix64(register_hashes).reshape(-1, registers)
