"""Store a tokenised corpus as wavelet matrices, one compressed file per shard.

Each shard is a single-row Parquet file, so Spark can commit and read it on any file system. The row
holds the bit planes of consecutive whole documents, along with their ids and start offsets. The
same files support training (``documents``), random access for spot checks (``access``) and corpus
search (``count``, ``occurrences``).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.arrays import sizes_to_bounds, to_binary
from edgeloom.llm.documents import SLICE_BYTES, select_document_texts, iter_text_slices
from edgeloom.llm.tokenization import TOKEN, Encoder, Tokenizer
from edgeloom.llm.wavelet import WaveletMatrix

# ``start`` is the shard's token offset within its ``part``, the partition written by one task.
_SHARD_SCHEMA = (
    "start BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, bounds ARRAY<BIGINT>,"
    " alphabet ARRAY<BIGINT>, planes BINARY"
)
_FILE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


@dataclass
class _Shard:
    start: int
    doc_ids: np.ndarray
    bounds: np.ndarray
    matrix: WaveletMatrix

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


class TokenStore:
    """A folder of token shards. Positions are corpus-wide token offsets in ``doc_id`` order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._shards = spark.read.schema(f"{_SHARD_SCHEMA}, part INT").parquet(folder)

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer: Tokenizer,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> "TokenStore":
        """Write each document's token ids, followed by ``end_id``, to a new folder.

        A shard is flushed at a document boundary soon after reaching ``shard_tokens`` tokens. A
        null or empty text is stored as just ``end_id``. Rows with a null id are dropped, rows with
        the same id are all stored, ordered by text, and other columns are ignored. Empty input
        creates an empty store.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(tokenizer)
            buffer = []
            start = 0
            end = 0
            for batch in iter_text_slices(batches, min(shard_tokens, SLICE_BYTES)):
                ids, bounds = encoder.encode(batch["text"], end_id)
                buffer.append((np.array(batch["doc_id"]), np.diff(bounds), ids))
                end += len(ids)
                if end - start >= shard_tokens:
                    yield _build_shard_row(start, buffer)
                    buffer, start = [], end
            if buffer:
                yield _build_shard_row(start, buffer)

        partitioned = select_document_texts(documents).repartitionByRange("doc_id")
        shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            build_shards, _SHARD_SCHEMA
        )
        shards = shards.withColumn("part", F.spark_partition_id())
        shards.write.options(**_FILE_OPTIONS).parquet(folder)
        return cls(documents.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``; ids are little-endian 32-bit integers."""

        def decode_shard(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary(
                    shard.matrix.tokens().astype(TOKEN, copy=False), shard.bounds
                ),
            }

        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        return self._for_each(self._shards, decode_shard, schema)

    def access(self, start: int, end: int) -> DataFrame:
        """Return ``(position, doc_id, token)`` for positions in ``[start, end)``.

        Partitions outside the range are skipped using Parquet statistics.
        """

        def read_range(shard: _Shard) -> dict:
            low, high = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.length
            )
            positions = np.arange(low, high)
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids[shard.owners(positions)],
                "token": shard.matrix.access(positions),
            }

        part_ids = [
            part
            for part, (low, high) in self._parts.items()
            if low < end and high > start
        ]
        shards = self._shards.where(F.col("part").isin(part_ids))
        return self._for_each(
            shards, read_range, "position BIGINT, doc_id BIGINT, token BIGINT"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``(token, occurrences)`` per token, using two rank queries per plane and shard."""
        unique_tokens = np.unique(np.array(tokens, dtype=np.int64))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [shard.matrix.count(token) for token in unique_tokens]
            return {
                "token": unique_tokens,
                "occurrences": np.array(counts, dtype=np.int64),
            }

        shard_counts = self._for_each(
            self._shards, count_in_shard, "token BIGINT, occurrences BIGINT"
        )
        return shard_counts.groupBy("token").agg(
            F.expr("sum(occurrences) AS occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` for every occurrence of a token id."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = shard.owners(positions)
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids[doc_indices],
                "offset": positions - shard.bounds[doc_indices],
            }

        shards = self._shards.where(F.array_contains("alphabet", token))
        return self._for_each(
            shards, find_occurrences, "position BIGINT, doc_id BIGINT, offset BIGINT"
        )

    @cached_property
    def _parts(self) -> dict[int, tuple[int, int]]:
        """The position range of each partition. Only one total per write task is collected."""
        sizes = dict(sorted(self._shards.groupBy("part").sum("n_tokens").collect()))
        ends = accumulate(sizes.values())
        return {
            part: (end - sizes[part], end)
            for part, end in zip(sizes, ends, strict=True)
        }

    def _for_each(
        self, shards: DataFrame, func: Callable[[_Shard], dict], schema: str
    ) -> DataFrame:
        part_ranges = self._parts

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(
                        func(_open(row, part_ranges[row["part"].as_py()][0]))
                    )

        return shards.mapInArrow(map_shards, schema)


def _build_shard_row(
    start: int, buffer: list[tuple[np.ndarray, ...]]
) -> pa.RecordBatch:
    doc_ids, sizes, ids = map(np.concatenate, zip(*buffer, strict=True))
    matrix = WaveletMatrix.of(ids)
    return pa.record_batch(
        {
            "start": [start],
            "n_tokens": [len(ids)],
            "doc_ids": [doc_ids],
            "bounds": [sizes_to_bounds(sizes)],
            "alphabet": [matrix.alphabet],
            "planes": [matrix.to_bytes()],
        }
    )


def _open(row: pa.StructScalar, part_start: int) -> _Shard:
    arrays = [row[name].values.to_numpy() for name in ("doc_ids", "bounds", "alphabet")]
    doc_ids, bounds, alphabet = arrays
    matrix = WaveletMatrix.from_bytes(
        alphabet, row["planes"].as_py(), row["n_tokens"].as_py()
    )
    return _Shard(part_start + row["start"].as_py(), doc_ids, bounds, matrix)
