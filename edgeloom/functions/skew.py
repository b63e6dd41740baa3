"""Salted joins that distribute the rows of a hot key across many tasks.

Each row of a hot key gets one of several salts, and matching rows on the other side are replicated
once per salt. Other keys are not replicated. If Spark can broadcast either side there is no shuffle
to balance, so hot key detection is skipped and a regular join is used.

Salts are deterministic functions of column values. A retried task therefore sends every row to the
same partition, and Spark can still push predicates through the join down to the scans.
"""

import copy
import math
import threading
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.sizing import estimated_bytes, fits_broadcast, shuffle_partitions

MIN_HOT_ROWS = 2_000

_SALTS_PER_PARTITION = 4
# A few hundred sampled rows per shuffle partition detect any key that would fill half a partition.
_SAMPLE_BYTES_PER_PARTITION = 8_192
_MIN_SAMPLE_SHARE = 0.001


class _SkewStats(NamedTuple):
    salts: dict[int, int]
    has_copies: bool


class HotKeys:
    """Detects and salts key values that would fill half a shuffle partition on their own.

    The number of hot keys is at most twice the partition count. ``spread_by`` names the columns
    that distinguish rows with the same key, and defaults to all hashable columns.
    """

    def __init__(
        self, df: DataFrame, *keys: str, spread_by: Sequence[str] | None = None
    ) -> None:
        self.frame = df
        self._keys = keys
        self._spread_by = spread_by
        self._lock = threading.Lock()

    @property
    def salts(self) -> dict[int, int]:
        """The salt count for each hot key hash, estimated from a sample on first access."""
        with self._lock:
            return self._findings.salts

    @property
    def has_copies(self) -> bool:
        """Whether duplicates on the key and ``spread_by`` columns also exceed the hot threshold."""
        with self._lock:
            return self._findings.has_copies

    def salt_count(self, *keys: str) -> Column:
        """Return an expression for the salt count of these key columns: 1 unless the key is hot."""
        hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.salts.items():
            hashes_by_count[count].append(f"{key_hash}L")
        cases = [
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in hashes_by_count.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)

    def split(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        except_for: "HotKeys | None" = None,
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt both sides of a join on ``keys``. Return them and the salt columns to join on.

        ``skewed_df`` contains the hot keys, and its salt is derived from ``spread_by``.
        Keys that are hot in ``except_for`` are skipped.
        """
        if self._is_small or fits_broadcast(other_df) or not self.salts:
            return skewed_df, other_df, []
        if any(
            skewed_df.schema[key].dataType != other_df.schema[key].dataType
            for key in keys
        ):
            raise TypeError(f"both sides must have the same types for {list(keys)}")
        salt = f"_salt_{sum(name.startswith('_salt_') for name in skewed_df.columns)}"
        count = self.salt_count(*keys)
        if except_for:
            count = F.when(except_for.salt_count(*keys) > 1, 1).otherwise(count)
        if self.has_copies:
            skewed_df = _salt_duplicate_rows(skewed_df, keys, salt, count)
        else:
            skewed_df = skewed_df.withColumn(
                salt, F.pmod(F.hash(*keys, *spread_by), count)
            )
        return (
            skewed_df,
            other_df.withColumn(salt, F.explode(F.sequence(F.lit(0), count - 1))),
            [salt],
        )

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.frame)

    @cached_property
    def _findings(self) -> _SkewStats:
        if self._is_small:
            return _SkewStats({}, False)
        num_partitions = shuffle_partitions(self.frame.sparkSession)
        fraction = (
            _SAMPLE_BYTES_PER_PARTITION
            * num_partitions
            / max(estimated_bytes(self.frame), 1)
        )
        fraction = min(max(fraction, _MIN_SAMPLE_SHARE), 1.0)
        spread_by = (
            _hashable_columns(self.frame)
            if self._spread_by is None
            else self._spread_by
        )
        hashes = self.frame.select(
            F.xxhash64(*self._keys), F.xxhash64(*self._keys, *spread_by)
        )
        counts = (
            hashes.toDF("key", "row")
            .sample(fraction, seed=0)
            .rollup("key", "row")
            .count()
        )
        # The largest count is the rollup's grand total, which is the sample size.
        top_counts = counts.orderBy(F.desc("count"), "key", "row").take(
            4 * num_partitions + 1
        )
        rows_per_partition = (
            top_counts[0]["count"] / num_partitions if top_counts else 0
        )
        hot_threshold = max(rows_per_partition / 2, MIN_HOT_ROWS * fraction)
        hot_counts = [
            entry for entry in top_counts[1:] if entry["count"] > hot_threshold
        ]
        # Round up to powers of two to limit distinct salt counts and keep the expression small.
        salts = {
            key_hash: 2
            ** math.ceil(
                math.log2(_SALTS_PER_PARTITION * row_count / rows_per_partition)
            )
            for key_hash, row_hash, row_count in hot_counts
            if row_hash is None
        }
        return _SkewStats(salts, has_copies=len(hot_counts) > len(salts))


class _HotEndpoints(HotKeys):
    """Vertices that are hot at either edge endpoint. A pair is hot if both of its vertices are."""

    def __init__(self, *ends: HotKeys) -> None:
        super().__init__(ends[0].frame)
        self._ends = ends

    def salt_count(self, *keys: str) -> Column:
        return reduce(F.least, map(super().salt_count, keys))

    @cached_property
    def _findings(self) -> _SkewStats:
        salts = dict(sorted(entry for end in self._ends for entry in end.salts.items()))
        return _SkewStats(salts, any(end.has_copies for end in self._ends))


def _salt_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], salt: str, count: Column
) -> DataFrame:
    """Count duplicate rows and spread them evenly across salts, as hashing cannot separate them."""
    columns = [f"`{name}`" for name in rows.columns]
    row_count = F.col("_copies")
    salt_offset = F.col("_turn")
    counts_per_salt = (
        rows.groupBy(*columns)
        .agg(F.expr("count(1) AS _copies"))
        .withColumn(
            "_turn", F.explode(F.sequence(F.lit(0), F.least(row_count, count) - 1))
        )
        .withColumn(
            salt,
            F.pmod(F.hash(*_hashable_columns(rows)) + salt_offset, count).cast("int"),
        )
        .withColumn("_copies", F.ceil((row_count - salt_offset) / count))
    )
    repartitioned = counts_per_salt.repartition(
        shuffle_partitions(rows.sparkSession), *keys, salt
    )
    return repartitioned.withColumn(
        "_turn", F.explode(F.sequence(F.lit(1), row_count))
    ).select(*columns, salt)


def _hashable_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type]


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join on a key that may be hot in ``skewed_df``. The result matches a regular join.

    Hot keys are detected by sampling ``skewed_df``. If it is expensive to compute, pass ``hot``
    built from a materialized table with the same skew.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if spread_by is None:
        spread_by = _hashable_columns(skewed_df)
    hot = hot or HotKeys(skewed_df, *keys, spread_by=spread_by)
    skewed_df, other_df, salt_columns = hot.split(skewed_df, other_df, keys, spread_by)
    joined = skewed_df.join(other_df, keys + salt_columns, how)
    return joined.drop(*salt_columns) if salt_columns else joined


class Hubs:
    """Hot vertices at each endpoint of an edge table, used to salt edge-to-vertex joins."""

    def __init__(self, edges: DataFrame) -> None:
        self.at = {
            end: HotKeys(edges, end, spread_by=("src", "dst")) for end in ("src", "dst")
        }
        self.anywhere: HotKeys = _HotEndpoints(*self.at.values())

    def undirected(self) -> "Hubs":
        """Return the hubs of the same edges, ignoring direction. Does not trigger a Spark job."""
        hubs = copy.copy(self)
        hubs.at = dict.fromkeys(self.at, self.anywhere)
        return hubs

    def join(
        self, edges: DataFrame, values: DataFrame, end: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``edges`` to ``values``, matching ``end`` (``src`` or ``dst``) to ``id``."""
        values = values.withColumnRenamed("id", end)
        return salted_join(
            edges, values, end, how, hot=self.at[end], spread_by=("src", "dst")
        )

    def join_ends(
        self, edges: DataFrame, values: DataFrame, column: str, how: str = "inner"
    ) -> DataFrame:
        """Add a ``values`` column for both endpoints, as ``src_<column>`` and ``dst_<column>``."""
        for end in ("src", "dst"):
            endpoint_values = values.selectExpr("id", f"`{column}` AS `{end}_{column}`")
            edges = self.join(edges, endpoint_values, end, how)
        return edges

    def among(self, edges: DataFrame, vertices: DataFrame) -> DataFrame:
        """Keep the edges whose endpoints are both in ``vertices``."""
        ids = vertices.select("id")
        valid_edges = self.join(
            self.join(edges, ids, "src", "semi"), ids, "dst", "semi"
        )
        return valid_edges.selectExpr(*[f"`{column}`" for column in edges.columns])


class JoinSide(NamedTuple):
    """One side of a many-to-many join: its rows, hot keys and the columns used to derive salts."""

    rows: DataFrame
    hot: HotKeys
    spread_by: Sequence[str]


def many_to_many_join(left: JoinSide, right: JoinSide, *keys: str) -> DataFrame:
    """Inner-join on a key that may be hot on either side.

    A key that is hot on both sides is salted by its right rows only, so those are never replicated.
    """
    right_df, left_df, right_salts = right.hot.split(
        right.rows, left.rows, keys, right.spread_by
    )
    left_df, right_df, left_salts = left.hot.split(
        left_df,
        right_df,
        keys,
        left.spread_by,
        except_for=right.hot if right_salts else None,
    )
    joined = left_df.join(right_df, [*keys, *right_salts, *left_salts])
    return (
        joined.drop(*right_salts, *left_salts) if right_salts or left_salts else joined
    )


def chain_join(
    first: DataFrame, second: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join the materialized tables ``first(src, via, ...)`` and ``second(via, dst, ...)``.

    Both are sampled for hot values of the join key ``via``. Pass ``hot`` if the hot keys of
    ``second`` are known and ``first`` has no others.
    """
    if hot:
        return salted_join(second, first, "via", hot=hot, spread_by=["dst"])
    return many_to_many_join(
        JoinSide(first, HotKeys(first, "via"), ["src"]),
        JoinSide(second, HotKeys(second, "via"), ["dst"]),
        "via",
    )
