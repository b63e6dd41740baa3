"""Exact state elimination for classes too large for one task and too dense for sparse reduction.

Eliminating states from such a class causes fill-in, so it is stored as square tiles of a dense
matrix. Block Gauss-Jordan elimination then takes one pass per block of states, and no task needs
more than three tiles at once. A block's exit probability is summed from the other tiles in its row,
never computed by subtraction, so the result is accurate however slowly the chain converges.

A tile stacks the transition matrices ``p`` and ``t`` (see ``reduction``). Non-negative column
blocks hold the class's internal states; negative ones hold the targets of its exit transitions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.numbering import with_row_number
from edgeloom.functions.skew import salted_join
from edgeloom.markov.dense import expected_visits
from edgeloom.plans.levels import union_all
from edgeloom.plans.workspace import Saved, materialize, save

TILE_STATES = 256

_TILES_PER_TASK = 16
_TILE_KEYS = ("piece", "i", "j")
# Operand roles in the tile update: own + first * second.
_ROLES = ("own", "first", "second")


class TiledClassSolver:
    """Eliminates all states of each class, given its transitions with a ``leaves`` exit flag.

    Every class must have at least one exit transition.
    """

    def __init__(self, transitions: DataFrame, tile_states: int) -> None:
        transitions = materialize(transitions)
        self._size = tile_states
        self._places = _places(transitions, tile_states)
        tiles = save(
            _build_tiles(transitions, self._places, tile_states),
            last="coalesce(max(i), -1)",
        )
        for block in range(tiles.metrics["last"] + 1):
            previous = tiles
            tiles = _eliminate_block(tiles, block, tile_states)
            previous.release()
        self._tiles = tiles.frame

    def exits(self) -> DataFrame:
        """Return direct transitions ``(src, dst, p, t)`` to the first state outside the class."""
        return self._cells("j < 0", self._size).drop("piece")

    def visits(self, from_first_only: bool = False) -> DataFrame:
        """Return ``(piece, src, dst, visits)``: expected visits to ``dst`` before the class exit.

        ``from_first_only`` keeps only the rows whose ``src`` is the smallest state in its class.
        """
        condition, num_rows = (
            ("j >= 0 AND i = 0", 1) if from_first_only else ("j >= 0", self._size)
        )
        return self._cells(condition, num_rows).selectExpr(
            "piece", "src", "dst", "p AS visits"
        )

    def _cells(self, condition: str, num_rows: int) -> DataFrame:
        size = self._size

        def unpack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (tile for batch in batches for tile in batch.to_struct_array()):
                p, t = _decode_tiles(tile["cells"].as_py(), size)[:, :num_rows]
                idx = row, column = np.nonzero(p)
                keys = {key: pa.repeat(tile[key], len(row)) for key in _TILE_KEYS}
                yield pa.record_batch(
                    keys | {"row": row, "column": column, "p": p[idx], "t": t[idx]}
                )

        tiles = self._tiles.where(condition).drop("sums")
        schema = f"{_key_schema(tiles)}, row BIGINT, column BIGINT, p DOUBLE, t DOUBLE"
        positions = self._places.drop("leaves")
        return (
            tiles.mapInArrow(unpack_tiles, schema)
            .join(positions.toDF("piece", "src", "i", "row"), ["piece", "i", "row"])
            .join(
                positions.toDF("piece", "dst", "j", "column"), ["piece", "j", "column"]
            )
            .select("piece", "src", "dst", "p", "t")
        )


def _places(transitions: DataFrame, size: int) -> DataFrame:
    """Return matrix positions ``(piece, leaves, id, block, slot)`` for internal and exit states."""
    internal_states = transitions.selectExpr("piece", "false AS leaves", "src AS id")
    states = internal_states.union(
        transitions.select("piece", "leaves", "dst")
    ).distinct()
    numbered = with_row_number(states, states.columns, "number")
    offsets = numbered.groupBy("piece", "leaves").agg(F.expr("min(number) AS first"))
    block_expr = f"(number - first) DIV {size}"
    return materialize(
        salted_join(numbered, offsets, ["piece", "leaves"]).selectExpr(
            *states.columns,
            f"if(leaves, -1 - {block_expr}, {block_expr}) AS block",
            f"(number - first) % {size} AS slot",
        )
    )


def _build_tiles(transitions: DataFrame, positions: DataFrame, size: int) -> DataFrame:
    def fill_tile(cells: pa.Table) -> pa.Table:
        tile = np.zeros((2, size, size))
        row, column, p, t = (
            cells[name].to_numpy() for name in ("row", "column", "p", "t")
        )
        tile[:, row, column] = p, t
        return _encode_tile(cells, tile)

    rows = positions.where("NOT leaves").drop("piece", "leaves").toDF("src", "i", "row")
    columns = positions.toDF("piece", "leaves", "dst", "j", "column")
    cells = transitions.join(rows, "src").join(columns, ["piece", "leaves", "dst"])
    return (
        cells.drop("src", "dst")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(fill_tile, _tile_schema(cells))
    )


def _eliminate_block(saved_tiles: Saved, block: int, size: int) -> Saved:
    """Redirect transitions into a block to its successors, leaving visit counts in its column."""

    def invert_pivot(row: pa.Table) -> pa.Table:
        p, t = _decode_tiles(
            next(iter(row["cells"].drop_null().to_pylist()), None), size
        )
        exit_p = np.reshape(row["sums"].drop_null().to_pylist(), (-1, size)).sum(axis=0)
        is_padding = exit_p + p.sum(axis=1) == 0
        visits = expected_visits(p, exit_p + is_padding)
        return _encode_tile(row, np.stack([visits, visits @ t @ visits]))

    def multiply_add(terms: pa.Table) -> pa.Table:
        by_role = dict(
            zip(terms["role"].to_pylist(), terms["cells"].to_pylist(), strict=True)
        )
        addend, (p, t), (next_p, next_t) = (
            _decode_tiles(by_role.get(role), size) for role in _ROLES
        )
        return _encode_tile(
            terms, addend + np.stack([p @ next_p, t @ next_p + p @ next_t])
        )

    def apply_per_tile(
        df: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        groups = df.repartition(num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        return groups.applyInArrow(func, _tile_schema(df))

    def replicate(
        operands: DataFrame, role: str, targets: DataFrame, *keys: str
    ) -> DataFrame:
        """Copy tiles to targets by merge join: zeros compress so well that file sizes mislead Spark."""
        payload = operands.select(*keys, F.lit(role).alias("role"), "cells").hint(
            "merge"
        )
        return targets.repartition(num_tasks, *keys).join(payload, list(keys))

    tiles = saved_tiles.frame
    parallelism = tiles.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(parallelism, saved_tiles.rows), saved_tiles.rows // _TILES_PER_TASK
    )
    pivot_row = tiles.where(f"i = {block}")
    other_rows = tiles.where(f"i <> {block}")
    diagonal = pivot_row.selectExpr(
        "piece",
        "i",
        f"if(j = {block}, cells, NULL) AS cells",
        f"if(j > {block} OR j < 0, sums, NULL) AS sums",
    )
    pivots = save(apply_per_tile(diagonal.withColumn("j", F.col("i")), invert_pivot))

    off_diag = pivot_row.where(f"j <> {block}").selectExpr(
        *_TILE_KEYS, "'second' AS role", "cells"
    )
    scaled = off_diag.unionByName(
        replicate(pivots.frame, "first", off_diag.select(*_TILE_KEYS), "piece")
    )
    new_row = save(apply_per_tile(scaled, multiply_add).union(pivots.frame))

    pivot_column = other_rows.where(f"j = {block}")
    update_keys = pivot_column.select("piece", "i").join(
        new_row.frame.select("piece", "j"), "piece"
    )
    terms = [
        other_rows.where(f"j <> {block}").selectExpr(
            *_TILE_KEYS, "'own' AS role", "cells"
        ),
        replicate(pivot_column, "first", update_keys, "piece", "i"),
        replicate(new_row.frame, "second", update_keys, "piece", "j"),
    ]
    updated = save(apply_per_tile(union_all(terms), multiply_add).union(new_row.frame))
    pivots.release()
    new_row.release()
    return updated


def _decode_tiles(cells: bytes | None, size: int) -> np.ndarray:
    """Deserialize a tile's ``p`` and ``t`` matrices, returning zeros for a missing tile."""
    return (
        np.frombuffer(cells).reshape(2, size, size)
        if cells
        else np.zeros((2, size, size))
    )


def _encode_tile(group: pa.Table, matrices: np.ndarray) -> pa.Table:
    payload = {"cells": [matrices.tobytes()], "sums": [matrices[0].sum(axis=1)]}
    return pa.table({key: group[key][:1] for key in _TILE_KEYS} | payload)


def _key_schema(df: DataFrame) -> str:
    return f"piece {dict(df.dtypes)['piece']}, i BIGINT, j BIGINT"


def _tile_schema(df: DataFrame) -> str:
    return f"{_key_schema(df)}, cells BINARY, sums ARRAY<DOUBLE>"
