"""Helpers for iterative algorithms that repeat a join-and-aggregate step.

Checkpointing after every step would cost more than the small, later steps themselves. Several
steps are therefore batched into one plan, where Spark shuffles the edges once and reuses them.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.workspace import Saved, read_saved_tables, save

STEPS_PER_PLAN = 6

Step = Callable[[DataFrame], DataFrame]


def iterate_step(step: Step, start: DataFrame, num_steps: int) -> list[DataFrame]:
    """Apply ``step`` ``num_steps`` times and return the lazy result of each iteration."""
    results = [start]
    for _ in range(num_steps):
        results.append(step(results[-1]))
    return results[1:]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_levels(dfs: Iterable[DataFrame], first: int = 0) -> DataFrame:
    """Union the DataFrames, adding a ``level`` column that numbers them from ``first``.

    Spark divides the cores among a union's inputs, but then assigns co-partitioned inputs to the
    same few tasks. Regenerating the columns with ``inline`` keeps each level in separate tasks.
    """
    return union_all(
        df.selectExpr(f"inline(array(struct(*, {level} AS level)))")
        for level, df in enumerate(dfs, first)
    )


class Levels:
    """Checkpointed iteration results: level 0 is ``start``, level n + 1 is ``step`` applied to n.

    ``depth`` is the index of the ``last`` level, and ``sizes`` holds each level's row count.
    """

    def __init__(
        self, start: DataFrame, step: Step, num_steps: int = STEPS_PER_PLAN
    ) -> None:
        self.last = start
        self.sizes: list[int] = []
        self._step = step
        self._tables: list[Saved] = []
        self._store([start, *iterate_step(step, start, min(num_steps, STEPS_PER_PLAN))])
        while self.depth < num_steps:
            self.advance(min(num_steps - self.depth, STEPS_PER_PLAN))

    @property
    def depth(self) -> int:
        return len(self.sizes) - 1

    def advance(self, num_steps: int = STEPS_PER_PLAN) -> None:
        """Compute the next ``num_steps`` levels in a single plan and checkpoint them."""
        self._store(iterate_step(self._step, self.last, num_steps))

    def rows(self) -> DataFrame:
        """Return all levels computed so far, identified by a ``level`` column."""
        return read_saved_tables(self._tables)

    def _store(self, dfs: Sequence[DataFrame]) -> None:
        level_range = range(len(self.sizes), len(self.sizes) + len(dfs))
        metrics = {
            f"size_{level}": f"count_if(level = {level})" for level in level_range
        }
        table = save(union_levels(dfs, level_range.start), **metrics)
        self._tables.append(table)
        self.sizes += [table.metrics[name] for name in metrics]
        self.last = table.part(f"level = {self.depth}", self.sizes[-1]).drop("level")


def sum_levels(
    start: DataFrame, step: Step, value_columns: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Sum the non-negative ``value_columns`` over levels 0, 1, 2 ..., grouped by the other columns.

    Iteration stops at a level where no value exceeds ``tolerance``. Each plan writes only the delta
    from its own levels. Deltas are merged into the totals once they have over twice as many rows,
    so the small, later iterations do not rewrite the full result.
    """
    keys = [column for column in start.columns if column not in value_columns]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in value_columns]
    is_last_level = f"level = {STEPS_PER_PLAN}"
    last_sum_exprs = [
        F.expr(f"sum({name}) FILTER (WHERE {is_last_level}) AS last_{name}")
        for name in value_columns
    ]
    exceeds_tolerance = " OR ".join(
        f"last_{name} > {tolerance!r}D" for name in value_columns
    )
    has_last_value = f"last_{value_columns[0]} IS NOT NULL"
    metrics = {
        "growing": f"count_if({exceeds_tolerance})",
        "last": f"count_if({has_last_value})",
    }

    last_level, totals, deltas = start, None, []
    while True:
        levels_df = union_levels(
            iterate_step(step, last_level, STEPS_PER_PLAN), first=1
        )
        delta = save(
            levels_df.groupBy(*keys).agg(*sum_exprs, *last_sum_exprs), **metrics
        )
        converged = not delta.metrics["growing"]
        if (
            converged
            or sum(table.rows for table in deltas) > 2 * (totals or delta).rows
        ):
            deltas_df = read_saved_tables(
                [*deltas, delta] if converged else deltas
            ).select(*start.columns)
            combined = deltas_df.unionByName(totals.frame if totals else start)
            stale_tables = [*deltas, totals]
            totals = save(combined.groupBy(*keys).agg(*sum_exprs))
            for table in filter(None, stale_tables):
                table.release()
            deltas = []
        if converged:
            return totals.frame
        deltas.append(delta)
        last_level = delta.part(has_last_value, delta.metrics["last"]).selectExpr(
            *keys, *[f"last_{name} AS {name}" for name in value_columns]
        )
