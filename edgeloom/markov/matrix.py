"""Sparse matrices as tables of cells ``(src, dst, value)``. Missing cells are zero."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.numbering import with_row_number
from edgeloom.functions.skew import Hubs, chain_join, salted_join
from edgeloom.graph import Graph
from edgeloom.operators.indexing import index_vertices
from edgeloom.operators.links import Links
from edgeloom.plans.levels import Levels, union_all
from edgeloom.plans.sizing import task_count
from edgeloom.plans.workspace import materialize, save

# Absolute tolerance when checking that a state's weights sum to 1.
SUM_TOLERANCE = 1e-9

# Dense rows are processed in chunks of this many cells to bound the size of each nonzero-cell map.
_RUN_CELLS = 256


def build_weight_cells(graph: Graph, weight_col: str = "weight") -> DataFrame:
    """Sum the finite, positive edge weights per pair of states, without normalizing them."""
    return _sum_edge_weights(graph.edges, weight_col)


def build_indexed_cells(graph: Graph, weight_col: str = "weight") -> DataFrame:
    """Return the weight cells as ``(i, j, value)``, with all states indexed by descending id."""
    state_indexes = index_vertices(graph.vertices.select("id"))
    cells = with_indexes(
        _sum_edge_weights(graph.edge_rows, weight_col), state_indexes, graph.hubs
    )
    return cells.select("i", "j", "value")


def build_transition_cells(graph: Graph, weight_col: str = "weight") -> DataFrame:
    """Return row-normalized transition probabilities. States with an empty row get a self-loop."""
    cells = build_weight_cells(graph, weight_col)
    totals = row_totals(cells)
    cells_with_totals = graph.hubs.join(cells, totals, "src")
    self_loops = graph.vertices.join(totals, "id", "anti").selectExpr("id", "id", "1D")
    return cells_with_totals.selectExpr("src", "dst", "value / total AS value").union(
        self_loops
    )


def row_totals(cells: DataFrame) -> DataFrame:
    """Return ``(id, total)`` for each non-empty matrix row."""
    return cells.groupBy(F.expr("src AS id")).agg(F.expr("sum(value) AS total"))


def sums_to_one(total_expr: str) -> str:
    """Return a SQL predicate that checks a sum of weights is 1 within floating-point tolerance."""
    return f"abs({total_expr} - 1) <= {SUM_TOLERANCE!r}D"


def check_stochastic(graph: Graph, weight_col: str = "weight") -> DataFrame:
    """Return ``(id, out_edges, bad_weights, total_weight, is_stochastic)`` for every state.

    Weights that are not numbers in [0, 1] count as ``bad_weights`` and are excluded from the total.
    """
    valid_weight_expr = (
        f"if(`{weight_col}` BETWEEN 0 AND 1, `{weight_col}`, NULL) AS good"
    )
    edges = graph.edges.selectExpr("src AS id", "1 AS edge", valid_weight_expr)
    weight_stats = (
        edges.union(graph.vertices.selectExpr("id", "NULL", "NULL"))
        .groupBy("id")
        .agg(
            F.expr("count(edge) AS out_edges"),
            F.expr("count(edge) - count(good) AS bad_weights"),
            F.expr("coalesce(sum(good), 0D) AS total_weight"),
        )
    )
    is_stochastic_expr = f"bad_weights = 0 AND {sums_to_one('total_weight')}"
    return weight_stats.selectExpr("*", f"{is_stochastic_expr} AS is_stochastic")


def with_indexes(cells: DataFrame, state_indexes: DataFrame, hubs: Hubs) -> DataFrame:
    """Add source index ``i`` and destination index ``j`` from an ``(id, index)`` lookup table."""
    indexed = hubs.join_ends(cells, state_indexes, "index")
    return indexed.withColumnsRenamed({"src_index": "i", "dst_index": "j"})


def elementwise_power(cells: DataFrame, exponent: int) -> DataFrame:
    """Raise each cell to a power. For the matrix power, see ``matrix_powers``."""
    _check_exponent(exponent)
    return cells.withColumn("value", F.expr(f"pow(value, {exponent})"))


def product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the unaggregated product of two materialized matrices, one row per term."""
    return chain_join(
        left.selectExpr("src", "dst AS via", "value AS factor"),
        right.selectExpr("src AS via", "dst", "value"),
    ).selectExpr("src", "dst", "factor * value AS value")


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the product of two materialized matrices."""
    return (
        product_terms(left, right)
        .groupBy("src", "dst")
        .agg(F.expr("sum(value) AS value"))
    )


def matrix_powers(cells: DataFrame, exponents: Iterable[int]) -> DataFrame:
    """Return ``(n, src, dst, value)`` for each matrix power n, using memoized repeated squaring."""
    power_cache = {1: materialize(cells)}

    def compute_power(n: int) -> DataFrame:
        if n in power_cache:
            return power_cache[n]
        left_exponent = n - 1 if n % 2 else n // 2
        return multiply(
            materialize_power(left_exponent), materialize_power(n - left_exponent)
        )

    def materialize_power(n: int) -> DataFrame:
        if n not in power_cache:
            power_cache[n] = materialize(compute_power(n))
        return power_cache[n]

    unique_exponents = sorted(set(exponents), reverse=True)
    _check_exponent(min(unique_exponents, default=0))
    return union_all(
        compute_power(n).selectExpr(f"{n} AS n", "src", "dst", "value")
        for n in unique_exponents
    )


def forecast(transitions: DataFrame, starts: DataFrame, moves: int) -> DataFrame:
    """Return ``(start_id, n, id, probability)`` for each step n from 1 to ``moves``.

    Only the rows of the start states are multiplied, which avoids computing full matrix powers.
    """
    _check_exponent(moves)
    links = Links(materialize(transitions))
    probability_expr = "sum(probability * value) AS probability"
    levels = Levels(
        starts.selectExpr("id AS start_id", "id", "1D AS probability"),
        lambda level: links.send(level, probability_expr, keys=["start_id"]),
        moves,
    )
    forecasts = levels.rows().where("level > 0")
    return forecasts.selectExpr("start_id", "level AS n", "id", "probability")


def build_dense_blocks(
    graph: Graph, group_col: str, weight_col: str = "weight"
) -> DataFrame:
    """Return ``(<group_col>, i, j, value)``: one matrix per non-null group, including zeros.

    States are indexed by descending id. Each matrix row is joined to a map of its nonzero cells and
    exploded within its partition, so the zeros are never shuffled.
    """
    members = graph.vertices.selectExpr("id", f"`{group_col}` AS block").where(
        "block IS NOT NULL"
    )
    numbered = with_row_number(members, ["block", F.desc("id")], "number")
    extents = numbered.groupBy("block").agg(
        F.expr("min(number) AS first"), F.expr("count(1) AS size")
    )
    members_with_extents = salted_join(numbered, extents, "block")
    states = save(
        members_with_extents.selectExpr(
            "id", "struct(block, number - first AS i) AS place", "size"
        ),
        cells="coalesce(sum(size), 0)",
    )
    nonzero_cells = (
        graph.hubs.join_ends(
            _sum_edge_weights(graph.edge_rows, weight_col), states.frame, "place"
        )
        .where("src_place.block = dst_place.block")
        .groupBy(
            F.expr("src AS id"),
            F.expr(f"dst_place.i - dst_place.i % {_RUN_CELLS} AS run"),
        )
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(dst_place.i, value))) AS filled"
            )
        )
    )
    row_chunks = states.frame.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {_RUN_CELLS})) AS run"
    )
    num_partitions = task_count(row_chunks.sparkSession, states.metrics["cells"])
    cells = (
        row_chunks.join(nonzero_cells, ["id", "run"], "left")
        .repartition(num_partitions, "id", "run")
        .selectExpr(
            "*", f"explode(sequence(run, least(run + {_RUN_CELLS}, size) - 1)) AS j"
        )
    )
    return cells.selectExpr(
        f"place.block AS `{group_col}`",
        "place.i",
        "j",
        "nvl(try_element_at(filled, j), 0D) AS value",
    )


def _sum_edge_weights(edges: DataFrame, weight_col: str) -> DataFrame:
    valid_edges = edges.where(
        f"`{weight_col}` > 0 AND `{weight_col}` < double('infinity')"
    )
    return valid_edges.groupBy("src", "dst").agg(
        F.expr(f"sum(double(`{weight_col}`)) AS value")
    )


def _check_exponent(exponent: int) -> None:
    if not isinstance(exponent, int) or exponent < 1:
        raise ValueError("the number of steps must be an integer of at least 1")
