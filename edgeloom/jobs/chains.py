"""Jobs for the venues' predefined Markov chains: weights, matrices and long-run behaviour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.markov import long_run, matrix
from edgeloom.markov.classes import classify_states
from edgeloom.markov.routes import most_likely_paths
from edgeloom.operators import edge_lists, indexing
from edgeloom.operators.messages import aggregate_messages
from edgeloom.operators.validation import require_unique_ids
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.workspace import materialize
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import Source, load_chain_graph, read_table

_IS_ENTRY = "stage = 'entry'"
_IS_EXIT = "stage = 'exit'"


def markov_chain_analysis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    states: str = "chain_states",
    edges: str = "chain_edges",
) -> DataFrame:
    """Return the transition matrix with its element-wise square and its matrix square.

    ``states`` and ``edges`` are the input table names. Writes ``self_loops``, ``unbalanced_states``
    (states whose outgoing weights do not sum to 1) and ``state_dictionary``.
    """
    store = TableStore.for_job(spark, "markov_chain_analysis", output)
    graph = load_chain_graph(spark, source, states, edges)
    _, dictionary, cells = run_concurrently(
        spark,
        lambda: require_unique_ids(graph.vertices),
        lambda: indexing.index_vertices(graph.vertices.select("id")),
        lambda: materialize(matrix.build_weight_cells(graph)),
    )
    totals = matrix.row_totals(cells)
    all_totals = (
        graph.vertices.select("id").join(totals, "id", "left").fillna(0.0, ["total"])
    )
    store.write_all(
        self_loops=edge_lists.self_loops(graph.edges),
        unbalanced_states=all_totals.where(f"NOT {matrix.sums_to_one('total')}"),
        state_dictionary=dictionary.orderBy("index"),
    )

    two_step_terms = matrix.product_terms(cells, cells).selectExpr(
        "src", "dst", "0D", "value"
    )
    transitions = (
        cells.selectExpr("src", "dst", "value AS one_step", "0D AS two_step")
        .union(two_step_terms)
        .groupBy("src", "dst")
        .agg(F.expr("sum(one_step) AS one_step"), F.expr("sum(two_step) AS two_step"))
    )
    transitions = graph.hubs.join(transitions, totals, "src")
    return matrix.with_indexes(transitions, dictionary, graph.hubs).selectExpr(
        "src",
        "dst",
        "i",
        "j",
        "one_step",
        "one_step * one_step AS one_step_squared",
        "two_step",
        "total AS src_total",
        f"{matrix.sums_to_one('total')} AS src_sums_to_one",
    )


def self_loops(spark: SparkSession, source: Source) -> DataFrame:
    """List the transitions from a state to itself."""
    return edge_lists.self_loops(read_table(spark, source, "chain_edges"))


def out_weight_sum(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the outgoing weights per source state in the raw transition table."""
    edges = read_table(spark, source, "chain_edges")
    return edges.groupBy("src").agg(F.expr("sum(weight) AS total_weight"))


def stochastic_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each state's outgoing weights are probabilities that sum to 1."""
    return matrix.check_stochastic(load_chain_graph(spark, source))


def messages_to_source(spark: SparkSession, source: Source) -> DataFrame:
    """Sum transition weights per source state using message passing; each sum should be 1."""
    graph = load_chain_graph(spark, source)
    return aggregate_messages(graph, "sum(msg) AS output", to_src="edge.weight")


def state_index(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each state its 0-based transition matrix index, in descending id order."""
    states = read_table(spark, source, "chain_states").select("id", "state_name")
    return indexing.index_vertices(states).withColumnRenamed("index", "state_index")


def index_edge_columns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Dictionary-encode each transition column independently, except for the weight.

    Writes one ``<column>_dictionary`` table per column, for ``indexing.apply_dictionaries``.
    """
    store = TableStore.for_job(spark, "index_edge_columns", output)
    edges, dictionaries = _fit_edge_dictionaries(spark, source)
    store.write_all(
        **{f"{column}_dictionary": table for column, table in dictionaries.items()}
    )
    return indexing.apply_dictionaries(edges, dictionaries)


def index_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """List the source and destination dictionary entries, and whether their indexes match."""
    _, dictionaries = _fit_edge_dictionaries(spark, source)
    entries = indexing.compare_dictionaries(dictionaries)
    renamed = entries.toDF("column_name", "state_id", "state_index", "agrees")
    return renamed.orderBy("column_name", "state_index")


def transition_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Build the sparse transition matrix ``(i, j, value)`` using a shared state dictionary."""
    return matrix.build_indexed_cells(load_chain_graph(spark, source))


def transition_matrix_dense(spark: SparkSession, source: Source) -> DataFrame:
    """Build each venue's dense transition matrix, filling missing transitions with zeros."""
    return matrix.build_dense_blocks(load_chain_graph(spark, source), "venue_id")


def matrix_elementwise_power(
    spark: SparkSession, source: Source, exponent: int = 2
) -> DataFrame:
    """Raise the transition matrix to an element-wise power.

    Diagonal cells give the probability of ``exponent`` consecutive self-transitions.
    """
    return matrix.elementwise_power(transition_matrix(spark, source), exponent)


def markov_n_step(
    spark: SparkSession, source: Source, steps: Sequence[int] = (2, 5)
) -> DataFrame:
    """Compute the n-step transition probabilities between all states from the input weights."""
    cells = matrix.build_weight_cells(load_chain_graph(spark, source))
    return matrix.matrix_powers(cells, steps).withColumnRenamed("value", "probability")


def markov_state_forecast(
    spark: SparkSession, source: Source, moves: int = 10
) -> DataFrame:
    """Forecast a visitor's state distribution at each step, starting from each entry state."""
    graph = load_chain_graph(spark, source)
    return matrix.forecast(
        matrix.build_transition_cells(graph), graph.vertices.where(_IS_ENTRY), moves
    )


def markov_state_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Group the states into communicating classes: transient, recurrent or absorbing."""
    graph = load_chain_graph(spark, source)
    return classify_states(graph.vertices, matrix.build_weight_cells(graph))


def markov_stationary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the stationary distribution of each closed class."""
    return long_run.stationary_distribution(
        matrix.build_transition_cells(load_chain_graph(spark, source))
    )


def markov_exit_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each state's probability of reaching an exit and expected hitting time in steps."""
    graph = load_chain_graph(spark, source)
    return long_run.exit_times(
        graph.vertices, matrix.build_transition_cells(graph), _IS_EXIT
    )


def markov_time_in_state(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the expected time spent in each state during a visit, per entry state."""
    graph = load_chain_graph(spark, source)
    cells = matrix.build_transition_cells(graph)
    return long_run.time_in_states(graph.vertices, cells, _IS_ENTRY, _IS_EXIT)


def markov_most_likely_path(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most likely path from each entry state to every reachable state."""
    graph = load_chain_graph(spark, source)
    return most_likely_paths(
        matrix.build_transition_cells(graph), graph.vertices.where(_IS_ENTRY)
    )


def _fit_edge_dictionaries(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, dict[str, DataFrame]]:
    edges = read_table(spark, source, "chain_edges")
    columns = [column for column in edges.columns if column != "weight"]
    non_null_edges = edges.dropna(subset=columns)
    return non_null_edges, indexing.fit_dictionaries(non_null_edges, columns)
