"""Jobs that fit and evaluate Markov chains on observed visits."""

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph, GraphError
from edgeloom.markov import matrix, visits
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import Source, load_chain_graph, read_table


def markov_fit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate transition probabilities from visits and write ``states`` and ``transitions``."""
    store = TableStore.for_job(spark, "markov_fit", output)
    transitions = _fit_chain_from_visits(spark, source)
    states = transitions.selectExpr("explode(array(src, dst)) AS id").distinct()
    checks = matrix.check_stochastic(Graph(states, transitions, checked=True))
    if not checks.where("out_edges > 0 AND NOT is_stochastic").isEmpty():
        raise GraphError("the learned weights of some states do not sum to 1")
    store.write_all(states=states, transitions=transitions)
    return store.read("transitions")


def markov_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drift per state by comparing modeled and observed transition probabilities."""
    graph = load_chain_graph(spark, source)
    model_transitions = matrix.build_transition_cells(graph)
    return visits.compute_drift(
        _fit_chain_from_visits(spark, source), graph.vertices, model_transitions
    )


def visit_likelihood(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each visit's log-likelihood under the model to find unlikely or impossible visits."""
    transitions = matrix.build_transition_cells(load_chain_graph(spark, source))
    return visits.score_visits(read_table(spark, source, "visit_steps"), transitions)


def _fit_chain_from_visits(spark: SparkSession, source: Source) -> DataFrame:
    return visits.fit_chain(
        visits.extract_transitions(read_table(spark, source, "visit_steps"))
    )
