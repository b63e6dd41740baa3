"""Property tests that check graph invariants on hundreds of small random multigraphs at once."""

import random
from collections import Counter

import pytest
from edgeloom.markov import long_run, matrix
from tests.support import collect_by_id, make_graph, random_edges

# Randomize vertex IDs so they are not contiguous within a subgraph.
IDS = random.Random(0).sample(range(-5_000, 5_000), 3_000)
EDGES = [
    (IDS[10 * graph_index + src], IDS[10 * graph_index + dst])
    for graph_index in range(300)
    for src, dst in random_edges(
        graph_index, vertices=2 + graph_index % 9, edges=graph_index % 17
    )
]


@pytest.fixture
def graph(spark):
    weights = random.Random(1).choices([0.001, 0.3, 1.0, 50.0, 0.0, None], k=len(EDGES))
    weighted_edges = [
        (*edge, weight) for edge, weight in zip(EDGES, weights, strict=True)
    ]
    return make_graph(spark, weighted_edges, IDS, "weight DOUBLE")


def test_transition_matrix_power_rows_sum_to_one(graph):
    cubed_df = matrix.matrix_powers(matrix.build_transition_cells(graph), [3])
    assert collect_by_id(matrix.row_totals(cubed_df)) == pytest.approx(
        dict.fromkeys(IDS, 1.0)
    )


def test_stationary_distribution_is_invariant_under_transition(graph):
    transitions_df = matrix.build_transition_cells(graph)
    distribution = collect_by_id(
        long_run.stationary_distribution(transitions_df).drop("class_id")
    )
    next_distribution = Counter()
    for src, dst, probability in transitions_df.collect():
        if src in distribution:
            next_distribution[dst] += distribution[src] * probability
    assert next_distribution == pytest.approx(distribution, rel=1e-9)
